"""Properties of the blend on generated inputs: scaling every weight or
listing models in another order changes nothing, a one-model blend returns
the model's own scores, and blending all products at once equals blending
each alone."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from blendwise.operators import blend as B
from row_checks import rows_of, same_value
from test_blend import catalog_df, entries_df, make_config

SEEDS = ["s1", "s2", "s3", "x_y"]
CANDS = ["a", "b", "c", "s1"]

entry_rows = st.lists(
    st.tuples(st.sampled_from(["m1_", "m2_", "m3_"]), st.sampled_from(SEEDS), st.sampled_from(CANDS),
              st.integers(-8, 8).map(lambda n: n / 8)),
    min_size=1, max_size=25)


def to_entries(rows):
    seen, out = set(), []
    for prefix, seed, cand, score in rows:
        if (prefix, seed, cand) not in seen:
            seen.add((prefix, seed, cand))
            out.append((prefix + seed, cand, score))
    return out


MODELS = [(1, "m1_songid", "zset", 1), (2, "m2_songid", "zset", 2), (3, "m3_songid", "zset", 3)]


def blended(spark, rows, strategy, products=(("p", "song", "o_songid", 9, 1),)):
    cfg = make_config(spark, MODELS, list(products), strategy)
    inputs = B.BlendInputs.build(cfg, catalog_df(spark, "song", SEEDS[:3] + ["x_y"]), entries_df(spark, rows))
    return {(p, s, c): v for p, s, c, v in rows_of(B.blend(inputs))}


def same_maps(a, b):
    return a.keys() == b.keys() and all(same_value(a[k], b[k]) for k in a)


@settings(max_examples=6, deadline=None)
@given(entry_rows, st.integers(1, 5), st.integers(1, 5), st.integers(2, 7))
def test_scaling_and_reordering_weights_changes_nothing(spark, rows, w1, w2, factor):
    rows = to_entries(rows)
    base = blended(spark, rows, [("p", 1, float(w1)), ("p", 2, float(w2))])
    scaled = blended(spark, rows, [("p", 2, float(w2 * factor)), ("p", 1, float(w1 * factor))])
    assert same_maps(base, scaled)


@settings(max_examples=6, deadline=None)
@given(entry_rows, st.integers(1, 9))
def test_one_model_blend_is_identity(spark, rows, weight):
    rows = to_entries(rows)
    got = blended(spark, rows, [("p", 1, float(weight))])
    expected = {("p", k[len("m1_"):], c): s for k, c, s in rows if k.startswith("m1_")}
    assert same_maps(got, expected)


@settings(max_examples=4, deadline=None)
@given(entry_rows)
def test_all_products_equal_each_alone(spark, rows):
    rows = to_entries(rows)
    products = (("p", "song", "o_songid", 9, 1), ("q", "song", "q_songid", 8, 1))
    strategy = [("p", 1, 1.0), ("p", 2, 3.0), ("q", 2, 1.0), ("q", 3, None)]
    together = blended(spark, rows, strategy, products)
    alone = {}
    for prod in products:
        alone.update(blended(spark, rows, [s for s in strategy if s[0] == prod[0]], [prod]))
    assert same_maps(together, alone)


def python_served(rows, weights, catalog, k):
    """Brute-force served lists of one product: rows are (key, candidate, score)."""
    total = sum(weights.values())
    sums: dict[tuple, float] = {}
    for key, cand, score in rows:
        for model, w in weights.items():
            prefix = f"m{model}_"
            if key.startswith(prefix) and len(key) > len(prefix) and w > 0:
                seed = key[len(prefix):]
                if seed in catalog:
                    sums[(seed, cand)] = sums.get((seed, cand), 0.0) + w * score
    out = []
    by_seed: dict[str, list] = {}
    for (seed, cand), v in sums.items():
        if v / total > 0:
            by_seed.setdefault(seed, []).append((cand, v / total))
    for seed, items in by_seed.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        out += [(seed, c, s, i + 1) for i, (c, s) in enumerate(items[:k])]
    return sorted(out)


@settings(max_examples=5, deadline=None)
@given(entry_rows, st.integers(1, 4))
def test_served_lists_match_brute_force(spark, rows, k):
    rows = to_entries(rows)
    weights = {1: 2.0, 2: 1.0}
    cfg = make_config(spark, MODELS, [("p", "song", "o_songid", 9, 1)],
                      [("p", m, w) for m, w in weights.items()])
    catalog = SEEDS[:2] + ["x_y"]
    inputs = B.BlendInputs.build(cfg, catalog_df(spark, "song", catalog), entries_df(spark, rows))
    got = sorted(rows_of(B.blend_products(inputs, k).select("seed_id", "candidate_id", "score", "rank")))
    expected = python_served(rows, weights, set(catalog), k)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and g[1] == e[1] and g[3] == e[3] and same_value(g[2], e[2])


def test_hot_seed_holding_most_rows(spark):
    """One seed holds most of the entries; results equal the brute force."""
    rows = [("m1_hot", f"c{i}", (i % 17) / 16) for i in range(3000)]
    rows += [("m2_hot", f"c{i}", (i % 5) / 4) for i in range(0, 3000, 3)]
    rows += [(f"m1_s{i}", "c1", 0.5) for i in range(50)]
    weights = {1: 1.0, 2: 3.0}
    cfg = make_config(spark, MODELS, [("p", "song", "o_songid", 9, 1)],
                      [("p", m, w) for m, w in weights.items()])
    catalog = ["hot"] + [f"s{i}" for i in range(50)]
    inputs = B.BlendInputs.build(cfg, catalog_df(spark, "song", catalog), entries_df(spark, rows))
    got = sorted(rows_of(B.blend_products(inputs, 200).select("seed_id", "candidate_id", "score", "rank")))
    expected = python_served(rows, weights, set(catalog), 200)
    assert [(g[0], g[1], g[3]) for g in got] == [(e[0], e[1], e[3]) for e in expected]
