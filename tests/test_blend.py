"""Blend correctness: reference SQL at two scales, a worked example, edge cases,
and the shape of the physical plan."""

from __future__ import annotations

import pytest

from blendwise.operators import blend as B
from blendwise.operators.config import Config
from blendwise.plans import blending as Q
from blendwise.plans.reference_sql import reference_sql
from row_checks import assert_same_rows, duck, rows_of


def make_config(spark, models, products, strategy, arms=()):
    return Config(
        spark=spark,
        models=[dict(model_id=m, name=f"m{m}", version="1", source=str(src), struct=st, key_template=t)
                for m, t, st, src in models],
        products=[dict(product=p, entity_class=c, key_template=t, source=s, rerank_id=r)
                  for p, c, t, s, r in products],
        strategy=[dict(product=p, model_id=m, weight=w) for p, m, w in strategy],
        arms=[dict(experiment=e, arm_order=o, product=p, rate=r) for e, o, p, r in arms],
    )


def entries_df(spark, rows):
    return spark.createDataFrame([(k, m.encode(), s) for k, m, s in rows],
                                 "key string, member binary, score double")


def catalog_df(spark, klass, ids):
    return spark.createDataFrame([(klass, i) for i in ids], "entity_class string, line string")


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_served_lists_match_reference_sql(spark, sf):
    from row_checks import data_dir
    d = data_dir(sf)
    expected = rows_of(duck(d).sql(reference_sql("served_lists")))
    actual = rows_of(Q.blend_all_products(spark, d))
    assert_same_rows(actual, expected, key_len=3)


def test_strategy_matches_reference_sql(spark, sf001):
    expected = rows_of(duck(sf001).sql(reference_sql("valid_strategy")))
    assert_same_rows(rows_of(Q.strategy_resolve(spark, sf001)), expected, key_len=2)


def test_blend_product_is_one_product_of_all(spark, sf0001):
    one = rows_of(Q.blend_product(spark, sf0001, product="sim_song_b"))
    every = [r for r in rows_of(Q.blend_all_products(spark, sf0001)) if r[0] == "sim_song_b"]
    assert_same_rows(one, every, key_len=3)


def test_rejected_product_fails_before_scan(spark, sf0001):
    with pytest.raises(ValueError, match="rejected"):
        Q.blend_product(spark, sf0001, product="sim_video")
    with pytest.raises(ValueError, match="unknown product"):
        Q.blend_product(spark, sf0001, product="no_such_product")


GOLDEN = [("545076365", 1.0), ("566884405", 0.74039967), ("566884409", 0.51873546),
          ("541249109", 0.2947744), ("15972692", 0.04231242), ("2097977", 0.01703224),
          ("545076653", 0.00075973), ("15972710", 0.0)]


def test_worked_example(spark):
    """Two models with identical lists at weights 2 and 2 serve those scores,
    with the zero dropped."""
    cfg = make_config(
        spark,
        models=[(18, "cf_songnw_songid", "zset", 1), (19, "lrc_simiSong_songid", "zset", 2)],
        products=[("linear_similar_song", "song", "abtest_simSong_songid", 10, 1)],
        strategy=[("linear_similar_song", 18, 2.0), ("linear_similar_song", 19, 2.0)])
    rows = ([("cf_songnw_545076619", c, s) for c, s in GOLDEN]
            + [("lrc_simiSong_545076619", c, s) for c, s in GOLDEN])
    inputs = B.BlendInputs.build(cfg, catalog_df(spark, "song", ["545076619"]), entries_df(spark, rows))
    got = sorted(rows_of(B.blend_products(inputs).select("candidate_id", "score", "rank", "key")),
                 key=lambda r: r[2])
    assert [(c, s) for c, s, _, _ in got] == GOLDEN[:7]
    assert [r for _, _, r, _ in got] == list(range(1, 8))
    assert {k for *_, k in got} == {"abtest_simSong_545076619"}


def test_edge_cases(spark):
    """Unequal weights, a missing model, ties, duplicate catalog lines,
    underscores in ids, the filter after the sum and the cap."""
    cfg = make_config(
        spark,
        models=[(18, "cf_songid", "zset", 1), (19, "content_songid", "zset", 2),
                (20, "next_songid", "zset", 3)],
        products=[("p", "song", "rec_songid", 30, 1)],
        strategy=[("p", 18, 3.0), ("p", 19, 1.0)])
    rows = [("cf_s1", "x", 1.0), ("content_s1", "x", 0.5), ("next_s1", "x", 1.0),
            ("cf_s1", "y", 0.5), ("content_s1", "z", 1.5), ("cf_s1", "s1", 0.25),
            ("cf_s1", "n", -0.5), ("content_s1", "n", 1.5),
            ("cf_s2", "x", 0.0), ("cf_s9", "x", 1.0), ("cf_a_b", "c_d", 1.0),
            ("cf_s1", "y", 0.5)]  # an exact repeat counts once
    catalog = catalog_df(spark, "song", ["s1", "s1", "s2", "s3", "s4", "a_b", ""])
    inputs = B.BlendInputs.build(cfg, catalog, entries_df(spark, rows))
    blended = {(s, c): v for _, s, c, v in rows_of(B.blend(inputs))}
    assert blended == {("s1", "x"): 0.875, ("s1", "y"): 0.375, ("s1", "z"): 0.375,
                       ("s1", "s1"): 0.1875, ("s1", "n"): 0.0, ("s2", "x"): 0.0,
                       ("a_b", "c_d"): 0.75}
    served = rows_of(B.blend_products(inputs, k=2).select("seed_id", "candidate_id", "rank", "key"))
    assert sorted(served) == [("a_b", "c_d", 1, "rec_a_b"), ("s1", "x", 1, "rec_s1"),
                              ("s1", "y", 2, "rec_s1")]


def test_null_and_nan_scores_are_ignored(spark):
    cfg = make_config(spark, models=[(1, "m_songid", "zset", 1)],
                      products=[("p", "song", "out_songid", 9, 1)], strategy=[("p", 1, None)])
    rows = [("m_a", "x", None), ("m_a", "y", float("nan")), ("m_a", "z", 2.0)]
    inputs = B.BlendInputs.build(cfg, catalog_df(spark, "song", ["a"]), entries_df(spark, rows))
    assert rows_of(B.blend(inputs)) == [("p", "a", "z", 2.0)]


def test_blend_plan_is_jvm_only_and_has_no_cartesian_product(spark, sf0001):
    plan = Q.blend_all_products(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
