"""Position bias and predicted affinities against plain Python and known truths; all figures are made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from blendwise.operators import affinity, position_bias
from blendwise.operators.neighbours import unused_prefix
from blendwise.plans import enrichment


def plain_fit(views, rounds):
    """The estimates by their definition, view by view."""
    e, a = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(rounds):
        looks, appeals = defaultdict(list), defaultdict(list)
        for item, position, clicked in views:
            x, y = e[position], a[item]
            looks[position].append(1 if clicked else x * (1 - y) / (1 - x * y))
            appeals[item].append(1 if clicked else y * (1 - x) / (1 - x * y))
        e = {p: sum(v) / len(v) for p, v in looks.items()}
        a = {i: sum(v) / len(v) for i, v in appeals.items()}
    return e, a


def test_position_bias_equals_its_definition(spark, tmp_path):
    rng = random.Random(1)
    appeal = {f"i{i}": rng.random() for i in range(30)}
    views = [(i, p, rng.random() < appeal[i] / p) for i in appeal for p in range(1, 8) for _ in range(rng.randint(0, 6))]
    table = spark.createDataFrame(views, "item_id string, position int, clicked boolean").repartition(3)
    position_bias.views_by_item(table).write.parquet(str(tmp_path / "views"))
    positions, items = position_bias.fit(spark.read.parquet(str(tmp_path / "views")), rounds=12)
    e, a = plain_fit(views, 12)
    assert {r["position"]: r["examined"] for r in positions.collect()} == pytest.approx(e)
    assert {r["item_id"]: r["appeal"] for r in items.collect()} == pytest.approx(a)
    assert {r["position"]: (r["views"], r["clicked_views"]) for r in positions.collect()} == {
        p: (sum(v[1] == p for v in views), sum(v[1] == p and v[2] for v in views)) for p in e}
    assert position_bias.fit(position_bias.views_by_item(table.limit(0)))[0].collect() == []


def error(rows):
    return (sum((r["predicted"] - r["actual"]) ** 2 for r in rows) / len(rows)) ** 0.5


@pytest.mark.parametrize("alike", [True, False])
def test_affinities_are_learned_where_there_is_something_to_learn(spark, tmp_path, alike):
    rng = random.Random(2)
    users, items = [rng.random() for _ in range(150)], [rng.random() for _ in range(150)]
    rows = [(u, f"i{i}", users[u] * items[i] if alike else rng.random()) for u in range(150)
            for i in rng.sample(range(150), 40 if alike else 4)]
    rng.shuffle(rows)
    known, apart = rows[len(rows) // 5:], rows[:len(rows) // 5]
    spark.createDataFrame(known, "user_id long, item_id string, affinity double").write.parquet(str(tmp_path / "known"))
    wanted = spark.createDataFrame([*apart, (-1, "none", None)], "user_id long, item_id string, actual double")
    found = affinity.fill(spark.read.parquet(str(tmp_path / "known")), wanted).collect()
    assert len(found) == len(apart) + 1 and all(0 <= r["predicted"] <= 1 for r in found)
    found = [r for r in found if r["actual"] is not None]
    mean = sum(r[2] for r in known) / len(known)
    flat = (sum((r["actual"] - mean) ** 2 for r in found) / len(found)) ** 0.5
    assert error(found) <= (0.5 if alike else 1.05) * flat


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_filled_affinities_of_the_tables(spark, request, folder):
    found = enrichment.affinity_fill(spark, request.getfixturevalue(folder)).collect()
    assert len({(r["user_id"], r["item_id"]) for r in found}) == len(found)
    held_out = [r for r in found if r["actual"] is not None]
    mean = sum(r["actual"] for r in held_out) / len(held_out)
    assert error(held_out) <= 1.05 * (sum((r["actual"] - mean) ** 2 for r in held_out) / len(held_out)) ** 0.5
    assert any(r["actual"] is None for r in found)


def test_a_new_models_prefix_is_free():
    assert unused_prefix(["cf_songid"], "users_also_") == "users_also_"
    assert unused_prefix(["users_songid", "users_also_new_albumid"], "users_also_") == "new_users_also_"
