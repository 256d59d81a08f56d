"""Serving table, snapshots and versions on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blendwise.operators import serving as S
from blendwise.operators import snapshots as N
from blendwise.operators.serving_table import ServingTable
from blendwise.plans import publishing as P
from row_checks import rows_of


def state_df(spark, rows):
    return spark.createDataFrame([(k, m.encode(), s, e) for k, m, s, e in rows], S.STATE_SCHEMA)


def pairs_df(spark, rows):
    return spark.createDataFrame(rows, "product string, seed_id string, key string, candidate_id string, score double")


def test_publish_replaces_touched_keys_whole(spark):
    # Before: s1..s4 each serve (old, 0.5); s4 expires at 10, the others at 20.
    state = state_df(spark, [(f"rec_{s}", "old", 0.5, 10 if s == "s4" else 20) for s in ("s1", "s2", "s3", "s4")])
    pairs = pairs_df(spark, [
        ("p", "s1", "rec_s1", "x", 0.875), ("p", "s1", "rec_s1", "y", 0.375), ("p", "s1", "rec_s1", "z", 0.375),
        ("p", "s1", "rec_s1", "n", 0.0), ("p", "s2", "rec_s2", "x", 0.0), ("p", "a_b", "rec_a_b", "c_d", 0.75)])
    new = P.publish_pairs(state, pairs, publish_time=10, ttl=30, k=2)
    live = sorted(rows_of(S.live_view(new, 10)))
    assert live == [("rec_a_b", "c_d", 0.75, 40), ("rec_s1", "x", 0.875, 40), ("rec_s1", "y", 0.375, 40),
                    ("rec_s3", "old", 0.5, 20)]
    # Publishing the same lists again changes nothing.
    again = P.publish_pairs(new, pairs, publish_time=10, ttl=30, k=2)
    assert sorted(rows_of(again)) == sorted(rows_of(new))


def test_live_view_boundary_and_no_expiry(spark):
    state = state_df(spark, [("a", "m", 1.0, 100), ("b", "m", 1.0, 101), ("c", "m", 1.0, None)])
    assert sorted(r[0] for r in rows_of(S.live_view(state, 100))) == ["b", "c"]


def test_resume_equals_uninterrupted_publish(spark, tmp_path):
    state = state_df(spark, [("rec_s1", "old", 0.5, 20), ("rec_s2", "old", 0.5, 20), ("rec_s3", "old", 0.5, 20)])
    pairs = pairs_df(spark, [("p", "s1", "rec_s1", "x", 1.0), ("p", "s2", "rec_s2", "y", 2.0),
                             ("p", "s2", "rec_s2", "z", -1.0)])
    full = P.publish_pairs(state, pairs, 10, 30)
    partial = P.publish_pairs(state, pairs.where(F.col("seed_id") == "s1"), 10, 30)
    need = S.keys_needing_replace(partial, pairs.select("key"),
                                  S.served_rows(P.served_from_pairs(pairs), 10, 30))
    assert [r[0] for r in rows_of(need)] == ["rec_s2"]
    table = ServingTable(spark, str(tmp_path), partial)
    P.resume_publish(table, pairs, ["p"], publish_time=10, ttl=30)
    assert sorted(rows_of(table.read())) == sorted(rows_of(full))


def test_a_key_never_expires_if_one_of_its_rows_does_not(spark, tmp_path):
    state = state_df(spark, [("rs_1", "a", 1.0, 5), ("rs_1", "b", 1.0, None), ("rs_2", "a", 1.0, 5), ("rs_2", "b", 1.0, 7)])
    found = state.groupBy("key").agg(S.key_expiry().alias("expires_at"))
    assert sorted(rows_of(found)) == [("rs_1", None), ("rs_2", 7)]


def test_lookup_lists_orders_ascending_and_fills_missing(spark):
    state = state_df(spark, [("k1", "b", 0.5, None), ("k1", "a", 0.5, None), ("k1", "c", 0.1, None),
                             ("k2", "x", 1.0, 5)])
    keys = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "key string")
    got = {k: items for k, items in rows_of(S.lookup_lists(keys, state, 10))}
    assert got["k1"] == [("c", 0.1), ("a", 0.5), ("b", 0.5)]
    assert got["k2"] == [] and got["k3"] == []


def test_snapshot_rerun_replaces_only_that_day(spark, tmp_path):
    root = str(tmp_path / "snap")
    day1, day2 = dt.date(2026, 11, 28), dt.date(2026, 11, 29)
    first = pairs_df(spark, [("p", "s1", "k_s1", "x", 1.0), ("q", "s1", "q_s1", "y", -1.0)])
    N.write_snapshots(first, root, day1, ["p", "q"])
    N.write_snapshots(first, root, day2, ["p", "q"])
    # Rerun day 2 with new data where q has no pairs at all.
    second = pairs_df(spark, [("p", "s2", "k_s2", "z", 0.5)])
    counts = N.write_snapshots(second, root, day2, ["p", "q"])
    assert counts == {"p": 1, "q": 0}
    assert rows_of(N.read_snapshot(spark, root, "p", day2).select("seed_id", "candidate_id")) == [("s2", "z")]
    assert rows_of(N.read_snapshot(spark, root, "q", day2)) == []
    assert rows_of(N.read_snapshot(spark, root, "q", day1).select("candidate_id", "score")) == [("y", -1.0)]
    lists = rows_of(N.as_lists(N.read_snapshots(spark, root, ["p"], day1)).select("seed_id", "items"))
    assert lists == [("s1", [("x", 1.0)])]


def test_missing_snapshot_fails(spark, tmp_path):
    import pytest
    with pytest.raises(N.SnapshotMissing):
        N.read_snapshot(spark, str(tmp_path / "none"), "p", dt.date(2026, 1, 1))


def test_catalog_text_round_trip(spark, tmp_path):
    from blendwise.sources.catalog import catalog_ids, catalog_quality, read_catalog_text
    path = tmp_path / "song.txt"
    # Raw lines with a repeat, padding, an empty line and both ways to end a line.
    path.write_bytes(b"1\n2\n2\n 3\n3\n4\r\n\n5\r6\n")
    lines = read_catalog_text(spark, str(path), "song")
    assert sorted(r[1] for r in rows_of(catalog_ids(lines))) == [" 3", "1", "2", "3", "4", "5", "6"]
    assert rows_of(catalog_quality(lines)) == [("song", 9, 7, 1, 1, 1, 1)]


def test_snapshot_json_lines_export(spark, tmp_path):
    root, out = str(tmp_path / "snap"), str(tmp_path / "json")
    day = dt.date(2026, 11, 29)
    N.write_snapshots(pairs_df(spark, [("p", "s1", "k_s1", "x", 0.5), ("p", "s1", "k_s1", "y", 1.0)]),
                      root, day, ["p"])
    N.export_json_lines(spark, root, "p", day, out)
    got = rows_of(spark.read.json(out).select("key", "items"))
    assert got == [("k_s1", [("y", 1.0), ("x", 0.5)])]


def test_refresh_product_job_publishes_what_it_serves(spark, sf0001):
    from blendwise.plans import blending
    folders = P.WorkFolders.fresh(spark, "refresh-product-test")
    served = P.refresh_product(spark, sf0001, folders, "sim_song_b")
    assert sorted(rows_of(served)) == sorted(rows_of(blending.blend_product(spark, sf0001, "sim_song_b")))
    live = S.live_view(ServingTable(spark, folders.serving).read(), P.PUBLISH_TIME)
    published = live.join(served.select("key").distinct(), "key", "left_semi")
    assert published.count() == served.count()


def test_a_resumed_publish_compares_the_table_once(spark, tmp_path, monkeypatch):
    state = state_df(spark, [("out_1", "a", 1.0, None)])
    pairs = pairs_df(spark, [("p", "1", "out_1", "b", 2.0), ("p", "2", "out_2", "c", 1.0)])
    published = []
    monkeypatch.setattr(P, "publish_lists_of", lambda table, pairs, *rest: published.append(pairs))
    P.resume_publish(ServingTable(spark, str(tmp_path), state), pairs, ["p"])
    assert {r["key"] for r in published[0].collect()} == {"out_1", "out_2"}
    assert "FullOuter" not in published[0]._jdf.queryExecution().optimizedPlan().toString()
