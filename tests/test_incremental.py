"""Incremental re-blend equals a full blend of the new dump."""

from __future__ import annotations

from blendwise.operators import blend as B
from blendwise.operators.incremental import StoredLists, changed_keys
from row_checks import rows_of
from test_blend import catalog_df, entries_df, make_config


def test_updated_lists_equal_a_full_blend(spark, tmp_path):
    cfg = make_config(spark, models=[(1, "a_songid", "zset", 1), (2, "b_songid", "zset", 2)],
                      products=[("p", "song", "o_songid", 9, 1), ("q", "song", "q_songid", 8, 1)],
                      strategy=[("p", 1, 1.0), ("p", 2, 1.0), ("q", 2, 1.0)])
    catalog = catalog_df(spark, "song", ["s1", "s2", "s3"])
    old = entries_df(spark, [("a_s1", "x", 1.0), ("b_s1", "x", 1.0), ("a_s2", "y", 1.0),
                             ("b_s3", "z", 1.0), ("b_s3", "w", 0.5)])
    new = entries_df(spark, [("a_s1", "x", 1.0), ("b_s1", "x", 3.0), ("a_s2", "y", 1.0),
                             ("b_s3", "z", 1.0), ("b_s2", "v", 0.25)])
    prev_lists = B.blend_products(B.BlendInputs.build(cfg, catalog, old))
    inputs = B.BlendInputs.build(cfg, catalog, new)
    assert sorted(r[0] for r in rows_of(changed_keys(old, new))) == ["b_s1", "b_s2", "b_s3"]
    stored = StoredLists(spark, str(tmp_path))
    stored.start(prev_lists)
    for _ in range(2):
        stored.update("2026-11-29", old, inputs)
        assert sorted(rows_of(stored.read())) == sorted(rows_of(B.blend_products(inputs)))
    # What it wrote: lists of seeds that changed.
    written = rows_of(spark.read.parquet(str(tmp_path / "updates" / "2026-11-29" / "lists")))
    assert {(r[0], r[1]) for r in written} == {("p", "s1"), ("q", "s1"), ("p", "s2"), ("q", "s2"), ("p", "s3"), ("q", "s3")}
    stored.update("2026-11-30", new, B.BlendInputs.build(cfg, catalog, old))
    assert sorted(rows_of(stored.read())) == sorted(rows_of(prev_lists))
