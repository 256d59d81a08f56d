"""Physical plans: no cartesian products or nested-loop joins anywhere, no
Python in the batch data plans, and filters pushed into the scans."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from row_checks import assert_same_rows, rows_of

from blendwise.operators import blend
from blendwise.plans import blending, experimentation, publishing
from blendwise.sources.catalog import seed_catalog
from blendwise.sources.tables import Tables

BATCH_QUERIES = [
    blending.blend_product, blending.blend_all_products, blending.seed_top_k, blending.blend_explain,
    blending.strategy_resolve, blending.catalog_load, blending.catalog_quality_report,
    blending.score_dump_ingest, blending.score_quality_report, blending.product_coverage,
    blending.served_pair_audit, blending.top_recommended_candidates, blending.cold_seeds,
    blending.model_agreement, blending.approx_score_quantiles, blending.arm_list_overlap,
    publishing.serving_live_view, publishing.publish_preview, publishing.serving_inventory,
    publishing.stale_serving_keys, publishing.batch_lookup,
    experimentation.traffic_split, experimentation.reassignment_on_rate_change,
    experimentation.sample_ratio_check, experimentation.arm_serving, experimentation.user_rerank,
    experimentation.request_serving, experimentation.request_hit_rate, experimentation.feedback_rates,
    experimentation.ctr_by_position, experimentation.arm_daily_ctr,
    experimentation.assignment_consistency, experimentation.rate_rebalance_daily,
    experimentation.late_feedback_report, experimentation.approx_arm_users,
    experimentation.approx_top_clicked,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_cartesian_nested_loop_or_python(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInArrow"):
        assert bad not in plan, bad


def test_blend_scan_reads_only_needed_columns_with_pushed_filter(spark, sf0001):
    df = blending.blend_all_products(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(key," in text.split("PushedFilters: [")[1] and "isnotnull(score" in text
    assert "ReadSchema: struct<key:string,member:binary,score:double>" in text
    # Top-k is planned as a group limit ahead of the shuffle.
    assert "WindowGroupLimit" in text


def test_one_products_scan_skips_other_models(spark, sf0001):
    text = plan_of(blending.blend_product(spark, sf0001))
    pushed = text[text.index("score_entries"):].split("PushedFilters: [")[1].split("]")[0]
    assert "StringStartsWith(key," in pushed


def test_many_models_are_summed_in_generated_code(spark):
    """150 models in 50 strategies of three: the aggregation stays as wide as one strategy."""
    terms = [(f"p{i // 3}", i, 1.0, 3.0, True, f"m{i}_", f"out{i // 3}_", "song") for i in range(150)]
    entries = spark.createDataFrame([(f"m{i}_1", bytearray(b"c"), float(i)) for i in range(150)], "key string, member binary, score double")
    lines = spark.createDataFrame([("song", "1")], "entity_class string, line string")
    blended = blend.blend(blend.BlendInputs(terms, seed_catalog(lines), entries))
    assert {r["product"]: r["score"] for r in blended.collect()} == {f"p{i}": 3.0 * i + 1 for i in range(50)}
    sums = [line for line in plan_of(blended).split("Initial Plan")[0].splitlines() if "HashAggregate(keys=[product" in line]
    assert len(sums) == 2 and all("*(" in line.split("HashAggregate")[0] for line in sums)


def test_entries_are_dealt_by_the_size_of_the_dump_before_products_multiply_them(spark, monkeypatch):
    monkeypatch.setattr(blend, "ENTRIES_PER_TASK", 50)
    terms = [(f"p{i}", 1, 1.0, 1.0, True, "m_", f"out{i}_", "song") for i in range(3)]
    entries = spark.range(1000).selectExpr("concat('m_', id % 7) key", "cast(cast(id as string) as binary) member", "1D score")
    lines = spark.createDataFrame([("song", "1")], "entity_class string, line string")
    inputs = blend.BlendInputs(terms, seed_catalog(lines), entries)
    blended = blend.blend(inputs)
    assert blended.count() == 3 * 143
    text = plan_of(blended)
    assert re.search(r"hashpartitioning\(seed_id#\d+, part#\d+, 20\)", text)
    assert not re.search(r"hashpartitioning\(product#\d+, seed_id#\d+", text)
    of_task = blend.weighted_entries(inputs).groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in of_task.collect()) < 3 * 50 * 2


def test_stored_pairs_know_their_place_and_only_large_seeds_are_ranked_again(spark, monkeypatch):
    monkeypatch.setattr(blend, "ENTRIES_PER_TASK", 100)
    terms = [(f"p{i}", 1, 1.0, 1.0, True, "m_", f"out{i}_", "song") for i in range(2)]
    # Seed 0 has half of all entries, the others 8 each.
    entries = spark.range(400).selectExpr("concat('m_', if(id % 2 = 0, 0, id % 50)) key",
                                          "cast(cast(id as string) as binary) member", "cast(id * 7 % 31 - 5 as double) score")
    lines = spark.range(50).selectExpr("'song' entity_class", "cast(id as string) line")
    inputs = blend.BlendInputs(terms, seed_catalog(lines), entries)
    pairs = publishing.stored_pairs(inputs)
    assert {r["seed_id"] for r in pairs.where("part > 0").collect()} == {"0"}
    columns = ["product", "seed_id", "candidate_id", "rank"]
    ranked = blend.rank_within_seed(blend.blend(inputs).where(blend.served_filter()), 5).select(*columns)
    assert ranked.count() == 2 * 26 * 5
    blended = blend.blend_products(inputs, 5)
    # Nothing but the large seeds' best pairs is sent again.
    assert len(re.findall(r"hashpartitioning\(product#\d+, seed_id#\d+", plan_of(blended))) == 1
    for lists in (publishing.served_from_pairs(pairs, 5), blended):
        assert sorted(lists.select(*columns).collect()) == sorted(ranked.collect())


def test_blend_of_a_typed_dump_reads_its_models_folders(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    blending.write_ingested(tables, str(tmp_path))
    inputs = blending.blend_inputs(spark, sf0001, ["sim_song_a"])
    typed = blend.blend_products(replace(inputs, entries=blending.read_ingested(spark, str(tmp_path))))
    assert_same_rows(rows_of(typed), rows_of(blend.blend_products(inputs)), key_len=3)
    models = blend.counting_model_ids(inputs)
    scan = next(line for line in plan_of(typed).splitlines() if "PartitionFilters" in line and str(tmp_path)[:20] in line)
    filters = scan.split("PartitionFilters: [")[1]
    assert "reason" in filters and all(str(m) in filters for m in models)
