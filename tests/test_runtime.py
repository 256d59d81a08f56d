"""Size checks that guard every broadcast and collect of configuration."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from blendwise.functions.prefix import longest_prefix, rest_after
from blendwise.llm.columns import stored
from blendwise.runtime import TooLargeError, check_small, collect_small
from row_checks import rows_of


def test_size_checks_refuse_large_tables(spark):
    df = spark.range(50)
    assert len(collect_small(df, "small", max_rows=50)) == 50
    with pytest.raises(TooLargeError):
        collect_small(df, "large", max_rows=49)


def test_only_small_tables_are_marked_for_broadcast(spark):
    df = spark.range(50)
    plan = lambda found: found._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan(check_small(df, "small", max_rows=50))
    large = check_small(df, "large", max_rows=10)
    assert "broadcast" not in plan(large) and large.count() == 50


def test_longest_prefix_prefers_longer_and_needs_a_rest(spark):
    keys = spark.createDataFrame([("cobuy_cf_v2_1",), ("cobuy_cf_1",), ("cobuy_cf_",), ("other_1",)], "key string")
    cols = longest_prefix(F.col("key"), [("cobuy_cf_", {"m": 31}), ("cobuy_cf_v2_", {"m": 38})], {"m": "int"})
    got = rows_of(keys.select("key", cols["m"], rest_after(F.col("key"), cols["prefix_length"])))
    assert sorted(got) == sorted([("cobuy_cf_v2_1", 38, "1"), ("cobuy_cf_1", 31, "1"),
                                  ("cobuy_cf_", None, None), ("other_1", None, None)])


def test_longest_prefix_takes_thousands_of_prefixes(spark):
    cols = longest_prefix(F.col("key"), [(f"m{i}_", {"m": i}) for i in range(3000)], {"m": "int"})
    keys = spark.createDataFrame([("m2999_7",), ("m1_",), ("n",)], "key string")
    assert [r[0] for r in keys.select(cols["m"]).collect()] == [2999, None, None]


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    setting, before = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", shuffle_files()
    was = spark.conf.get(setting, None)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 1000).alias("n")).count(), "counts")
    until = time.time() + 20
    while shuffle_files() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert spark.conf.get(setting, None) == was and table.count() == 1000
