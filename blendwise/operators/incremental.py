"""Incremental re-blend: recompute only the seeds whose model lists changed.

Two dumps are compared key by key: each dump is reduced to one fingerprint
per key (row count and two independent 64-bit hash sums over its members and
scores, combined map-side), and the fingerprints are joined on the key.  Only
one row per key crosses the network instead of every entry.  A key whose
fingerprint differs has an added, removed or re-scored member; equal
fingerprints for different lists would need two simultaneous 64-bit
collisions, and a false alarm only costs a recomputation.  A changed
key affects every (product, seed) whose counting model's prefix starts it.
Only those seeds are blended again, from the current dump, and only their lists
are written; all other lists are kept as they were.  The result equals a full
blend of the current dump.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.operators import blend as B
from blendwise.sources.scores import match_prefixes
from blendwise.sources.shared_files import names_in


def key_fingerprints(entries: DataFrame, columns: Sequence[str] = ("member", "score")) -> DataFrame:
    """One row per key: member count and two order-independent hash sums of its rows' ``columns``."""
    # Sums are taken as exact decimals so they cannot overflow.
    h1 = F.xxhash64(*columns).cast("decimal(38,0)")
    h2 = F.xxhash64(*reversed(columns)).cast("decimal(38,0)")
    return entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def changed_keys(previous: DataFrame, current: DataFrame, columns: Sequence[str] = ("member", "score")) -> DataFrame:
    """Keys whose list of (member, score), or of other ``columns``, differs between two dumps."""
    p = key_fingerprints(previous, columns).select("key", *[F.col(c).alias(f"p_{c}") for c in ("n", "h1", "h2")])
    c = key_fingerprints(current, columns).select("key", *[F.col(x).alias(f"c_{x}") for x in ("n", "h1", "h2")])
    same = (F.col("p_n").eqNullSafe(F.col("c_n")) & F.col("p_h1").eqNullSafe(F.col("c_h1"))
            & F.col("p_h2").eqNullSafe(F.col("c_h2")))
    return p.join(c, "key", "full_outer").where(~same).select("key")


def affected_seeds(keys: DataFrame, inputs: B.BlendInputs) -> DataFrame:
    """(product, seed_id) pairs whose lists read any of ``keys``."""
    terms = B.counting_terms(inputs).select("product", "input_prefix")
    lengths = sorted({len(r[5]) for r in inputs.counting}, reverse=True)
    return match_prefixes(keys, terms, prefix_col="input_prefix", lengths=lengths).select(
        "product", "seed_id").distinct()


class StoredLists:
    """Served lists under ``root``: a first full set, and the lists of changed seeds since.

    An update writes the seeds it blended again and their lists, nothing else; readers
    put the newest lists of every seed together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def start(self, lists: DataFrame) -> None:
        lists.write.parquet(f"{self.root}/first")

    def read(self) -> DataFrame:
        lists = self.spark.read.parquet(f"{self.root}/first")
        for name in names_in(self.spark, f"{self.root}/updates"):
            update = f"{self.root}/updates/{name}"
            seeds = self.spark.read.parquet(f"{update}/seeds")
            lists = (lists.join(seeds, ["product", "seed_id"], "left_anti")
                     .unionByName(self.spark.read.parquet(f"{update}/lists")))
        return lists

    def update(self, name: str, previous_entries: DataFrame, inputs: B.BlendInputs, k: int = B.DEFAULT_MAX_PER_SEED) -> None:
        """Blend again what changed since the previous dump.  Updates apply in the order of
        their names, such as run dates; one of the same name is replaced."""
        folder = f"{self.root}/updates/{name}"
        affected_seeds(changed_keys(previous_entries, inputs.entries), inputs).write.mode("overwrite").parquet(f"{folder}/seeds")
        seeds = self.spark.read.parquet(f"{folder}/seeds")
        B.blend_products(dataclasses.replace(inputs, seeds=seeds), k).write.mode("overwrite").parquet(f"{folder}/lists")
