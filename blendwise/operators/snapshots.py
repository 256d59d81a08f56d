"""Dated snapshots of every blended list.

A snapshot holds every blended pair of a product for one run date, unfiltered
and uncapped, under ``<root>/product=<p>/run_date=<yyyy-mm-dd>/``.  Pairs are
stored one per row (not one array per seed), so a seed with a very long list
never becomes one huge record; lists are assembled only when read.

All products are written by one job with dynamic partition overwrite, which
replaces exactly the (product, date) folders the run produces and nothing
else.  A product that produced no pairs this run has its folder for that date
overwritten with an empty result, so a rerun never leaves yesterday's attempt
behind.  Which products were empty is observed during the same write
(``DataFrame.observe``), without a second pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

PAIR_SCHEMA = T.StructType([
    T.StructField("seed_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("candidate_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    # Where the pair stands in its list, see blend.with_place; null if not known.
    T.StructField("place", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
])

SNAPSHOT_SCHEMA = T.StructType(PAIR_SCHEMA.fields + [
    T.StructField("product", T.StringType()),
    T.StructField("run_date", T.DateType()),
])


class SnapshotMissing(FileNotFoundError):
    """The requested product/date snapshot was never written."""


def leaf_path(root: str, product: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/product={product}/run_date={run_date.isoformat()}"


def write_snapshots(pairs: DataFrame, root: str, run_date: dt.date, products: list[str]) -> dict[str, int]:
    """Write the blended pairs of ``products`` for ``run_date``; return pair counts.

    ``pairs`` has product, seed_id, key, candidate_id, score, and place and part if they are known.
    """
    spark = pairs.sparkSession
    obs = Observation("snapshot_pairs")
    metrics = [F.count_if(F.col("product") == F.lit(p)).alias(f"p{i}") for i, p in enumerate(products)]
    known = [c if c in pairs.columns else F.lit(None).cast("int").alias(c) for c in ("place", "part")]
    out = pairs.select("seed_id", "key", "candidate_id", "score", *known, "product",
                       F.lit(run_date).alias("run_date"))
    if metrics:
        out = out.observe(obs, *metrics)
    # Blended pairs come with a seed's rows in one task; sorted so, a file says each seed and key once.
    (out.sortWithinPartitions("product", "run_date", "seed_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("product", "run_date").parquet(root))
    counts = {p: 0 for p in products}
    if metrics:
        got = obs.get
        counts = {p: int(got[f"p{i}"]) for i, p in enumerate(products)}
    for p, n in counts.items():
        if n == 0:
            spark.createDataFrame([], PAIR_SCHEMA).write.mode("overwrite").parquet(
                leaf_path(root, p, run_date))
    return counts


def read_snapshot(spark: SparkSession, root: str, product: str, run_date: dt.date) -> DataFrame:
    """One product's snapshot for one date as pair rows with product and run_date.

    Only that folder is read.  Raises :class:`SnapshotMissing` if it was never
    written.
    """
    path = leaf_path(root, product, run_date)
    try:
        df = spark.read.schema(PAIR_SCHEMA).parquet(path)
    except AnalysisException as e:
        raise SnapshotMissing(path) from e
    return df.select(F.lit(product).alias("product"), F.lit(run_date).alias("run_date"),
                     *PAIR_SCHEMA.fieldNames())


def read_snapshots(spark: SparkSession, root: str, products: list[str], run_date: dt.date) -> DataFrame:
    """Several products' snapshots of one date (partition-pruned scan of ``root``)."""
    return (spark.read.schema(SNAPSHOT_SCHEMA).parquet(root)
            .where((F.col("run_date") == F.lit(run_date)) & F.col("product").isin(*products)))


def as_lists(pairs: DataFrame) -> DataFrame:
    """Pair rows as one row per (product, seed): ``items`` ordered by score
    descending, then candidate ascending.

    The list is sorted as ``(-score, candidate)`` structs with the built-in
    ``sort_array`` (generated code, no comparator lambda).
    """
    collected = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("neg"), "candidate_id")))
    return (pairs.groupBy("product", "run_date", "seed_id", "key").agg(collected.alias("_items"))
            .select("product", "run_date", "seed_id", "key",
                    F.transform("_items", lambda x: F.struct(
                        x["candidate_id"].alias("candidate_id"), (-x["neg"]).alias("score"))).alias("items")))


def export_json_lines(spark: SparkSession, root: str, product: str, run_date: dt.date, path: str) -> None:
    """Write one product's snapshot as JSON lines, one seed per line with its
    ordered list, for consumers that read text."""
    lists = as_lists(read_snapshot(spark, root, product, run_date))
    lists.select("key", "seed_id", "items").write.mode("overwrite").json(path)


def list_churn(before: DataFrame, after: DataFrame, k: int = 200) -> DataFrame:
    """How each seed's served list changed between two snapshots.

    ``before`` and ``after`` are snapshot pair rows (product, seed_id,
    candidate_id, score).  Served lists are the positive pairs, best ``k`` per
    seed.  One row per (product, seed) served on either side: added, dropped
    and kept candidates, the mean absolute rank move of the kept ones, and the
    Jaccard index of the two candidate sets.
    """
    from blendwise.operators.blend import served_lists

    def served(df: DataFrame, tag: str) -> DataFrame:
        return (served_lists(df, k)
                .select("product", "seed_id", "candidate_id", F.col("rank").alias(f"rank_{tag}")))

    both = served(before, "before").join(served(after, "after"), ["product", "seed_id", "candidate_id"],
                                         "full_outer")
    kept = F.col("rank_before").isNotNull() & F.col("rank_after").isNotNull()
    out = both.groupBy("product", "seed_id").agg(
        F.count_if(F.col("rank_before").isNull()).alias("added"),
        F.count_if(F.col("rank_after").isNull()).alias("dropped"),
        F.count_if(kept).alias("kept"),
        F.avg(F.when(kept, F.abs(F.col("rank_after") - F.col("rank_before")))).alias("mean_rank_move"))
    return out.withColumn("jaccard", F.col("kept") / (F.col("added") + F.col("dropped") + F.col("kept")))
