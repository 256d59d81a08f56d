"""Declared schemas of the job's raw inputs and a reader that applies them.

Every table is read with an explicit schema, so a file whose columns drift is
caught at the scan instead of being silently re-typed by inference.  Only the
columns a query selects reach the Parquet reader (column pruning), and filters
on them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MODEL_REGISTRY = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("struct", T.StringType()),
    T.StructField("key_template", T.StringType()),
])

PRODUCT_CONFIG = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("entity_class", T.StringType()),
    T.StructField("key_template", T.StringType()),
    T.StructField("source", T.IntegerType()),
    T.StructField("rerank_id", T.IntegerType()),
])

STRATEGY_WEIGHTS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

EXPERIMENT_ARMS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("arm_order", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("rate", T.StringType()),
])

CATALOG_LINES = T.StructType([
    T.StructField("entity_class", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCORE_ENTRIES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("member", T.BinaryType()),
    T.StructField("score", T.DoubleType()),
])

SERVING_STATE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("member", T.BinaryType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("expires_at", T.LongType()),
])

FEEDBACK_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("source", T.IntegerType()),
    T.StructField("seed_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
])

USER_AFFINITY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("affinity", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("seed_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "model_registry": MODEL_REGISTRY,
    "product_config": PRODUCT_CONFIG,
    "strategy_weights": STRATEGY_WEIGHTS,
    "experiment_arms": EXPERIMENT_ARMS,
    "catalog_lines": CATALOG_LINES,
    "score_entries": SCORE_ENTRIES,
    "score_entries_previous": SCORE_ENTRIES,
    "serving_state": SERVING_STATE,
    "feedback_log": FEEDBACK_LOG,
    "user_affinity": USER_AFFINITY,
    "rec_requests": REC_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder.

    ``instead`` gives tables that come from elsewhere, by name.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, instead: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.instead = instead or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS and name in self.instead:
            return self.instead[name]
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
