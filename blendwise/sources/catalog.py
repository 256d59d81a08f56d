"""Catalog of seed ids per entity class.

The catalog arrives as raw text lines, one id per line.  An id is the line
exactly as stored: no trimming and no case folding, so ``" 42"`` and ``"42"``
are different ids.  Empty lines are not ids, and a repeated line is one id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendwise.functions.events import WHITESPACE
from blendwise.functions.keys import ENTITY_CLASSES

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_catalog_text(spark: SparkSession, path: str, entity_class: str) -> DataFrame:
    """Read a plain-text catalog (one id per line) as ``catalog_lines`` rows.

    A line feed or a carriage return ends a line; nothing else is trimmed.
    """
    return (spark.read.schema(TEXT_SCHEMA).text(path)
            .select(F.lit(entity_class).alias("entity_class"), F.col("value").alias("line")))


def read_catalog_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogs of all entity classes, each in ``<folder>/<class>.txt``, as ``catalog_lines`` rows."""
    return reduce(DataFrame.unionByName, (
        read_catalog_text(spark, f"{folder.rstrip('/')}/{c}.txt", c) for c in ENTITY_CLASSES))


def catalog_ids(catalog_lines: DataFrame) -> DataFrame:
    """Distinct non-empty ids per class.  Columns: entity_class, entity_id."""
    return (catalog_lines.where(F.col("line") != "")
            .select("entity_class", F.col("line").alias("entity_id"))
            .distinct())


def seed_catalog(catalog_lines: DataFrame) -> DataFrame:
    """The catalog keyed the way the blend joins it: entity_class, seed_id."""
    return catalog_ids(catalog_lines).withColumnRenamed("entity_id", "seed_id")


def _padded(line: F.Column) -> F.Column:
    first = F.substring(line, 1, 1)
    last = F.substring(line, -1, 1)
    ws = list(WHITESPACE)
    return (line != "") & (first.isin(*ws) | last.isin(*ws))


def catalog_quality(catalog_lines: DataFrame) -> DataFrame:
    """Per class: lines, distinct ids, repeated, empty and padded lines, and
    padded ids whose trimmed form is also listed.

    Columns: entity_class, lines, distinct_ids, repeated_lines, empty_lines,
    padded_lines, ids_also_clean.
    """
    per_line = catalog_lines.groupBy("entity_class", "line").agg(F.count(F.lit(1)).alias("n"))
    trimmed = F.trim(F.col("line"), F.lit(WHITESPACE))
    padded = per_line.where(_padded(F.col("line"))).select(
        "entity_class", trimmed.alias("clean"))
    also_clean = (padded.join(per_line.select("entity_class", F.col("line").alias("clean")),
                              ["entity_class", "clean"], "left_semi")
                  .groupBy("entity_class").agg(F.count(F.lit(1)).alias("ids_also_clean")))
    stats = per_line.groupBy("entity_class").agg(
        F.sum("n").alias("lines"),
        F.count_if(F.col("line") != "").alias("distinct_ids"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"),
        F.coalesce(F.sum(F.when(F.col("line") == "", F.col("n"))), F.lit(0)).alias("empty_lines"),
        F.coalesce(F.sum(F.when(_padded(F.col("line")), F.col("n"))), F.lit(0)).alias("padded_lines"),
    )
    return (stats.join(also_clean, "entity_class", "left")
            .select("entity_class", "lines", "distinct_ids", "repeated_lines", "empty_lines",
                    "padded_lines",
                    F.coalesce(F.col("ids_also_clean"), F.lit(0)).cast("bigint").alias("ids_also_clean")))
