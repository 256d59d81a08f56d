"""Global ordering with a dense 1-based ordinal, without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted (a distributed sort), each
row gets its position inside its partition, and the running sum of the
per-partition row counts turns positions into global ordinals.

The sorted data is checkpointed once to the shared work folder, so the
partition contents used for the counts and for the positions are the same
even if an executor is lost and a task reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendwise.runtime import work_dir

# monotonically_increasing_id() puts the partition id in the upper 31 bits and
# the row position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def global_ordinal(df: DataFrame, order: list[str | Column], name: str = "ordinal") -> DataFrame:
    """Sort ``df`` by ``order`` (ascending) and add a 1-based ``name`` column."""
    work_dir(df.sparkSession)
    cols = df.columns
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    ordered = (df.orderBy(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True)
               .withColumn("_part", part))
    # One count per partition: the running sum sees as many rows as the sort has partitions.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (ordered.join(F.broadcast(offsets), "_part")
            .select(*cols, (F.col("_offset") + pos + 1).cast("bigint").alias(name)))


def rank_in_group(df: DataFrame, group: list[str], order: list[str | Column], name: str = "rank") -> DataFrame:
    """Add each row's 1-based position within its ``group``, however large the group is.

    A window would rank a whole group in one task; here all rows are sorted over
    all tasks, and the group's first ordinal is taken off.
    """
    ordered = global_ordinal(df, [*group, *order], "_ordinal")
    first = ordered.groupBy(*group).agg(F.min("_ordinal").alias("_first"))
    return (ordered.join(first, group)
            .select(*df.columns, (F.col("_ordinal") - F.col("_first") + 1).cast("int").alias(name)))
