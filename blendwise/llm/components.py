"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwise.llm.columns import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for edges ``a``, ``b``.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shorten by half; a few rounds suffice.
    Every round's labels are written to the shared folder.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "graph-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("label")), "graph-labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        closer = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = stored(closer.join(jump, "next").select("node", "label", F.least("next", "beyond").alias("next")),
                       "graph-labels")
        if moved.where(F.col("next") < F.col("label")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = moved.select("node", F.col("next").alias("label"))
