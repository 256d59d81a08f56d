"""Mix sources to target weights by capped water-filling.

The mix holds ``share`` times the words of the whole corpus, dealt to the
sources in proportion to their weights.  A source gives at most ``max_epochs``
times its own words; what it cannot give goes to the others by weight, again
and again until every target can be met.

A target becomes whole repetitions of every document of the source plus one
seeded part of it: documents are ordered by a hash of their id, and the first
ones whose words add up to the remainder are taken once more.  Finding that
point needs one sum per source and hash range and then only the documents of
one range, so a source holding most rows is never gathered or sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwise.llm.columns import draw_of, free_name, n_words, stored
from blendwise.operators.ordering import global_ordinal

# A draw has 63 bits; its upper 12 name one of 4,096 ranges.
_RANGE_SHIFT = 51


def cyclic_weights(documents: DataFrame, cycle: Sequence[float], source: str = "source") -> DataFrame:
    """Weights dealt to the sources in code-point order, null last, repeating ``cycle``."""
    names = documents.select(F.col(source).alias("source")).distinct()
    dealt = F.array(*(F.lit(float(w)) for w in cycle))
    return (global_ordinal(names, [F.col("source").asc_nulls_last()])
            .select("source", F.get(dealt, (F.col("ordinal") - 1) % len(cycle)).alias("weight")))


def water_level(sources: DataFrame, budget: float) -> float:
    """The words per unit of weight at which the capped targets add up to ``budget``.

    ``sources`` has ``weight`` and ``cap``.  Each pass clamps the sources whose
    cap the level exceeds and spreads the rest over the others; only the sums
    reach the driver.  Infinite when all sources are clamped.
    """
    level, clamped = 0.0, -1
    while True:
        over = F.col("cap") < F.col("weight") * level
        seen = sources.agg(
            F.count_if(over).alias("n"),
            F.coalesce(F.sum(F.when(over, F.col("cap"))), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("free")).first()
        if seen["n"] == clamped:
            return level
        if not seen["free"]:
            return float("inf")
        clamped, level = seen["n"], (budget - seen["given"]) / seen["free"]


def plan_mix(documents: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 2.0,
             seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per source: source_size, target, whole repetitions, and the last draw taken once more.

    ``weights`` has ``source`` and ``weight``; a source without a weight (or with
    a null one) gets none of the mix.  Null is a source of its own.  Rows with the
    same id are drawn together.  Empty input gives an empty plan.
    """
    drawn = documents.select(F.col(source).alias("source"), draw_of(doc_id, seed).alias("draw"),
                             F.col(text).alias("text"))
    drawn = drawn.withColumn("range", F.shiftright("draw", _RANGE_SHIFT))
    ranges = stored(drawn.groupBy("source", "range").agg(F.sum(n_words("text")).alias("size")), "mix-ranges")

    w = weights.select(F.col("source").alias("weighed"), "weight")
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(
        sizes.join(w, F.col("source").eqNullSafe(F.col("weighed")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight"),
                (F.col("source_size") * float(max_epochs)).alias("cap")), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, share * total)
    target = F.when(F.col("weight") > 0, F.least(F.col("cap"), F.col("weight") * level)).otherwise(0.0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (sources.withColumn("target", target).withColumn("whole", whole)
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
            .select("source", "source_size", "target", "whole", "rest"))

    # The range in which the words of a source reach the remainder.
    in_order = Window.partitionBy("source").orderBy("range")
    p = plan.select(F.col("source").alias("planned"), "rest")
    reached = (ranges.withColumn("through", F.sum("size").over(in_order))
               .join(p, F.col("source").eqNullSafe(F.col("planned")))
               .where((F.col("rest") > 0) & (F.col("through") > F.col("rest")))
               .groupBy("source").agg(F.min(F.struct("range", (F.col("through") - F.col("size")).alias("before"),
                                                     "rest")).alias("at"))
               .select(F.col("source").alias("edge_source"), F.col("at.range").alias("edge"),
                       "at.before", "at.rest"))
    reached = stored(reached, "mix-edges")
    # The documents of that range alone decide where exactly to stop.
    by_draw = Window.partitionBy("edge_source").orderBy("draw")
    cuts = (drawn.join(reached, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("range") == F.col("edge")))
            .groupBy("edge_source", "edge", "before", "rest", "draw").agg(F.sum(n_words("text")).alias("size"))
            .withColumn("through", F.col("before") + F.sum("size").over(by_draw))
            .groupBy("edge_source", "edge")
            .agg(F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("last"))
            .select("edge_source", F.coalesce("last", F.shiftleft("edge", _RANGE_SHIFT) - 1).alias("cut")))
    return stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("edge_source")), "left")
                  .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")),
                  "mix-plan")


def with_copies(documents: DataFrame, plan: DataFrame, seed: int = 0, doc_id: str = "doc_id",
                source: str = "source") -> DataFrame:
    """Documents with a struct ``mix``: source_size, target and copies (how often the mix takes the row)."""
    name, key = free_name(documents, "mix"), free_name(documents, "planned_source")
    p = plan.select(F.col("source").alias(key), F.struct(
        "source_size", "target", "whole", "cut").alias(name))
    joined = documents.join(p, documents[source].eqNullSafe(F.col(key)))
    copies = F.col(f"{name}.whole") + F.when(
        draw_of(documents[doc_id], seed) <= F.col(f"{name}.cut"), 1).otherwise(0)
    return joined.select(*(documents[c] for c in documents.columns), F.struct(
        f"{name}.source_size", f"{name}.target", copies.cast("bigint").alias("copies")).alias(name))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: rows of ``documents``, each as often as the mix takes it."""
    plan = plan_mix(documents, weights, share, max_epochs, seed, doc_id, text, source)
    counted = with_copies(documents, plan, seed, doc_id, source)
    copies = F.col(f"{counted.columns[-1]}.copies")
    times = free_name(counted, "times")
    return (counted.where(copies > 0)
            .withColumn(times, F.explode(F.sequence(F.lit(1), copies)))
            .select(*documents.columns))
