"""The blend: weighted mix of several models' scored lists per product and seed.

For product ``p`` with strategy weights ``w(p, m)`` and total weight ``W(p)``
(the sum of *all* its strategy weights, counting or not)::

    score(p, seed, cand) = sum_m w(p, m) * score_m(seed, cand) / W(p)

over the models that count for ``p``; a model without the pair adds 0 to the
sum but still its weight to ``W``.  Only seeds listed in the product's class
catalog are blended; candidates are not restricted.

Plan (one scan of the dump for all products)::

    dump --filter usable scores, split keys-->  (model, seed, cand, score)
         --deal by seed-->                      one shuffle, tasks of bounded size
         --broadcast hash join counting strategy terms-->  (product, seed, cand, w*score)
         --hash aggregate (product, seed, cand)-->         within the task; one max() per
                                                           model removes repeated dump rows
         --sum / W-->  pairs
         --join catalog on (product, seed)-->   the catalog is dealt alike, pairs stay in place

An entry crosses the network once, before the products that use its model
multiply it.  The number of tasks follows the size of the dump, so what a task
has to hold does not grow with it.  A seed with more entries than one task should
have of it, which may be a third of all rows, is dealt in parts, by candidate.
Lists are ranked in place too.  Only those of seeds dealt in parts are put together
afterwards, from at most k rows of each part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwise.functions.keys import member_text
from blendwise.functions.prefix import starts_with_any
from blendwise.operators.config import STRATEGY_SCHEMA, Config
from blendwise.runtime import MAX_CONFIG_ROWS, TooLargeError, collect_small
from blendwise.sources.catalog import seed_catalog
from blendwise.sources.scores import match_prefixes, usable_score

# The documented cap on a served list.
DEFAULT_MAX_PER_SEED = 200

# Entries that a task of the blend gets; every product that uses their model multiplies them.
ENTRIES_PER_TASK = 150_000
# A seed with more than this share of a task's entries is dealt in parts.
LARGE_SEED = 0.1

SERVED_COLUMNS = ["product", "seed_id", "candidate_id", "score", "rank", "key"]


@dataclass(frozen=True)
class Deal:
    """Rows dealt to ``tasks`` by seed; the seeds in ``large`` are dealt in several parts.

    Parts count from 1; part 0 is a whole seed.
    """

    tasks: int
    large: list[tuple[str, int]] = field(default_factory=list)

    @property
    def keys(self) -> list[str]:
        return ["seed_id", "part"] if self.large else ["seed_id"]

    def __call__(self, rows: DataFrame, part: Callable[[F.Column], F.Column]) -> DataFrame:
        """``rows`` dealt by ``seed_id``; ``part`` makes a row's part, or parts, from their number (0: not in parts)."""
        if self.large:
            parts = rows.sparkSession.createDataFrame(self.large, "seed_id string, parts int")
            rows = (rows.join(F.broadcast(parts), "seed_id", "left")
                    .withColumn("part", part(F.coalesce("parts", F.lit(0)))).drop("parts"))
        return rows.repartition(self.tasks, *self.keys)


@dataclass(frozen=True)
class BlendInputs:
    """What a blend reads: the resolved strategy rows of the products to blend
    (configuration, held on the driver), the catalog and the score dump."""

    terms: list[tuple]       # STRATEGY_SCHEMA rows
    catalog: DataFrame       # entity_class, seed_id (distinct, non-empty)
    entries: DataFrame       # key, member, score; or typed: model_id, seed_id, candidate_id, score
    seeds: DataFrame | None = None   # optional (product, seed_id) to restrict to

    @classmethod
    def build(cls, cfg: Config, catalog_lines: DataFrame, entries: DataFrame,
              products: list[str] | None = None) -> "BlendInputs":
        terms = [r for r in cfg.resolved_rows() if products is None or r[0] in products]
        if len(terms) > MAX_CONFIG_ROWS:
            raise TooLargeError("resolved strategy is larger than a configuration can be")
        return cls(terms=terms, catalog=seed_catalog(catalog_lines), entries=entries)

    @property
    def strategy(self) -> DataFrame:
        """The resolved strategy as a small local table (broadcast when joined)."""
        return F.broadcast(self.entries.sparkSession.createDataFrame(self.terms, STRATEGY_SCHEMA))

    @property
    def counting(self) -> list[tuple]:
        return [r for r in self.terms if r[4]]

    @cached_property
    def deal(self) -> Deal:
        """How the entries are dealt to tasks."""
        spark, n = self.entries.sparkSession, self.entries.count()
        tasks, most = max(spark.sparkContext.defaultParallelism, n // ENTRIES_PER_TASK), int(ENTRIES_PER_TASK * LARGE_SEED)
        if n <= most:
            return Deal(tasks)
        sizes = model_entries(self).groupBy("seed_id").agg(F.count(F.lit(1)).alias("n"))
        # At most one seed in `most` entries.
        large = collect_small(sizes.where(F.col("n") > most), "seeds with very long lists")
        return Deal(tasks, [(r["seed_id"], -(-r["n"] // most)) for r in large])


def counting_terms(inputs: BlendInputs) -> DataFrame:
    """The strategy rows that contribute scores: product, entity_class, model_id,
    weight, total_weight, input_prefix and the model's place among its product's."""
    seen: dict[str, int] = {}
    rows = []
    for r in inputs.counting:
        rows.append((r[0], r[7], r[1], r[2], r[3], r[5], seen.setdefault(r[0], 0)))
        seen[r[0]] += 1
    return F.broadcast(inputs.entries.sparkSession.createDataFrame(
        rows, "product string, entity_class string, model_id int, weight double, total_weight double, "
              "input_prefix string, place int"))


def most_models(inputs: BlendInputs) -> int:
    """The number of models that count for the product with the most."""
    return max(Counter(r[0] for r in inputs.counting).values(), default=0)


def model_entries(inputs: BlendInputs) -> DataFrame:
    """Usable entries of the counting models: model_id, seed_id, candidate_id, score."""
    if "model_id" in inputs.entries.columns:
        # Stored by model: only these models' folders are read.
        return (inputs.entries.where(F.col("model_id").isin(counting_model_ids(inputs)))
                .select("model_id", "seed_id", "candidate_id", "score"))
    models = sorted({(r[1], r[5]) for r in inputs.counting})
    lengths = sorted({len(prefix) for _, prefix in models}, reverse=True)
    # The scan skips what no counting model of these products wrote.
    needed = starts_with_any(F.col("key"), sorted({prefix for _, prefix in models}))
    entries = inputs.entries.where(needed & usable_score()).select("key", "member", "score")
    prefixes = inputs.entries.sparkSession.createDataFrame(models, "model_id int, input_prefix string")
    return (match_prefixes(entries, prefixes, prefix_col="input_prefix", lengths=lengths)
            .select("model_id", "seed_id", member_text(F.col("member")).alias("candidate_id"), "score"))


def weighted_entries(inputs: BlendInputs) -> DataFrame:
    """Entries of every (product, counting model), with the weighted score.

    All entries of a seed and candidate are in one task, which has about
    ``ENTRIES_PER_TASK`` of them.

    Columns: product, model_id, seed_id (and its part, if some seeds are dealt in
    parts), candidate_id, total_weight, wscore (weight x score), model_score, place.
    """
    own = F.xxhash64("candidate_id")
    rows = (inputs.deal(model_entries(inputs), lambda parts: F.when(
                parts > 0, F.pmod(own, F.greatest(parts, F.lit(1))).cast("int") + 1).otherwise(0))
            .join(counting_terms(inputs), "model_id")
            .select("product", "model_id", *inputs.deal.keys, "candidate_id", "total_weight",
                    (F.col("weight") * F.col("score")).alias("wscore"), F.col("score").alias("model_score"), "place"))
    if inputs.seeds is not None:
        rows = rows.join(inputs.seeds.select("product", "seed_id"), ["product", "seed_id"], "left_semi")
    return rows


def counting_model_ids(inputs: BlendInputs) -> list[int]:
    return sorted({r[1] for r in inputs.counting})


def per_model_column(model_id: int) -> str:
    return f"m{model_id}"


def blend_by_model(inputs: BlendInputs, with_scores: bool = False) -> tuple[DataFrame, list[int]]:
    """Blended pairs with each model's weighted score kept in its own column.

    One row per (product, seed_id, candidate_id).  ``m<id>`` is
    ``weight * score`` of model ``id`` for the pair (null if the model lacks
    it); with ``with_scores``, ``s<id>`` is the model's own score.  Copies of
    a dump row carry the same score, so taking one value per model (``max``)
    counts a repeated row once, inside the same single aggregation that sums
    the models.
    """
    models = counting_model_ids(inputs)
    rows = weighted_entries(inputs)
    aggs = [F.max(F.when(F.col("model_id") == m, F.col("wscore"))).alias(per_model_column(m))
            for m in models]
    if with_scores:
        aggs += [F.max(F.when(F.col("model_id") == m, F.col("model_score"))).alias(f"s{m}")
                 for m in models]
    return of_catalog_seeds(as_pairs(rows, inputs, aggs), inputs).drop("part"), models


def as_pairs(rows: DataFrame, inputs: BlendInputs, aggs: list[F.Column]) -> DataFrame:
    """Weighted entries aggregated to pairs, in the tasks that they were dealt to."""
    return (rows.groupBy("product", *inputs.deal.keys, "candidate_id")
            .agg(F.max("total_weight").alias("total_weight"), *aggs))


def of_catalog_seeds(pairs: DataFrame, inputs: BlendInputs) -> DataFrame:
    """The pairs whose seed is in the catalog of their product's class.

    The catalog is dealt like the entries, so the pairs don't move.
    """
    classes = F.broadcast(inputs.entries.sparkSession.createDataFrame(
        sorted({(r[0], r[7]) for r in inputs.terms}), "product string, entity_class string"))
    keys = inputs.deal.keys
    # One row per seed: rows stay in place only in a join by the very columns that they were dealt by.
    seeds = (inputs.deal(inputs.catalog, lambda parts: F.explode(F.sequence(F.least(parts, F.lit(1)), parts)))
             .groupBy(*keys).agg(F.collect_set("entity_class").alias("classes")))
    return (pairs.join(classes, "product").join(seeds.hint("shuffle_hash"), keys)
            .where(F.array_contains("classes", F.col("entity_class"))).select(*pairs.columns))


def blend(inputs: BlendInputs) -> DataFrame:
    """Every blended pair, before the positive filter and the cap.

    Columns: product, seed_id, candidate_id, score.  A seed's pairs are in one task,
    or in a few if there are very many.
    """
    return of_catalog_seeds(mixed_scores(inputs), inputs).drop("part")


def mixed_scores(inputs: BlendInputs) -> DataFrame:
    """Pairs with their blended score, also those of seeds outside the catalog.

    The aggregation has one column per place in a strategy, so its width follows the
    largest strategy, however many models there are.
    """
    places = range(most_models(inputs))
    pairs = as_pairs(weighted_entries(inputs), inputs, [
        F.max(F.when(F.col("place") == i, F.col("wscore"))).alias(per_model_column(i)) for i in places])
    return pairs.select("product", *inputs.deal.keys, "candidate_id", blended_score(places).alias("score"))


def blended_score(models: Iterable[int]) -> F.Column:
    """Sum of the weighted scores in their columns (in model order) over the total weight."""
    total = F.lit(0.0)
    for m in models:
        total = total + F.coalesce(F.col(per_model_column(m)), F.lit(0.0))
    return total / F.col("total_weight")


def served_filter() -> F.Column:
    """Only strictly positive scores are served (NaN is not positive)."""
    return (F.col("score") > 0) & ~F.isnan(F.col("score"))


def list_order() -> list[F.Column]:
    """Order within a seed's list: score descending, then candidate ascending."""
    return [F.col("score").desc(), F.col("candidate_id").asc()]


def rank_within_seed(df: DataFrame, k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position in the seed's list; keep ranks up to ``k``.

    With ``k`` set, Spark plans a partial group limit before the shuffle, so a
    hot seed sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy("product", "seed_id").orderBy(*list_order())
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def with_place(pairs: DataFrame) -> DataFrame:
    """Add ``place``, the position among the served pairs of the seed, or of its ``part`` if it was dealt in parts.

    Pairs that are not served come last.
    """
    if "part" not in pairs.columns:
        pairs = pairs.withColumn("part", F.lit(0))
    w = Window.partitionBy("product", "seed_id", "part").orderBy(served_filter().desc(), *list_order())
    return pairs.withColumn("place", F.row_number().over(w))


def served_lists(pairs: DataFrame, k: int | None = DEFAULT_MAX_PER_SEED) -> DataFrame:
    """Served lists of blended pairs: positive scores, best ``k`` per seed, with their ``rank``.

    Pairs that know their place are ranked already, but for the seeds dealt in parts.
    """
    served = pairs.where(served_filter())
    if "place" not in pairs.columns:
        return rank_within_seed(served, k)
    place, part = F.col("place"), F.col("part")
    if k is not None:
        served = served.where(place.isNull() | (place <= k))
    whole = served.where(part == 0).withColumn("rank", place)
    merged = rank_within_seed(served.where(part.isNull() | (part > 0)), k)
    return whole.unionByName(merged).drop("place", "part")


def output_keys(inputs: BlendInputs) -> DataFrame:
    """Each blended product's output key prefix (configuration-sized, broadcast)."""
    rows = sorted({(r[0], r[6]) for r in inputs.terms})
    return F.broadcast(inputs.entries.sparkSession.createDataFrame(rows, "product string, output_prefix string"))


def with_key(df: DataFrame, inputs: BlendInputs) -> DataFrame:
    """Add ``key`` = product output prefix + seed id."""
    return (df.join(output_keys(inputs), "product")
            .withColumn("key", F.concat("output_prefix", "seed_id")).drop("output_prefix"))


def blend_products(inputs: BlendInputs, k: int | None = DEFAULT_MAX_PER_SEED) -> DataFrame:
    """Served lists of every product in ``inputs`` in one plan: positive scores, best ``k`` per seed.

    Columns: product, seed_id, candidate_id, score, rank, key.
    """
    pairs = of_catalog_seeds(mixed_scores(inputs).where(served_filter()), inputs)
    lists = served_lists(with_place(pairs), k) if inputs.deal.large else rank_within_seed(pairs, k)
    return with_key(lists, inputs).select(*SERVED_COLUMNS)


def contributions(inputs: BlendInputs, k: int | None = DEFAULT_MAX_PER_SEED) -> DataFrame:
    """Per served pair, each counting model's share of the blended score.

    Columns: product, seed_id, candidate_id, model_id, weight, model_score,
    contribution (``weight * model_score / W``; they add up to the score).
    """
    grouped, models = blend_by_model(inputs, with_scores=True)
    scored = grouped.withColumn("score", blended_score(models))
    served = rank_within_seed(scored.where(served_filter()), k)
    weights = F.broadcast(counting_terms(inputs).select("product", "model_id", "weight"))
    per_model = F.explode(F.array(*[
        F.struct(F.lit(m).alias("model_id"), F.col(f"s{m}").alias("model_score")) for m in models]))
    long = (served.select("product", "seed_id", "candidate_id", "total_weight", per_model.alias("t"))
            .select("product", "seed_id", "candidate_id", "total_weight", "t.model_id", "t.model_score")
            .where(F.col("model_score").isNotNull()))
    return (long.join(weights, ["product", "model_id"])
            .select("product", "seed_id", "candidate_id", "model_id", "weight", "model_score",
                    (F.col("weight") * F.col("model_score") / F.col("total_weight")).alias("contribution")))
