"""Model score dumps: attributing store entries to models, typing and checking them.

The upstream models publish one sorted set per seed at key ``prefix + seed``.
A dump of those sets is a table of ``(key, member, score)`` rows.  Turning it
into ``(model_id, seed_id, candidate_id, score)`` needs the key split into a
model prefix and a seed id.

Prefix matching is an equi-join: for every distinct prefix length ``L`` in the
(small) prefix table, the first ``L`` characters of the key are a candidate
prefix; the candidates are exploded and hash-joined against the broadcast
prefix table.  No nested-loop or cross join is involved, and the work per
entry is bounded by the number of distinct prefix lengths in the configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwise.functions.keys import ENTITY_CLASSES, key_rest, member_text
from blendwise.functions.prefix import longest_prefix, rest_after
from blendwise.runtime import check_small, collect_small

# Quarantine reasons for dump rows that cannot be used.
UNKNOWN_PREFIX = "unknown_prefix"
NULL_SCORE = "null_score"
NAN_SCORE = "nan_score"
BAD_MEMBER = "bad_member"
USABLE = "usable"
INGESTED = ("seed_id string, candidate_id string, score double, key string, member binary, "
            "reason string, model_id int")


def usable_score() -> F.Column:
    """A score that can be blended: neither null nor NaN."""
    return F.col("score").isNotNull() & ~F.isnan(F.col("score"))


def prefix_lengths(prefixes: DataFrame, column: str = "prefix") -> list[int]:
    """Distinct lengths of a configuration-sized prefix column, longest first."""
    rows = collect_small(prefixes.select(F.length(column).alias("n")).distinct(), "prefix lengths")
    return sorted((r["n"] for r in rows if r["n"] is not None), reverse=True)


def match_prefixes(entries: DataFrame, prefixes: DataFrame, prefix_col: str = "prefix",
                   lengths: list[int] | None = None) -> DataFrame:
    """Join each entry to every row of ``prefixes`` whose prefix starts its key
    and leaves a non-empty rest (the seed id).

    ``prefixes`` is configuration-sized; it is broadcast, so the join runs
    map-side without shuffling ``entries``.  Callers that pass ``lengths`` (the
    distinct prefix lengths) hold the prefixes on the driver and vouch for their
    size; otherwise the table is size-checked first.
    """
    if lengths is None:
        small = check_small(prefixes, "prefix table")
        lengths = prefix_lengths(prefixes, prefix_col)
    else:
        small = F.broadcast(prefixes)
    key = F.col("key")
    candidates = F.array(*[F.when(F.length(key) > n, F.substring(key, 1, n)) for n in lengths])
    if not lengths:
        candidates = F.array().cast("array<string>")
    exploded = entries.withColumn("_cand_prefix", F.explode(candidates))
    joined = exploded.join(small, exploded["_cand_prefix"] == small[prefix_col])
    return joined.drop("_cand_prefix").withColumn("seed_id", key_rest(key, F.col(prefix_col)))


def zset_model_prefixes(models: DataFrame) -> DataFrame:
    """Store prefix of every sorted-set model: its template without the trailing
    ``songid``, ``albumid`` or ``singerid``, with the class that placeholder names.

    Columns: model_id, prefix, entity_class.
    """
    placeholders = "|".join(f"{c}id" for c in ENTITY_CLASSES)
    pattern = rf"^(.*)({placeholders})$"
    return (models.where(F.col("struct") == "zset")
            .select("model_id",
                    F.regexp_extract("key_template", pattern, 1).alias("prefix"),
                    F.regexp_extract("key_template", pattern, 2).alias("_ph"))
            .where(F.col("_ph") != "")
            .select("model_id", "prefix",
                    F.expr("substring(_ph, 1, length(_ph) - 2)").alias("entity_class")))


def attribute_entries(entries: DataFrame, models: DataFrame) -> DataFrame:
    """Attribute each dump row to the sorted-set model with the longest prefix
    that starts its key and leaves a non-empty rest; ``seed_id`` is that rest.

    Rows no model claims get null ``model_id``, ``seed_id`` and ``entity_class``.
    The registry's prefixes (configuration, a handful) are folded into one
    ``CASE`` expression, longest first, so attribution is a pure projection:
    no join and no shuffle, and it stays inside whole-stage code generation.
    """
    rows = collect_small(zset_model_prefixes(models), "model prefixes")
    rows = sorted(rows, key=lambda r: r["model_id"])
    cols = longest_prefix(F.col("key"), [(r["prefix"], r.asDict()) for r in rows],
                          {"model_id": "int", "entity_class": "string"})
    return (entries.withColumn("model_id", cols["model_id"])
            .withColumn("seed_id", rest_after(F.col("key"), cols["prefix_length"]))
            .withColumn("entity_class", cols["entity_class"]))


def ingest_scores(entries: DataFrame, models: DataFrame) -> DataFrame:
    """A dump's distinct rows (``INGESTED``), typed where they can be used.

    Usable rows have ``reason`` ``usable``, a model, seed, candidate and score.  The
    others keep the raw key, member and score, and the reason says why: unknown_prefix,
    null_score, nan_score or bad_member (member bytes that are not UTF-8).
    """
    attributed = attribute_entries(entries, models)
    reason = (F.when(F.col("model_id").isNull(), F.lit(UNKNOWN_PREFIX))
              .when(F.col("score").isNull(), F.lit(NULL_SCORE))
              .when(F.isnan("score"), F.lit(NAN_SCORE))
              .when(~F.is_valid_utf8(F.col("member")), F.lit(BAD_MEMBER)).otherwise(F.lit(USABLE)))
    usable = F.col("reason") == USABLE
    return (attributed.withColumn("reason", reason)
            .select(F.when(usable, F.col("seed_id")).alias("seed_id"),
                    F.when(usable, member_text(F.col("member"))).alias("candidate_id"), "score",
                    F.when(~usable, F.col("key")).alias("key"), F.when(~usable, F.col("member")).alias("member"),
                    "reason", "model_id")
            .distinct())


def score_quality(entries: DataFrame, models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per model (null for rows no model claims): size and defects of its dump.

    Columns: model_id, entries, repeated, keys, null_scores, nan_scores,
    zero_scores, negative_scores, seeds_outside_catalog, max_list.
    ``catalog`` has entity_class, seed_id.
    """
    attributed = attribute_entries(entries, models)
    s = F.col("score")
    # Distinct rows first (map-side combined), then one row per key.
    per_row = (attributed.groupBy("model_id", "entity_class", "seed_id", "key", "member", "score")
               .agg(F.count(F.lit(1)).alias("n")))
    per_key = per_row.groupBy("model_id", "entity_class", "seed_id", "key").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("member").alias("members"),
        F.sum(F.when(s.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.isnan(s), F.col("n")).otherwise(0)).alias("nans"),
        F.sum(F.when(s == 0, F.col("n")).otherwise(0)).alias("zeros"),
        F.sum(F.when(s < 0, F.col("n")).otherwise(0)).alias("negatives"),
    )
    in_catalog = catalog.select("entity_class", "seed_id", F.lit(True).alias("_in"))
    per_key = per_key.join(in_catalog, ["entity_class", "seed_id"], "left")
    return per_key.groupBy("model_id").agg(
        F.sum("rows").alias("entries"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("nulls").alias("null_scores"),
        F.sum("nans").alias("nan_scores"),
        F.sum("zeros").alias("zero_scores"),
        F.sum("negatives").alias("negative_scores"),
        F.when(F.col("model_id").isNotNull(),
               F.count_if(F.col("_in").isNull())).alias("seeds_outside_catalog"),
        F.max("members").cast("bigint").alias("max_list"),
    )
