"""The serving table: per store key, a scored member list with an expiry.

Rows are ``(key, member, score, expires_at)`` with ``member`` as UTF-8 bytes
(as the store holds it) and ``expires_at`` in epoch seconds (null = never
expires).  A key is live at time ``T`` when its expiry is null or after ``T``.

Publishing replaces lists whole: every key that the new blend *touches* (its
seed has at least one blended pair, even if none is positive) loses all old
members and gets its served pairs with a fresh expiry; untouched keys are left
exactly as they were.  The merge is an anti join plus a union, so it is
idempotent: merging the same lists twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendwise.functions.keys import member_text
from blendwise.functions.prefix import longest_prefix, rest_after
from blendwise.operators.incremental import changed_keys

# A published list lives for 30 days unless republished.
DEFAULT_TTL_SECONDS = 30 * 86_400

STATE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("member", T.BinaryType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("expires_at", T.LongType()),
])

def is_live(as_of: int) -> F.Column:
    return F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of))


def key_expiry() -> F.Column:
    """When a key stops serving, over its rows: the latest expiry, null (never) if any row has none."""
    return F.when(F.count_if(F.col("expires_at").isNull()) == 0, F.max("expires_at"))


def live_view(state: DataFrame, as_of: int) -> DataFrame:
    """What the store returns at ``as_of``: live rows, member as text."""
    return state.where(is_live(as_of)).select(
        "key", member_text(F.col("member")).alias("member"), "score", "expires_at")


def served_rows(served: DataFrame, publish_time: int, ttl: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Served pairs (key, candidate_id, score) as serving rows expiring at ``T + ttl``."""
    return served.select(
        "key", F.col("candidate_id").cast("binary").alias("member"), "score",
        F.lit(publish_time + ttl).cast("bigint").alias("expires_at"))


def replace_keys(state: DataFrame, touched_keys: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Drop every touched key's rows from ``state`` and add ``new_rows``.

    ``touched_keys`` has one column ``key``; keys in it with no new rows end up
    empty.  The anti join shuffles on ``key``; adaptive execution broadcasts
    the key set when it is small.
    """
    kept = state.join(touched_keys.select("key").distinct(), "key", "left_anti")
    return kept.unionByName(new_rows.select(*STATE_SCHEMA.fieldNames()))


def keys_needing_replace(state: DataFrame, touched_keys: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Touched keys whose current rows differ from their target rows.

    Used to resume an interrupted publish: a key already holding exactly its
    target members, scores and expiry needs no second write.  Keys are compared by
    fingerprints of their rows, so one row per key crosses the network.  A touched key
    with no rows on either side needs nothing.
    """
    changed = changed_keys(state, new_rows, ("member", "score", "expires_at"))
    return changed.join(touched_keys.select("key").distinct(), "key", "left_semi")


def lookup_lists(keys: DataFrame, state: DataFrame, as_of: int) -> DataFrame:
    """Each requested key's live list, ascending by score then member; an empty
    list for a missing or expired key.

    Columns: key, items array<struct<member string, score double>>.
    """
    live = live_view(state, as_of).join(keys.select("key").distinct(), "key", "left_semi")
    lists = live.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("score", "member"))).alias("_sorted"))
    return (keys.select("key").distinct().join(lists, "key", "left")
            .select("key", F.coalesce(
                F.transform("_sorted", lambda x: F.struct(x["member"].alias("member"),
                                                          x["score"].alias("score"))),
                F.array().cast("array<struct<member:string,score:double>>")).alias("items")))


def with_product_of_key(keys: DataFrame, output_prefixes: list[tuple[str, str]]) -> DataFrame:
    """Add ``product`` and ``seed_id``: the product whose output prefix is the
    longest one starting the key with a non-empty rest, and that rest (null
    when no prefix matches).  ``output_prefixes`` are (product, prefix) pairs
    from the configuration."""
    cols = longest_prefix(F.col("key"), [(p, {"product": name}) for name, p in output_prefixes],
                          {"product": "string"})
    return (keys.withColumn("product", cols["product"])
            .withColumn("seed_id", rest_after(F.col("key"), cols["prefix_length"])))
