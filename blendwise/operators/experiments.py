"""Experiments: splitting users between products, serving each request from
its arm's precomputed list, and reranking that list per user.

Assignment is a pure projection: the hash bucket and the arm that owns it are
computed from configuration folded into expressions, so assigning a billion
users is a map-only pass.  Serving joins requests to the serving table on the
store key; the liveness of each list is judged at the request's own time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blendwise.functions.hashing import arm_of, bucket, rate_total
from blendwise.functions.keys import member_text
from blendwise.functions.time import epoch_seconds
from blendwise.operators.config import Config, output_prefix_of
from blendwise.sources.shared_files import create_once, names_in, read_text

# Reranker ids: 1 keeps the blended order, 2 boosts by the user's affinity.
KEEP_ORDER = 1
AFFINITY_BOOST = 2


def arm_rows(cfg: Config, rates: dict[str, list[int]] | None = None) -> list[tuple]:
    """Valid arms as ``(experiment, arm_order, product, rate, total, lo, hi)``.

    ``rates`` optionally replaces an experiment's rates, by arm order.
    """
    rows = cfg.valid_arm_rows()
    if not rates:
        return rows
    out = []
    by_exp: dict[str, list[tuple]] = {}
    for r in rows:
        by_exp.setdefault(r[0], []).append(r)
    for exp, arms in by_exp.items():
        arms = sorted(arms, key=lambda r: r[1])
        new = rates.get(exp)
        if new is None:
            out.extend(arms)
            continue
        if len(new) != len(arms) or any(x < 0 for x in new) or sum(new) <= 0:
            raise ValueError(f"rates for {exp!r} must be {len(arms)} non-negative integers with a positive sum")
        lo = 0
        for r, rate in zip(arms, new):
            out.append((exp, r[1], r[2], rate, sum(new), lo, lo + rate))
            lo += rate
    return out


def assign(users: DataFrame, arms: list[tuple]) -> DataFrame:
    """Assign ``(experiment, user_id)`` rows to arms by the stable hash.

    Adds bucket, arm_order and product; experiments without arms in ``arms``
    get nulls.
    """
    totals = {r[0]: r[4] for r in arms}
    exp, user = F.col("experiment"), F.col("user_id")
    b = bucket(exp, user, rate_total(exp, totals))
    out = users.withColumn("bucket", b.cast("int"))
    out = out.withColumn("arm_order", arm_of(exp, F.col("bucket"), [(r[0], r[1], r[5], r[6]) for r in arms]))
    products = users.sparkSession.createDataFrame(
        [(r[0], r[1], r[2]) for r in arms], "experiment string, arm_order int, product string")
    return out.join(F.broadcast(products), ["experiment", "arm_order"], "left")


def experiment_users(requests: DataFrame, arms: list[tuple]) -> DataFrame:
    """Distinct non-null users of each valid experiment in the requests."""
    valid = sorted({r[0] for r in arms})
    return (requests.where(F.col("user_id").isNotNull() & F.col("experiment").isin(*valid))
            .select("experiment", "user_id").distinct())


def traffic_split(requests: DataFrame, cfg: Config) -> DataFrame:
    """One row per (experiment, user_id) with bucket, arm_order and product."""
    arms = arm_rows(cfg)
    return assign(experiment_users(requests, arms), arms).select(
        "experiment", "user_id", "bucket", "arm_order", "product")


def reassignments(requests: DataFrame, cfg: Config, new_rates: dict[str, list[int]]) -> DataFrame:
    """Users whose arm changes when ``new_rates`` replace the configured rates."""
    old_arms = arm_rows(cfg)
    new_arms = [r for r in arm_rows(cfg, new_rates) if r[0] in new_rates]
    users = experiment_users(requests, new_arms)
    old = assign(users, old_arms).select("experiment", "user_id", F.col("arm_order").alias("old_arm"))
    new = assign(users, new_arms).select("experiment", "user_id", F.col("arm_order").alias("new_arm"))
    return (old.join(new, ["experiment", "user_id"])
            .where(~F.col("old_arm").eqNullSafe(F.col("new_arm"))))


def sample_ratio(requests: DataFrame, cfg: Config) -> DataFrame:
    """Observed users per arm against the configured split, with the
    chi-square statistic of each experiment (arms of rate 0 left out of it)."""
    arms = arm_rows(cfg)
    counts = (traffic_split(requests, cfg).groupBy("experiment", "arm_order")
              .agg(F.count(F.lit(1)).alias("users")))
    arm_df = requests.sparkSession.createDataFrame(
        [(r[0], r[1], r[3], r[4]) for r in arms],
        "experiment string, arm_order int, rate bigint, total_rate bigint")
    by_exp = Window.partitionBy("experiment")
    out = (F.broadcast(arm_df).join(counts, ["experiment", "arm_order"], "left")
           .withColumn("users", F.coalesce("users", F.lit(0)).cast("bigint"))
           .withColumn("n", F.sum("users").over(by_exp))
           .withColumn("expected", F.col("n") * F.col("rate") / F.col("total_rate")))
    term = F.when(F.col("expected") > 0,
                  F.pow(F.col("users") - F.col("expected"), 2) / F.col("expected")).otherwise(0.0)
    return out.withColumn("chi_square", F.coalesce(F.sum(term).over(by_exp), F.lit(0.0))).select(
        "experiment", "arm_order", "users", "expected", "chi_square")


def unique_requests(requests: DataFrame, arms: list[tuple]) -> DataFrame:
    """Requests once each, with a user and a valid experiment.  Repeated
    request rows are exact copies, so a key-only ``distinct`` (hash
    aggregation, map-side combined) removes them."""
    valid = sorted({r[0] for r in arms})
    return (requests.where(F.col("user_id").isNotNull() & F.col("experiment").isin(*valid))
            .select("request_id", "experiment", "user_id", "seed_id", "requested_at").distinct())


def product_info(cfg: Config) -> DataFrame:
    """Per configured product: source tag, output key prefix and reranker."""
    return cfg.spark.createDataFrame(
        [(p["product"], p["source"], output_prefix_of(p["key_template"]), p["rerank_id"])
         for p in cfg.products],
        "product string, source int, output_prefix string, rerank_id int")


def assigned_requests(requests: DataFrame, cfg: Config) -> DataFrame:
    """Unique valid requests with arm, product, source, reranker and list key."""
    arms = arm_rows(cfg)
    reqs = assign(unique_requests(requests, arms), arms)
    return (reqs.join(F.broadcast(product_info(cfg)), "product", "left")
            .withColumn("key", F.concat("output_prefix", "seed_id")))


def serve_requests(requests: DataFrame, state: DataFrame, cfg: Config) -> DataFrame:
    """Each request's live list from its arm's product.

    One row per (request_id, candidate_id) with the request's columns, the
    product's source and reranker, score and rank (score descending, then
    candidate ascending).  Requests whose key has no live member give no rows.
    """
    reqs = assigned_requests(requests, cfg)
    live = state.select("key", member_text(F.col("member")).alias("candidate_id"), "score", "expires_at")
    rows = (reqs.join(live, "key")
            .where(F.col("expires_at").isNull()
                   | (F.col("expires_at") > epoch_seconds(F.col("requested_at")))))
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("candidate_id").asc())
    return rows.withColumn("rank", F.row_number().over(w))


def current_affinity(affinity: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the latest export wins; among equal
    times the higher affinity (a null affinity ranks lowest).

    A single hash aggregation with map-side combining; merging the same export
    again changes nothing.
    """
    best = F.max_by(F.struct("affinity", "updated_at"),
                    F.struct("updated_at", "affinity"))
    return (affinity.groupBy("user_id", "item_id").agg(best.alias("_b"))
            .select("user_id", "item_id", "_b.affinity", "_b.updated_at"))


def upsert_affinity(spark: SparkSession, root: str, export: DataFrame) -> DataFrame:
    """Merge an export into the affinity table under ``root`` (same rule as above) and return the table.

    Each merge writes a new version beside the one it read and then claims the next
    number.  If another merge was faster, it is taken in and the claim repeated.
    """
    columns = ["user_id", "item_id", "affinity", "updated_at"]
    while True:
        versions = names_in(spark, f"{root}/versions")
        rows = export.select(*columns)
        if versions:
            rows = rows.unionByName(spark.read.parquet(read_text(spark, f"{root}/versions/{versions[-1]}")).select(*columns))
        merged = f"{root}/data/{uuid.uuid4().hex}"
        current_affinity(rows).write.parquet(merged)
        if create_once(spark, f"{root}/versions/{int(versions[-1] if versions else 0) + 1:010d}", merged):
            return spark.read.parquet(merged)


def rerank(served: DataFrame, affinity: DataFrame) -> DataFrame:
    """Rerank served request rows by their product's reranker.

    ``served`` comes from :func:`serve_requests`.  Adds affinity (0 when
    missing or null) and rerank_score, and recomputes rank.
    """
    aff = current_affinity(affinity).select(
        "user_id", F.col("item_id").alias("candidate_id"), F.col("affinity").alias("_aff"))
    joined = served.join(aff, ["user_id", "candidate_id"], "left").withColumn(
        "affinity", F.coalesce(F.col("_aff"), F.lit(0.0)))
    score = (F.when(F.col("rerank_id") == AFFINITY_BOOST, F.col("score") * (F.lit(1.0) + F.col("affinity")))
             .otherwise(F.col("score")))
    w = Window.partitionBy("request_id").orderBy(F.col("rerank_score").desc(), F.col("candidate_id").asc())
    return (joined.withColumn("rerank_score", score)
            .withColumn("rank", F.row_number().over(w)))


def hit_rates(requests: DataFrame, state: DataFrame, cfg: Config) -> DataFrame:
    """Per valid arm: requests, requests that found a live list, and the share."""
    arms = arm_rows(cfg)
    reqs = assigned_requests(requests, cfg)
    live_at_request = (F.col("s.expires_at").isNull()
                       | (F.col("s.expires_at") > epoch_seconds(F.col("r.requested_at"))))
    hits = reqs.alias("r").join(state.alias("s"), (F.col("r.key") == F.col("s.key")) & live_at_request,
                                "left_semi")
    n_req = reqs.groupBy("experiment", "arm_order").agg(F.count(F.lit(1)).alias("requests"))
    n_hit = hits.groupBy("experiment", "arm_order").agg(F.count(F.lit(1)).alias("hits"))
    arm_df = cfg.spark.createDataFrame([(r[0], r[1], r[2]) for r in arms],
                                       "experiment string, arm_order int, product string")
    return (F.broadcast(arm_df).join(n_req, ["experiment", "arm_order"], "left")
            .join(n_hit, ["experiment", "arm_order"], "left")
            .select("experiment", "arm_order", "product",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("hit_rate", F.when(F.col("requests") > 0, F.col("hits") / F.col("requests"))))
