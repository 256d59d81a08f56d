"""Feedback read-outs: clean events, click-through rates per arm and position,
lateness, and proposed traffic rates.

Events carry the ``source`` tag of the product (or model) that served the
list.  Reports aggregate the (large) event log down to a few rows per source
first, with map-side partial aggregation, and only then join the
configuration-sized arm table, so the join never touches event rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwise.functions.events import normalized_event_type
from blendwise.functions.hashing import arm_of, bucket, rate_total
from blendwise.functions.time import utc_day
from blendwise.operators.config import Config
from blendwise.operators.experiments import arm_rows

VIEW, CLICK = "view", "click"
# An event arriving more than an hour after it happened is late; a day, very late.
LATE_SECONDS = 3_600
VERY_LATE_SECONDS = 86_400
FEEDBACK_COLUMNS = ["event_id", "user_id", "source", "seed_id", "item_id", "position",
                    "event_type", "event_ts", "received_ts"]


def clean_events(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id with a normalized event type.

    Repeated rows of an event are exact copies, so deduplicating the columns a
    report needs (``columns``, always with the event id) is the same as
    deduplicating by event id.  A key-only ``distinct`` is a hash aggregation
    with map-side combining over just those columns, where keeping "any" row
    per event id would need a sort-based aggregate over every column.
    """
    cols = FEEDBACK_COLUMNS if columns is None else ["event_id"] + [c for c in columns if c != "event_id"]
    return (log.select(*cols).distinct()
            .withColumn("event_type", normalized_event_type(F.col("event_type"))))


def write_clean_events(events: DataFrame, path: str) -> None:
    """Write cleaned events partitioned by their UTC event date."""
    (events.withColumn("event_date", utc_day(F.col("event_ts")))
     .hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def delay_micros() -> F.Column:
    return F.unix_micros("received_ts") - F.unix_micros("event_ts")


def arms_by_source(cfg: Config) -> DataFrame:
    """Valid arms with their product's source tag (configuration-sized)."""
    sources = {p["product"]: p["source"] for p in cfg.products}
    rows = [(r[0], r[1], r[2], sources.get(r[2]), r[3], r[4]) for r in arm_rows(cfg)]
    return cfg.spark.createDataFrame(
        rows, "experiment string, arm_order int, product string, source int, rate bigint, total_rate bigint")


def source_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Views, clicks and distinct viewing/clicking users per source (and ``keys``)."""
    vc = F.col("event_type").isin(VIEW, CLICK)
    return events.groupBy("source", *keys).agg(
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"),
        F.count_distinct(F.when(vc, F.col("user_id"))).alias("users"))


def proposed_rates(per_arm: DataFrame, *keys: str) -> DataFrame:
    """Add ``proposed_rate``: each arm's share of 100 in proportion to its
    smoothed click rate ``(clicks + 1) / (views + 2)`` within the experiment."""
    q = (F.col("clicks") + 1) / (F.col("views") + 2)
    w = Window.partitionBy("experiment", *keys)
    return per_arm.withColumn("_q", q).withColumn(
        "proposed_rate", F.lit(100.0) * F.col("_q") / F.sum("_q").over(w)).drop("_q")


def feedback_rates(log: DataFrame, cfg: Config) -> DataFrame:
    """Per valid arm: views, clicks, users, ctr and a proposed traffic rate."""
    counts = source_counts(clean_events(log, ["user_id", "source", "event_type"]))
    per_arm = (F.broadcast(arms_by_source(cfg)).join(counts, "source", "left")
               .select("experiment", "arm_order", "product",
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("views", "clicks", "users")]))
    per_arm = per_arm.withColumn("ctr", F.when(F.col("views") > 0, F.col("clicks") / F.col("views")))
    return proposed_rates(per_arm)


def ctr_by_position(log: DataFrame) -> DataFrame:
    """Per (source, position) with at least one view: views, clicks, ctr."""
    events = (clean_events(log, ["source", "position", "event_type"])
              .where(F.col("source").isNotNull() & F.col("position").isNotNull()))
    out = events.groupBy("source", "position").agg(
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"))
    return out.where(F.col("views") > 0).withColumn("ctr", F.col("clicks") / F.col("views"))


def arm_daily_ctr(log: DataFrame, cfg: Config) -> DataFrame:
    """Per valid arm and UTC day with a view or click: views, clicks, ctr."""
    events = clean_events(log, ["source", "event_type", "event_ts"]).withColumn("day", utc_day(F.col("event_ts")))
    daily = events.groupBy("source", "day").agg(
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"))
    return (daily.where((F.col("views") + F.col("clicks")) > 0)
            .join(F.broadcast(arms_by_source(cfg)), "source")
            .select("experiment", "arm_order", "day", "product", "views", "clicks",
                    F.when(F.col("views") > 0, F.col("clicks") / F.col("views")).alias("ctr")))


def assignment_consistency(log: DataFrame, cfg: Config) -> DataFrame:
    """Per experiment, assigned arm (by the user hash) and the product whose
    source the event carries: events and users."""
    arms = arm_rows(cfg)
    sources = {p["product"]: p["source"] for p in cfg.products}
    # One logged product per (experiment, source tag), from configuration.
    pairs = {(r[0], sources.get(r[2])): r[2] for r in sorted(arms)}
    by_source = cfg.spark.createDataFrame(
        [(e, s, p) for (e, s), p in sorted(pairs.items(), key=str)],
        "experiment string, source int, logged_product string")
    events = clean_events(log, ["user_id", "source", "event_type"]).where(F.col("user_id").isNotNull())
    tagged = events.join(F.broadcast(by_source), "source")
    exp = F.col("experiment")
    b = bucket(exp, F.col("user_id"), rate_total(exp, {r[0]: r[4] for r in arms}))
    tagged = tagged.withColumn("assigned_arm", arm_of(exp, b, [(r[0], r[1], r[5], r[6]) for r in arms]))
    return tagged.groupBy("experiment", "assigned_arm", "logged_product").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def cumulative_arm_counts(log: DataFrame, cfg: Config, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per valid arm and day in ``[first_day, last_day]``: views and clicks of
    all events before that day (UTC), with the arm's configured rate."""
    events = clean_events(log, ["source", "event_type", "event_ts"]).withColumn("day", utc_day(F.col("event_ts")))
    daily = events.groupBy("source", "day").agg(
        F.count_if(F.col("event_type") == VIEW).alias("v"),
        F.count_if(F.col("event_type") == CLICK).alias("c"))
    # Events before the first day are folded into the day before it, which
    # only feeds the running totals.
    prior = first_day - dt.timedelta(days=1)
    daily = (daily.where(F.col("day") <= F.lit(last_day))
             .withColumn("day", F.greatest(F.col("day"), F.lit(prior)))
             .groupBy("source", "day").agg(F.sum("v").alias("v"), F.sum("c").alias("c")))
    days = [prior + dt.timedelta(days=i) for i in range((last_day - prior).days + 1)]
    sources = {p["product"]: p["source"] for p in cfg.products}
    # The arm x day grid is configuration-sized and built on the driver.
    grid = cfg.spark.createDataFrame(
        [(r[0], r[1], r[2], sources.get(r[2]), r[3], r[4], d) for r in arm_rows(cfg) for d in days],
        "experiment string, arm_order int, product string, source int, rate bigint, "
        "total_rate bigint, day date")
    before = Window.partitionBy("experiment", "arm_order").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    return (grid.join(daily, ["source", "day"], "left")
            .withColumn("views", F.coalesce(F.sum("v").over(before), F.lit(0)))
            .withColumn("clicks", F.coalesce(F.sum("c").over(before), F.lit(0)))
            .where(F.col("day") >= F.lit(first_day))
            .drop("v", "c"))


def rate_rebalance_daily(log: DataFrame, cfg: Config, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each valid arm's traffic rate for every day, replaying the feedback:
    the first day uses the configured split; each later day the proposed rate
    from all events before that day."""
    with_rates = proposed_rates(cumulative_arm_counts(log, cfg, first_day, last_day), "day")
    return with_rates.select(
        "experiment", "arm_order", "day", "product",
        F.when(F.col("day") == F.lit(first_day), F.lit(100.0) * F.col("rate") / F.col("total_rate"))
        .otherwise(F.col("proposed_rate")).alias("rate"))


def late_report(log: DataFrame) -> DataFrame:
    """Per UTC event day: events, late and very late arrivals, largest delay."""
    events = log.select("event_id", "event_ts", "received_ts").distinct().withColumn(
        "day", utc_day(F.col("event_ts")))
    d = delay_micros()
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(d > F.lit(LATE_SECONDS * 1_000_000)).alias("late"),
        F.count_if(d > F.lit(VERY_LATE_SECONDS * 1_000_000)).alias("very_late"),
        F.floor(F.max(d) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def approx_daily_users(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (source, UTC day).

    One HyperLogLog sketch per group (Apache DataSketches, ``2^lg_k``
    buckets: about 0.8% standard error at the default), merged map-side, so
    no user ids are shuffled.  Small groups stay in the sketch's exact list
    mode, so they are counted exactly.
    """
    return (log.where(F.col("user_id").isNotNull())
            .groupBy("source", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_approx")))


def top_clicked(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked items per source (ties by item id).

    Counts are partial-aggregated on the map side and the per-source top ``k``
    is taken before the final shuffle, so one pass over the clicks suffices and
    no source's full item list is gathered in one place.
    """
    clicks = (clean_events(log, ["source", "item_id", "event_type"])
              .where((F.col("event_type") == CLICK) & F.col("source").isNotNull()))
    counts = clicks.groupBy("source", "item_id").agg(F.count(F.lit(1)).alias("clicks_approx"))
    w = Window.partitionBy("source").orderBy(F.col("clicks_approx").desc(), F.col("item_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

