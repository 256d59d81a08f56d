"""Judging lists and experiments: clicks that blended lists would have ranked,
click-through rates of arms with confidence intervals, and requests per arm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwise.functions.time import epoch_seconds, utc_day
from blendwise.operators.config import Config
from blendwise.operators.experiments import arm_rows, assigned_requests
from blendwise.operators.feedback import CLICK, VIEW, arms_by_source, clean_events

# Half the width of a 95% confidence interval, in standard errors.
Z95 = 1.96


def click_ranks(log: DataFrame, served: DataFrame, catalog: DataFrame, cfg: Config) -> DataFrame:
    """Per valid product, how often and how high its served lists rank the items users clicked.

    A click counts for each product whose class lists the click's seed.  Clicks are
    summed per seed and item before they meet the lists, which hold a bounded number
    of candidates each.  Columns: product, clicks, covered_clicks, hits_10,
    hits_200, hit_rate_10, mrr.
    """
    products = F.broadcast(cfg.spark.createDataFrame(
        [(p["product"], p["entity_class"]) for p in cfg.valid_product_rows()], "product string, entity_class string"))
    clicks = (clean_events(log, ["seed_id", "item_id", "event_type"]).where(F.col("event_type") == CLICK)
              .groupBy("seed_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
              .join(catalog, "seed_id").join(products, "entity_class"))
    lists = (served.groupBy("product", "seed_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "candidate_id"))).alias("items")))
    place = F.array_position(F.col("items.candidate_id"), F.col("item_id"))
    ranked = clicks.join(lists, ["product", "seed_id"], "left").withColumn("place", place)
    n, at = F.col("n"), F.col("place")
    sums = ranked.groupBy("product").agg(
        F.sum("n").alias("clicks"), F.sum(F.when(at.isNotNull(), n)).alias("covered_clicks"),
        F.sum(F.when((at > 0) & (at <= 10), n)).alias("hits_10"), F.sum(F.when(at > 0, n)).alias("hits_200"),
        F.sum(F.when(at > 0, n / at).otherwise(0.0)).alias("reciprocal"))
    counts = ["clicks", "covered_clicks", "hits_10", "hits_200"]
    return (products.join(sums, "product", "left")
            .select("product", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
                    (F.coalesce("hits_10", F.lit(0)) / F.col("clicks")).alias("hit_rate_10"),
                    (F.col("reciprocal") / F.col("clicks")).alias("mrr")))


def experiment_readout(log: DataFrame, cfg: Config) -> DataFrame:
    """Per valid arm, its click-through rate and how far it is from the control arm's.

    The control is the arm of the lowest order.  Users, not views, are taken as
    independent, so the variance is that of a ratio of sums over users.  Columns:
    experiment, arm_order, product, users, ctr, variance, lift, ci_low, ci_high.
    """
    events = (clean_events(log, ["user_id", "source", "event_type"])
              .where(F.col("user_id").isNotNull() & F.col("event_type").isin(VIEW, CLICK)))
    users = events.groupBy("source", "user_id").agg(F.count_if(F.col("event_type") == VIEW).alias("v"),
                                                    F.count_if(F.col("event_type") == CLICK).alias("c"))
    arms = arms_by_source(cfg)
    sums = (users.join(F.broadcast(arms.select("source").distinct()), "source").groupBy("source")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("v").alias("views"), F.sum("c").alias("clicks"))
            .withColumn("ctr", F.when(F.col("views") > 0, F.col("clicks") / F.col("views"))))
    # One row per source of an arm.
    off = (users.join(F.broadcast(sums.select("source", "ctr")), "source").groupBy("source")
           .agg(F.sum(F.pow(F.col("c") - F.col("ctr") * F.col("v"), 2)).alias("squares")))
    n = F.col("users")
    variance = F.when((n > 1) & (F.col("views") > 0),
                      n / (n - 1) * F.col("squares") / F.pow(F.col("views").cast("double"), 2))
    per_arm = (arms.join(sums.join(off, "source"), "source", "left")
               .select("experiment", "arm_order", "product", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                       "ctr", variance.alias("variance")))
    order = Window.partitionBy("experiment").orderBy("arm_order")
    control = F.first(F.struct("arm_order", "ctr", "variance")).over(order)
    compared = per_arm.withColumn("control", control).withColumn(
        "lift", F.when(F.col("arm_order") != F.col("control.arm_order"), F.col("ctr") - F.col("control.ctr")))
    margin = Z95 * F.sqrt(F.col("variance") + F.col("control.variance"))
    return compared.select("experiment", "arm_order", "product", "users", "ctr", "variance", "lift",
                           (F.col("lift") - margin).alias("ci_low"), (F.col("lift") + margin).alias("ci_high"))


def exposure_balance(requests: DataFrame, state: DataFrame, cfg: Config) -> DataFrame:
    """Per valid experiment, day with requests and arm: requests, those served, and the split against the rates.

    Columns: experiment, day, arm_order, product, requests, served, served_share,
    configured_share, chi_square (of the experiment's day, arms of rate 0 left out).
    """
    asked = assigned_requests(requests, cfg).withColumn("day", utc_day(F.col("requested_at")))
    live = (F.col("s.expires_at").isNull() | (F.col("s.expires_at") > epoch_seconds(F.col("r.requested_at"))))
    hits = asked.alias("r").join(state.alias("s"), (F.col("r.key") == F.col("s.key")) & live, "left_semi")
    keys = ["experiment", "day", "arm_order"]
    per_arm = asked.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
    served = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("served"))
    arms = F.broadcast(cfg.spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4]) for r in arm_rows(cfg)],
        "experiment string, arm_order int, product string, rate bigint, total_rate bigint"))
    rows = (per_arm.select("experiment", "day").distinct().join(arms, "experiment")
            .join(per_arm, keys, "left").join(served, keys, "left")
            .withColumn("requests", F.coalesce("requests", F.lit(0)).cast("bigint"))
            .withColumn("served", F.coalesce("served", F.lit(0)).cast("bigint")))
    by_day = Window.partitionBy("experiment", "day")
    total = F.sum("served").over(by_day)
    rows = (rows.withColumn("total", total).withColumn("share", F.col("rate") / F.col("total_rate"))
            .withColumn("expected", F.col("total") * F.col("rate") / F.col("total_rate")))
    off = F.when(F.col("expected") > 0, F.pow(F.col("served") - F.col("expected"), 2) / F.col("expected"))
    return rows.withColumn("chi_square", F.sum(off).over(by_day)).select(
        *keys, "product", "requests", "served",
        F.when(F.col("total") > 0, F.col("served") / F.col("total")).alias("served_share"),
        F.col("share").alias("configured_share"), "chi_square")
