"""Queries that make lists, biases and affinities nobody delivers, from feedback and served lists.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.operators import affinity, neighbours, position_bias
from blendwise.operators import blend as B
from blendwise.operators import outcomes as O
from blendwise.operators.config import Config
from blendwise.operators.experiments import current_affinity, serve_requests
from blendwise.operators.feedback import CLICK, VIEW, clean_events
from blendwise.operators.personal import liked_items
from blendwise.operators.reports import product_classes
from blendwise.plans.blending import blend_inputs
from blendwise.runtime import collect_small, fresh_dir
from blendwise.sources.tables import Tables

HELD_OUT_FROM = dt.datetime(2026, 11, 22, tzinfo=dt.timezone.utc)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cf_model_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new model's lists: items that the same users clicked or played.

    They are also written as store entries, under a key prefix that no model has, so a
    strategy can take them up.
    """
    t, out = Tables(spark, tables_dir), fresh_dir(spark, "co-used-items")
    liked = _stored(liked_items(t.feedback_log), f"{out}/liked")
    lists = _stored(neighbours.co_used_items(liked), f"{out}/lists")
    templates = [r["key_template"] for r in collect_small(t.model_registry.select("key_template"), "model registry")]
    prefix = neighbours.unused_prefix(templates, "users_also_")
    (lists.select(F.concat(F.lit(prefix), "seed_id").alias("key"), F.col("candidate_id").cast("binary").alias("member"), "score")
     .write.parquet(f"{out}/score_entries.parquet"))
    return lists.select("seed_id", "candidate_id", "shared", "score", "rank")


def cold_seed_lists(spark: SparkSession, tables_dir: str, k: int = B.DEFAULT_MAX_PER_SEED) -> DataFrame:
    """For catalog ids without a served list: the seeds that recommend them."""
    inputs = blend_inputs(spark, tables_dir)
    served = _stored(B.blend_products(inputs, k).select("product", "seed_id", "candidate_id", "score"),
                     fresh_dir(spark, "served-lists"))
    seeds = product_classes(inputs).join(inputs.catalog, "entity_class").select("product", "seed_id")
    cold = seeds.join(served, ["product", "seed_id"], "left_anti")
    return B.with_key(neighbours.cold_lists(served, cold, k), inputs).select(*B.SERVED_COLUMNS)


def position_bias_fit(spark: SparkSession, tables_dir: str, rounds: int = 50) -> DataFrame:
    """Per list position: views, clicked views and the chance that users look there.

    The items' appeal, once looked at, is written beside.
    """
    log, out = Tables(spark, tables_dir).feedback_log, fresh_dir(spark, "position-bias")
    events = clean_events(log, ["user_id", "source", "seed_id", "item_id", "position", "event_type", "event_ts"])
    clicked = (O.match_views(events).where(F.col("view_id").isNotNull() & (F.col("event_type") == CLICK))
               .select(F.col("view_id").alias("event_id"), F.lit(True).alias("clicked")).distinct())
    views = (events.where((F.col("event_type") == VIEW) & F.col("position").isNotNull()).join(clicked, "event_id", "left")
             .select("item_id", "position", F.coalesce("clicked", F.lit(False)).alias("clicked")))
    positions, items = position_bias.fit(_stored(position_bias.views_by_item(views), f"{out}/views"), rounds)
    items.write.parquet(f"{out}/appeal")
    return positions


def affinity_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted affinities of served songs that the user model says nothing about, and of the last week's as a check."""
    t, out = Tables(spark, tables_dir), fresh_dir(spark, "affinity-fill")
    known = _stored(current_affinity(t.user_affinity).where(F.col("affinity").isNotNull() & ~F.isnan("affinity")), f"{out}/known")
    late = F.col("updated_at") >= F.lit(HELD_OUT_FROM)
    served = (serve_requests(t.rec_requests, t.serving_state, Config.from_tables(t))
              .select("user_id", F.col("candidate_id").alias("item_id")).distinct()
              .join(known, ["user_id", "item_id"], "left_anti").withColumn("actual", F.lit(None).cast("double")))
    wanted = known.where(late).select("user_id", "item_id", F.col("affinity").alias("actual")).unionByName(served)
    return affinity.fill(known.where(~late).select("user_id", "item_id", "affinity"), wanted)
