"""Experiment and feedback queries over a folder of input tables.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame; configuration is validated first, so rejected
experiments never reach the data plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.operators import experiments as X
from blendwise.operators import feedback as FB
from blendwise.operators.config import Config

from blendwise.runtime import fresh_dir
from blendwise.sources.tables import Tables

# Replayed feedback days (UTC, inclusive).
FIRST_DAY = dt.date(2026, 11, 1)
LAST_DAY = dt.date(2026, 11, 28)
# A rate change to compare assignments against: new rates by arm order.
NEW_RATES = {"similar_song": [70, 30], "song_page_v3": [50, 30, 20], "album_page": [100]}
# Requests are answered with at most this many candidates.
RESPONSE_SIZE = 20


def _cfg(spark: SparkSession, tables_dir: str) -> tuple[Tables, Config]:
    t = Tables(spark, tables_dir)
    return t, Config.from_tables(t)


def traffic_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user of a valid experiment with its hash bucket and arm."""
    t, cfg = _cfg(spark, tables_dir)
    return X.traffic_split(t.rec_requests, cfg)


def reassignment_on_rate_change(spark: SparkSession, tables_dir: str,
                                new_rates: dict[str, list[int]] | None = None) -> DataFrame:
    """Users whose arm changes under new rates."""
    t, cfg = _cfg(spark, tables_dir)
    return X.reassignments(t.rec_requests, cfg, new_rates or NEW_RATES).select(
        "experiment", "user_id", "old_arm", "new_arm")


def sample_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against configured split per arm, with chi-square."""
    t, cfg = _cfg(spark, tables_dir)
    return X.sample_ratio(t.rec_requests, cfg)


def arm_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request answered from its arm's live list."""
    t, cfg = _cfg(spark, tables_dir)
    return X.serve_requests(t.rec_requests, t.serving_state, cfg).select(
        "request_id", "product", "source", "candidate_id", "score", F.col("rank").cast("int"))


def user_rerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served request list reordered by its product's reranker."""
    t, cfg = _cfg(spark, tables_dir)
    served = X.serve_requests(t.rec_requests, t.serving_state, cfg)
    return X.rerank(served, t.user_affinity).select(
        "request_id", "candidate_id", "affinity", "rerank_score", F.col("rank").cast("int"))


def request_serving(spark: SparkSession, tables_dir: str, size: int = RESPONSE_SIZE) -> DataFrame:
    """End-to-end answer per request: arm, live list, rerank, top ``size``."""
    t, cfg = _cfg(spark, tables_dir)
    served = X.serve_requests(t.rec_requests, t.serving_state, cfg)
    return (X.rerank(served, t.user_affinity).where(F.col("rank") <= size)
            .select("request_id", "experiment", "user_id", "product", "source", "candidate_id",
                    "rerank_score", F.col("rank").cast("int")))


def request_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arm, the share of requests that found a live list."""
    t, cfg = _cfg(spark, tables_dir)
    return X.hit_rates(t.rec_requests, t.serving_state, cfg)


def affinity_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The affinity table after merging the export: latest value per user and item."""
    return X.upsert_affinity(spark, fresh_dir(spark, "affinity"), Tables(spark, tables_dir).user_affinity)


def feedback_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean feedback log, written partitioned by event date and read back."""
    path = fresh_dir(spark, "feedback-clean")
    FB.write_clean_events(FB.clean_events(Tables(spark, tables_dir).feedback_log), path)
    return spark.read.parquet(path).select(*FB.FEEDBACK_COLUMNS)


def feedback_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid arm: views, clicks, users, ctr and a proposed rate."""
    t, cfg = _cfg(spark, tables_dir)
    return FB.feedback_rates(t.feedback_log, cfg)


def ctr_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate by list position per source."""
    return FB.ctr_by_position(Tables(spark, tables_dir).feedback_log)


def arm_daily_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views, clicks and ctr per arm."""
    t, cfg = _cfg(spark, tables_dir)
    return FB.arm_daily_ctr(t.feedback_log, cfg)


def assignment_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged source against the hash-assigned arm, per experiment."""
    t, cfg = _cfg(spark, tables_dir)
    return FB.assignment_consistency(t.feedback_log, cfg)


def rate_rebalance_daily(spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY,
                         last_day: dt.date = LAST_DAY) -> DataFrame:
    """Daily traffic rates replayed from the feedback."""
    t, cfg = _cfg(spark, tables_dir)
    return FB.rate_rebalance_daily(t.feedback_log, cfg, first_day, last_day)


def late_feedback_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per event day."""
    return FB.late_report(Tables(spark, tables_dir).feedback_log)


def approx_arm_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per source and day."""
    return FB.approx_daily_users(Tables(spark, tables_dir).feedback_log)


def approx_top_clicked(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most clicked items per source."""
    return FB.top_clicked(Tables(spark, tables_dir).feedback_log, k).select(
        "source", "item_id", "clicks_approx", F.col("rank").cast("int"))


def weight_fit_from_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and model: weights fitted to click feedback, with held-out AUC and whether there was a signal."""
    from blendwise.operators.blend import BlendInputs
    from blendwise.operators.learning import fit_weights
    t, cfg = _cfg(spark, tables_dir)
    inputs = BlendInputs.build(cfg, t.catalog_lines, t.score_entries)
    return fit_weights(t.feedback_log, inputs, cfg)


def arm_bandit_rates(spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_DAY,
                     last_day: dt.date = LAST_DAY) -> DataFrame:
    """Daily Thompson-sampling traffic rates per arm."""
    from blendwise.operators.learning import bandit_rates
    t, cfg = _cfg(spark, tables_dir)
    return bandit_rates(t.feedback_log, cfg, first_day, last_day)
