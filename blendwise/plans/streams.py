"""Streaming queries over a folder of input tables.

The feedback log and the request log are read as file streams and processed to
the end with an ``availableNow`` trigger; the final sink contents are returned.
The files of a stored table are in no order of arrival, so all of them form one
batch: no watermark can pass before the last file is read, and none is dropped.  Checkpoints and sinks live in a
fresh folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blendwise.operators.config import Config
from blendwise.operators.serving_table import ServingTable
from blendwise.runtime import fresh_dir
from blendwise.sources.tables import Tables
from blendwise.streaming import feedback as SF
from blendwise.streaming import requests as SR


def table_path(tables_dir: str, table: str) -> str:
    """A stored table as a stream source: the braces make it a pattern, which may be one file or a folder."""
    return f"{tables_dir}/{{{table}.parquet}}"


def feedback_stream_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly views, clicks and users per source from the feedback stream.

    The sink also counts the events that came too late (``read_late_events``).
    """
    work = fresh_dir(spark, "feedback-rates-stream")
    SF.run_hourly_rates(spark, table_path(tables_dir, "feedback_log"), f"{work}/sink",
                        f"{work}/checkpoint", files_per_batch=None)
    return SF.read_hourly_rates(spark, f"{work}/sink")


def feedback_stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean feedback sink after streaming the whole log."""
    work = fresh_dir(spark, "feedback-dedupe-stream")
    SF.run_clean_feedback(spark, table_path(tables_dir, "feedback_log"), f"{work}/sink",
                          f"{work}/checkpoint", files_per_batch=None)
    return spark.read.parquet(f"{work}/sink")


def request_stream_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the request stream, each request once."""
    t = Tables(spark, tables_dir)
    cfg = Config.from_tables(t)
    work = fresh_dir(spark, "request-stream")
    SR.run_request_serving(spark, table_path(tables_dir, "rec_requests"), f"{work}/sink",
                           f"{work}/checkpoint", ServingTable(spark, f"{work}/serving", t.serving_state), cfg,
                           files_per_batch=None)
    return SR.read_answers(spark, f"{work}/sink")
