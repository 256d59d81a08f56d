"""Streaming jobs: restart without loss or double counting, and the same
answer as the batch versions."""

from __future__ import annotations

import datetime as dt

from blendwise.operators import feedback as FB
from blendwise.operators.serving_table import ServingTable
from blendwise.sources.tables import FEEDBACK_LOG
from blendwise.streaming import feedback as SF
from row_checks import rows_of

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def ev(i, user, source, etype, minutes, delay_s, position=1):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, user, source, "s", "c", position, etype, ts, ts + dt.timedelta(seconds=delay_s))


EVENTS = [
    ev(1, 10, 41, "view", 5, 1), ev(1, 10, 41, "view", 5, 1),      # an exact repeat
    ev(2, 10, 41, " Click", 6, 2), ev(3, 11, 41, "VIEW", 20, 5),
    ev(4, None, 41, "view", 30, 3), ev(5, 12, None, "view", 40, 1),
    ev(6, 13, 41, "view", 50, 3600), ev(7, 14, 41, "view", 55, 3601),  # on the edge, then late
    ev(8, 10, 42, "click", 70, 10), ev(9, 15, 41, "play", 125, 1),
]


def write_batches(spark, folder, batches):
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, FEEDBACK_LOG).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{n}")


def test_clean_stream_survives_restart(spark, tmp_path):
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    write_batches(spark, src, [EVENTS[:4]])
    SF.run_clean_feedback(spark, src + "/*", sink, ckpt)
    write_batches(spark, src, [EVENTS[:4], EVENTS[4:] + [EVENTS[1]]])
    SF.run_clean_feedback(spark, src + "/*", sink, ckpt)
    SF.run_clean_feedback(spark, src + "/*", sink, ckpt)
    batch = FB.clean_events(spark.createDataFrame(EVENTS, FEEDBACK_LOG))
    assert sorted(rows_of(spark.read.parquet(sink))) == sorted(rows_of(batch))


def test_hourly_rates_match_batch_rule(spark, tmp_path):
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    write_batches(spark, src, [EVENTS[:5], EVENTS[5:]])
    SF.run_hourly_rates(spark, src + "/*", sink, ckpt)
    got = sorted(rows_of(SF.read_hourly_rates(spark, sink)), key=str)
    h0, h1, h2 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    assert got == sorted([(41, h0, 4, 1, 3), (None, h0, 1, 0, 1), (42, h1, 0, 1, 1), (41, h2, 0, 0, 1)], key=str)
    assert rows_of(SF.read_late_events(spark, sink)) == [(41, 1)]
    # State is kept per user: no row holds a list of them.
    assert {(r[1], r[3]) for r in rows_of(SF.current_counts(spark, sink))} >= {(41, 10), (41, 11), (41, None)}


def test_request_stream_answers_each_request_once_across_restarts(spark, sf0001, tmp_path):
    from blendwise.operators.config import Config
    from blendwise.plans import experimentation
    from blendwise.sources.tables import Tables
    from blendwise.streaming import requests as SR

    t = Tables(spark, sf0001)
    cfg = Config.from_tables(t)
    table = ServingTable(spark, str(tmp_path / "serving"), t.serving_state)
    reqs = t.rec_requests.orderBy("requested_at").collect()
    half = len(reqs) // 2
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    schema = t.rec_requests.schema
    spark.createDataFrame(reqs[:half], schema).coalesce(1).write.parquet(f"{src}/part0")
    SR.run_request_serving(spark, src + "/*", sink, ckpt, table, cfg)
    # The second file repeats a few requests of the first one.
    spark.createDataFrame(reqs[half:] + reqs[half - 5:half], schema).coalesce(1).write.parquet(f"{src}/part1")
    SR.run_request_serving(spark, src + "/*", sink, ckpt, table, cfg)
    SR.run_request_serving(spark, src + "/*", sink, ckpt, table, cfg)
    got = sorted(rows_of(SR.read_answers(spark, sink)))
    assert got == sorted(rows_of(experimentation.arm_serving(spark, sf0001)))
