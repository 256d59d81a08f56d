"""Streams over tables stored as several unordered files."""

from __future__ import annotations

import shutil

import pytest
from row_checks import rows_of

from blendwise.plans import streams


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    """The tables with both logs dealt over four files, rows in no order."""
    out = tmp_path_factory.mktemp("parts")
    shutil.copytree(sf0001, out / "tables", copy_function=shutil.copyfile)
    (out / "tables").chmod(0o755)
    for t in ("feedback_log", "rec_requests"):
        (out / "tables" / f"{t}.parquet").unlink()
        spark.read.parquet(f"{sf0001}/{t}.parquet").repartition(4).write.parquet(str(out / "tables" / f"{t}.parquet"))
    return str(out / "tables")


@pytest.mark.parametrize("query", [streams.feedback_stream_rates, streams.feedback_stream_dedupe,
                                   streams.request_stream_serving])
def test_streams_lose_nothing_of_unordered_files(spark, sf0001, in_parts, query):
    rows = sorted(map(repr, rows_of(query(spark, in_parts))))
    assert rows and rows == sorted(map(repr, rows_of(query(spark, sf0001))))
