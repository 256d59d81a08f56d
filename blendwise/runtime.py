"""Small runtime helpers: size-checked broadcasts and the shared work folder.

Broadcasting is only safe for data whose size is bounded.  The helpers here
count a DataFrame up to a limit before broadcasting or collecting it, and fail
loudly instead of shipping an unbounded table to every executor or the driver.

Intermediate tables and streaming checkpoints go under the folder the cluster
names in ``spark.checkpoint.dir``, which is shared by all executors.  Only when
that setting is missing (a local session) is a private folder created and set.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest number of rows a configuration table may have before it is treated as
# data rather than configuration (and thus never broadcast or collected).
MAX_CONFIG_ROWS = 100_000


class TooLargeError(ValueError):
    """A table expected to be small (configuration) is not."""


def check_small(df: DataFrame, what: str, max_rows: int = MAX_CONFIG_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows.

    A larger one is left to the join strategy that its size calls for.
    """
    if df.limit(max_rows + 1).count() > max_rows:
        log.info("%s has more than %d rows and is not broadcast", what, max_rows)
        return df
    return F.broadcast(df)


def collect_small(df: DataFrame, what: str, max_rows: int = MAX_CONFIG_ROWS) -> list[Row]:
    """Collect a configuration-sized DataFrame, failing if it is larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When the session names none, a local session (tests, a laptop) gets a
    private folder, set as the checkpoint folder so ``DataFrame.checkpoint``
    works; on a cluster that is an error, since executors could not share it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="blendwise-work-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session with one setting changed, and as it was afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
