"""A SparkSession configured for this job.

Callers that already own a session pass it in; this builder is for running
the jobs standalone.  Settings that matter at scale:

* adaptive execution, with skew-join splitting and partition coalescing, so a
  hot seed or a tiny config table is handled from runtime statistics;
* ``spark.sql.session.timeZone=UTC`` for readable timestamps (all day and hour
  arithmetic in the package is time-zone independent anyway);
* Arrow for the few Python steps (store connectors).
"""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "blendwise",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Give this package to the session's Python workers, also where it isn't installed.

    The driver serves the archive to executors as long as the session lives.
    """
    name = "blendwise-package.zip"
    if any(path.endswith(name) for path in spark.sparkContext.listFiles):
        return
    archive, package = Path(tempfile.mkdtemp(prefix="blendwise-")) / name, Path(__file__).parent
    with zipfile.ZipFile(archive, "w") as packed:
        for source in package.rglob("*.py"):
            packed.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
