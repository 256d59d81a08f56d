"""Column expressions shared by the corpus operators.

Words are runs of characters other than the six ASCII white-space characters.
Null text counts as empty text everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.runtime import fresh_dir, setting

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_of(text: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def n_words(text: str | Column) -> Column:
    """Number of words: every word with the space before it becomes one letter."""
    marks = F.regexp_replace(text_of(text), f"{SPACE}*+{WORD}++", "w")
    return F.length(F.rtrim(marks, F.lit(SPACE_CHARS))).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def draw_of(key: str | Column, seed: int) -> Column:
    """A seeded, evenly spread number from 0 to 2**63 - 1 for a row's key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also when ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


@contextmanager
def early_filter(spark: SparkSession, keys: int) -> Iterator[None]:
    """Joins planned inside drop most rows without a partner before the shuffle.

    Spark does so with a Bloom filter of the smaller side's keys, of which there are
    about ``keys``; that side needs a condition to be considered.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    bits = min(max(10 * keys, 1 << 16), 1 << 26)
    with (setting(spark, f"{prefix}.applicationSideScanSizeThreshold", "0"), setting(spark, f"{prefix}.creationSideThreshold", "1g"),
          setting(spark, f"{prefix}.expectedNumItems", str(max(keys, 1))), setting(spark, f"{prefix}.maxNumItems", str(max(keys, 1))),
          setting(spark, f"{prefix}.numBits", str(bits))):
        yield


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the same rows even if an executor is lost meanwhile.  The
    shuffle files behind them go as soon as the table is written, so a chain of
    steps holds those of one step at a time.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
