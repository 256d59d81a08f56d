"""Exact deduplication with an extendible-hash index of texts on shared files.

Texts are equal when they are the same after each run of white space became
one space.  Every distinct text is one record of the index: its 64-bit key, its
SHA-256, the smallest document id that holds it and how many do.  Copies are
combined before the shuffle, so a text that fills a third of the corpus costs
one record per task.  Grouping compares the bytes of the texts themselves, so
texts whose keys collide stay separate records, chained under the same key.

The directory starts as one bucket and doubles while a bucket is overfull:
each split sends a bucket's records to two buckets by one more bit of the key.
A bucket is a contiguous range of keys, written by the task that owns it.  The
directory grows with the corpus, so it is a table of its own and buckets keep
their size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendwise.llm.columns import SPACE, stored, text_of
from blendwise.runtime import fresh_dir

# The finest entries of the directory would hold 1 / 2**SPARE_BITS of a bucket each if keys were even.
SPARE_BITS = 4


def normalized(text: str | Column) -> Column:
    return F.regexp_replace(text_of(text), f"{SPACE}++", " ")


def entry_of(key: str, bits: int) -> Column:
    """The finest directory entry of a key: its first ``bits`` bits."""
    return F.shiftrightunsigned(key, 64 - bits)


def directory_of(records: DataFrame, bucket_records: int, bits: int) -> DataFrame:
    """The bucket of each of the 2**bits finest entries that have records (key): entry, bucket.

    A bucket is named by its first entry.  It is the largest range of keys, of
    those that doubling gives, with up to ``bucket_records`` records.  A bucket of
    one entry is not split further; its records stay chained in it.
    """
    entries = records.groupBy(entry_of("key", bits).alias("entry")).agg(F.count(F.lit(1)).alias("n"))
    width = F.pow(F.lit(2.0), F.lit(bits) - F.col("depth")).cast("bigint")
    ranges = (entries.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
              .withColumn("bucket", F.col("entry") - F.col("entry") % width))
    fitting = (ranges.groupBy("depth", "bucket").agg(F.sum("n").alias("inside"))
               .where((F.col("inside") <= bucket_records) | (F.col("depth") == bits)).drop("inside"))
    return ranges.join(fitting, ["depth", "bucket"]).groupBy("entry").agg(F.min_by("bucket", "depth").alias("bucket"))


def write_index(documents: DataFrame, path: str, bucket_records: int = 4096,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of ``documents`` to the shared folder ``path`` and return its records.

    A bucket holds up to ``bucket_records`` records, at any size of the corpus;
    only keys that agree in all bits of the directory can make it larger.
    Records: key, text_sha256, keep_id, group_size, bucket.  Null text counts as
    empty; a null id never stays if another row has one.
    """
    body = documents.select(F.col(doc_id).alias("doc_id"), normalized(text).alias("body"))
    records = stored(
        body.groupBy(F.xxhash64("body").alias("key"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"), "dedup-records")
    bits = SPARE_BITS + math.ceil(math.log2(max(1.0, records.count() / bucket_records)))
    (records.withColumn("entry", entry_of("key", bits)).join(directory_of(records, bucket_records, bits), "entry")
     .drop("entry").repartition("bucket").sortWithinPartitions("bucket", "key")
     .write.parquet(path))
    return records.sparkSession.read.parquet(path)


def find_copies(documents: DataFrame, index: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``kept`` marks the row with the smallest id among equal texts.  Rows that
    repeat id and text are all marked alike.
    """
    body = normalized(text)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("key"),
                            F.sha2(body, 256).alias("text_sha256"))
    return (rows.join(index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index the documents in a new folder and look every one of them up."""
    index = write_index(documents, fresh_dir(documents.sparkSession, "dedup-index"), doc_id=doc_id, text=text)
    return find_copies(documents, index, doc_id, text)
