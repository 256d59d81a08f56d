"""Drop lines that many documents share, keeping each in one document only.

Only hashes of lines travel: each line that is long enough becomes a row of
document, position and hash.  The rows are range-partitioned by hash and
document and sorted by position within, so a line that stands in every document
is spread over many tasks; each task takes the first occurrence per document from
its sorted stream, and only counts and the last document per hash meet afterwards.

The outcome is one sparse bitmap per document that loses lines: a map from the
number of a 64-line word to the bits of its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendwise.llm.columns import SPACE_CHARS, ascii_lower, free_name, stored, text_of


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACE_CHARS)))


def lines_of(text: str | Column) -> Column:
    """The text's lines; null or empty text is one empty line."""
    return F.split(text_of(text), "\n", -1)


def dropped_lines(documents: DataFrame, min_documents: int = 5, min_chars: int = 40,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bitmaps of the lines to drop: doc_id, text_hash, dropped (map of word number to bits).

    A key of at least ``min_chars`` code points found in at least
    ``min_documents`` documents loses all its lines except those in the largest
    document id that holds it.  Rows are told apart by id and text, so repeated
    rows are one document, and a null id is the smallest.
    """
    lines = (documents
             .select(F.col(doc_id).alias("doc_id"), F.xxhash64(text_of(text)).alias("text_hash"),
                     F.posexplode(lines_of(text)).alias("position", "line"))
             .select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("line"))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "text_hash", "position",
                     F.xxhash64("line").alias("key"), F.xxhash64(F.lit("check"), "line").alias("check")))
    lines = stored(lines, "line-hashes")
    shared = stored(
        first_occurrences(lines).groupBy("key", "check")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents).select("key", "check", "keeper"), "shared-lines")
    bit = F.expr("shiftleft(1L, position % 64)")
    return (lines.join(shared, ["key", "check"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_hash", F.expr("position div 64").cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def first_occurrences(lines: DataFrame) -> DataFrame:
    """Each line's first place in every document: key, check, doc_id, position.

    The window asks for the order that the rows already have, so it reads them as a
    stream, without another shuffle or sort.
    """
    in_document = Window.partitionBy("key", "check", "doc_id").orderBy("position")
    return (lines.select("key", "check", "doc_id", "position")
            .repartitionByRange("key", "check", "doc_id")
            .sortWithinPartitions("key", "check", "doc_id", "position")
            .withColumn("occurrence", F.row_number().over(in_document)).where("occurrence = 1").drop("occurrence"))


def is_dropped(dropped: Column, position: Column) -> Column:
    bits = F.coalesce(F.element_at(dropped, F.floor(position / 64).cast("int")), F.lit(0))
    return F.getbit(bits, (position % 64).cast("int")) == 1


def drop_shared_lines(documents: DataFrame, min_documents: int = 5, min_chars: int = 40,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the dropped lines, plus a struct ``lines`` that says what was done.

    It has ``total`` (lines before), ``dropped`` (lines lost) and ``bitmap`` (null
    when none).  Documents that lose nothing keep their text as it is, null included.
    """
    bitmaps = dropped_lines(documents, min_documents, min_chars, doc_id, text)
    name = free_name(documents, "lines")
    of_doc, of_text = free_name(documents, "_doc_id"), free_name(documents, "_text_hash")
    found = bitmaps.select(F.col("doc_id").alias(of_doc), F.col("text_hash").alias(of_text), F.col("dropped").alias(name))
    joined = documents.join(found, documents[doc_id].eqNullSafe(F.col(of_doc))
                            & (F.xxhash64(text_of(documents[text])) == F.col(of_text)), "left")
    bitmap, lines = F.col(name), lines_of(documents[text])
    kept = F.array_join(F.filter(lines, lambda _, i: ~is_dropped(bitmap, i)), "\n")
    lost = F.aggregate(F.map_values(bitmap), F.lit(0), lambda n, word: n + F.bit_count(word))
    return joined.select(
        *(F.when(bitmap.isNull(), documents[c]).otherwise(kept).alias(c) if c == text else documents[c]
          for c in documents.columns),
        F.struct(F.size(lines).cast("bigint").alias("total"),
                 F.coalesce(lost, F.lit(0)).cast("bigint").alias("dropped"), bitmap.alias("bitmap")).alias(name))
