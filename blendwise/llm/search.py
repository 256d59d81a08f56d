"""Ranked lexical search: the best documents for each of many texts, exactly.

A term is a run of letters, digits and non-ASCII characters, A-Z in lower case.
A document's score for an item is a sum of impacts, one per term of the item:
rare terms, frequent use and short documents weigh more.

The corpus is read once per block of items.  That pass keeps, per document, its
length and how often it has each term asked for.  Corpus statistics follow by
aggregation.  Tasks then cut their documents into segments and hold a posting
list per term with a sparse table for range maxima over it.  An interval of
documents cannot score more than the sum of its terms' largest impacts, so the
search opens intervals best first, scores the document of the largest impact in
each and splits there, until no interval can reach the best ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendwise.llm.columns import stored
from blendwise.llm.words import chunks, split_words

# Bytes as terms see them: A-Z in lower case, every other ASCII character that is no letter or digit a space.
_TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_TERM_BYTES[65:91] += 32
_NULL_ID = np.iinfo(np.int64).min
# Intervals opened at a time: enough to keep numpy busy, few enough to stay close to best-first order.
WAVE = 64


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term in order, and where each text's terms begin."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_TERM_BYTES[data])])
    words = split_words(plain)
    return words.hashes, words.first


@dataclass(frozen=True)
class Items:
    """A block of items: ``terms`` ascending, and each item's places in them with repeats."""

    ids: list
    terms: np.ndarray
    asked: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        hashes, first = term_hashes(pa.array(texts, pa.string()))
        terms = np.unique(hashes)
        return cls(ids, terms, [np.unique(np.searchsorted(terms, hashes[a:b]), return_counts=True)
                                for a, b in zip(first, first[1:])])


def postings(documents: DataFrame, terms: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """Per document with a term: doc_id, n (its terms), and the places and uses of the terms asked for."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch.column(1)):
                hashes, first = term_hashes(batch.column(1).slice(start, end - start))
                at = np.searchsorted(terms, hashes)
                found = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes) if len(terms) else at[:0]
                owner = np.searchsorted(first, found, "right") - 1
                pairs, uses = np.unique(owner * len(terms) + at[found], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(end - start + 1) * len(terms)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(np.diff(first), pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(pairs % max(len(terms), 1), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(uses, pa.int32()))],
                    ["doc_id", "n", "terms", "uses"])

    return (documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, uses array<int>").where("n > 0"))


@dataclass(frozen=True)
class Statistics:
    """What the scores need to know of the whole corpus."""

    documents: int
    length: int
    weights: np.ndarray  # of each term

    @classmethod
    def of(cls, found: DataFrame, n_terms: int) -> Statistics:
        """``found`` as by :func:`postings`; one row per term asked for comes to the driver."""
        total = found.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
        holders = np.zeros(n_terms, np.int64)
        for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[row["term"]] = row["count"]
        n = total["n"]
        return cls(n, total["length"], np.array(
            [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64))

    def impacts(self, terms: np.ndarray, uses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of the given length that uses it so often."""
        m = 75 + 25 * lengths * self.documents // self.length
        return self.weights[terms] * (1_000_000_000 * uses // (1000 * uses + 12 * m))


class Segment:
    """Posting lists of some documents, in the order of their ids, one after the other by term."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        keys = terms * len(ids) + place[owner]
        by_term = np.argsort(keys)
        self.keys, self.impacts = keys[by_term], impacts[by_term]
        self.lists = np.searchsorted(self.keys, np.arange(n_terms + 1) * len(ids))
        # best[k][i] is the first posting of the largest impact among the 2**k from i on.
        self.best = [np.arange(len(keys), dtype=np.int32)]
        longest, step = int(np.diff(self.lists).max(initial=0)), 1
        while 2 * step <= longest:
            last = self.best[-1]
            self.best.append(self._better(last[:-step], last[step:]))
            step *= 2
        # Levels are padded to one length, so that one lookup serves lists of all lengths.
        self.best = np.stack([np.pad(level, (0, len(keys) - len(level))) for level in self.best])

    def _better(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[b] > self.impacts[a], b, a)

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting of the largest impact in each non-empty range."""
        level = np.frexp(end - start)[1] - 1
        return self._better(self.best[level, start], self.best[level, end - (1 << level)])

    def search(self, terms: np.ndarray, repeats: np.ndarray, top: Top) -> None:
        """Add the segment's documents that belong to the best to ``top``."""
        held = self.lists[terms + 1] > self.lists[terms]
        terms, repeats = terms[held], repeats[held]
        if not len(terms):
            return
        base = terms * len(self.ids)
        # An interval is its first document and, per term, a range of postings.
        first, start, end = np.zeros(1, np.int64), self.lists[terms][None], self.lists[terms + 1][None]
        bound, split = self._bounds(start, end, repeats, base)
        while len(bound):
            # Of equal bounds, intervals of smaller ids go first: they win ties.
            now = np.lexsort((first, -bound))[:WAVE]
            doc = split[now]
            at = np.searchsorted(self.keys, base + doc[:, None])
            hit = (at < end[now]) & (self.keys[np.minimum(at, len(self.keys) - 1)] == base + doc[:, None])
            scores = (hit * repeats * self.impacts[np.minimum(at, len(self.keys) - 1)]).sum(axis=1)
            top.add(scores, self.ids[doc])
            halves = (np.concatenate([first[now], doc + 1]), np.concatenate([start[now], at + hit]),
                      np.concatenate([at, end[now]]))
            new_bound, new_split = self._bounds(*halves[1:], repeats, base)
            rest = np.ones(len(bound), bool)
            rest[now] = False
            first, start, end = (np.concatenate([old[rest], new]) for old, new in zip((first, start, end), halves))
            bound, split = np.concatenate([bound[rest], new_bound]), np.concatenate([split[rest], new_split])
            open_ = top.reachable(bound, self.ids[np.minimum(first, len(self.ids) - 1)])
            first, start, end, bound, split = (x[open_] for x in (first, start, end, bound, split))

    def _bounds(self, start: np.ndarray, end: np.ndarray, repeats: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most a document of each interval can score, and the document of the largest impact in it."""
        row, term = np.nonzero(end > start)
        best = self.largest(start[row, term], end[row, term])
        most = np.zeros(start.shape, np.int64)
        most[row, term] = self.impacts[best] * repeats[term]
        doc = np.zeros(start.shape, np.int64)
        doc[row, term] = self.keys[best] - base[term]
        return most.sum(axis=1), doc[np.arange(len(doc)), most.argmax(axis=1)]


class Top:
    """The ``k`` best documents so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]

    def reachable(self, bound: np.ndarray, first_id: np.ndarray) -> np.ndarray:
        """Whether documents with ids from ``first_id`` on and scores up to ``bound`` can enter."""
        if len(self.scores) < self.k:
            return bound > 0
        return (bound > self.scores[-1]) | ((bound == self.scores[-1]) & (first_id < self.ids[-1]))


def search_block(found: DataFrame, items: Items, k: int, segment_postings: int) -> DataFrame:
    """Each task's best ``k`` documents for every item: item (its number), doc_id, score."""
    statistics = Statistics.of(found, len(items.terms))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [Top(k) for _ in items.asked]

        def finish(part: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(part).combine_chunks()
            ids, lengths = (table.column(c).fill_null(_NULL_ID).to_numpy() for c in ("doc_id", "n"))
            uses_per_doc = table.column("terms").combine_chunks().value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(ids)), uses_per_doc)
            terms, uses = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "uses"))
            segment = Segment(ids, owner, terms, statistics.impacts(terms, uses, lengths[owner]), len(items.terms))
            for top, (asked, repeats) in zip(tops, items.asked):
                segment.search(asked, repeats, top)

        part, size = [], 0
        for batch in batches:
            part.append(batch)
            size += len(batch.column(2).flatten())
            if size >= segment_postings:
                finish(part)
                part, size = [], 0
        if part:
            finish(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(tops)), [len(t.ids) for t in tops]), pa.int32()),
             pa.array([None if i == _NULL_ID else i for t in tops for i in t.ids.tolist()], pa.int64()),
             pa.array([s for t in tops for s in t.scores.tolist()], pa.int64())], ["item", "doc_id", "score"])

    return found.mapInArrow(best, "item int, doc_id bigint, score bigint")


def search(documents: DataFrame, items: DataFrame, k: int = 20, item_id: str = "item_id", item_text: str = "text",
           doc_id: str = "doc_id", text: str = "text", block_items: int = 5_000,
           segment_postings: int = 1 << 19) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank, doc_id, score.

    Equal scores rank by ascending ``doc_id`` (a whole number; null is smallest).
    Only documents that share a term that weighs something are ranked, so an item
    may have fewer, and one without terms has none.  Null text has no terms.
    Every row of either table stands for itself, also if it repeats another.

    Items are searched for in blocks of about ``block_items``, each with a pass over
    the documents; ``segment_postings`` bounds the memory of a task.
    """
    spark = documents.sparkSession
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text"))
    blocks = max(1, math.ceil(asked.count() / block_items))
    out = None
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = Items.of([r["item_id"] for r in rows], [r["text"] for r in rows])
        found = stored(postings(documents, block.terms, doc_id, text), "search-postings")
        names = spark.createDataFrame(list(enumerate(block.ids)),
                                      f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = (search_block(found, block, k, segment_postings)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        out = best if out is None else out.union(best)
    return out
