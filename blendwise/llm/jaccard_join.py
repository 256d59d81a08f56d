"""Exact join of documents whose word shingles have a Jaccard similarity of 0.8 or more.

Jaccard distance is a metric, and the join uses it as one; the result is the
connected components of all links, without listing all pairs of a group.

1. *Few can match.*  A document links to another only if 80% of its shingles
   occur there, so one whose shingles hardly occur elsewhere has no links.
   Counting this on the smallest hashes of each document, and then on whole
   sets, leaves only documents of near copies.
2. *Pivots and regions.*  Two linked documents share one of the smallest
   ``n - ceil(0.8 n) + 1`` hashes of each, and their sizes are alike.  Every such
   hash elects as pivots, one for each band of sizes, the document whose shingles
   are most common among those that have it, and a document joins the regions of
   all pivots its hashes elected.  Linked documents therefore meet in at least one
   region, and documents of very different sizes are not compared.
3. *Windows.*  Documents within distance 0.2 of their pivot link to it and need
   no further comparison among themselves.  One farther away, at distance d, can
   only link to documents at a distance of at least d - 0.2 from the same pivot;
   those near the boundary are compared with it, in blocks of bounded size.
4. Links become components in rounds of joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwise.llm.columns import early_filter, free_name, stored
from blendwise.llm.components import components
from blendwise.llm.words import chunks, mix, shingle_sets, spread

WORDS = 5
# Linked when 100 * intersection >= 80 * union.
PERCENT = 80
# The first count looks at this share of each document's hashes, smallest first.
FIRST_LOOK = 0.25
# Hashes are counted in ranges of about this many, each by one task.
RANGE_ENTRIES, MIN_RANGES = 1_000_000, 32
# Sizes within a band differ by this factor at most; it is above that of linked documents, 1.25.
BAND = 1.26
# Documents compared with each other in one block.
BLOCK = 1000

Sets = tuple[np.ndarray, np.ndarray, np.ndarray]  # key per set, all hashes, where each set begins


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key for each set of hashes; the empty set's is 0."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)), out=sums[1:])
    sizes = np.diff(first)
    return np.where(sizes > 0, mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


def sets_of_texts(batch: pa.RecordBatch) -> Iterator[Sets]:
    texts = batch.column("text")
    for a, b in chunks(texts):
        hashes, first = shingle_sets(texts.slice(a, b - a), WORDS)
        yield set_keys(hashes, first), hashes, first


def sets_of_arrays(batch: pa.RecordBatch) -> Iterator[Sets]:
    lists = batch.column("hashes")
    first = lists.offsets.to_numpy().astype(np.int64)
    yield (batch.column("key").to_numpy().view(np.uint64),
           lists.values.to_numpy()[first[0]:first[-1]].view(np.uint64), first - first[0])


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for key, _, first in sets_of_texts(batch):
            keys.append(key)
            sizes.append(np.diff(first))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), np.concatenate(keys).view(np.int64),
                                          np.concatenate(sizes).astype(np.int64)], ["doc_id", "key", "n_shingles"])


def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for keys, hashes, first in sets_of_texts(batch):
            n = len(first) - 1
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
            found = pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n),
                                                batch.column("key").slice(row, n), lists], ["doc_id", "key", "hashes"])
            # Another text under the same id has another key.
            yield found.filter(pa.array(keys.view(np.int64) == found.column("key").to_numpy()))
            row += n


def packer(sets_of: Callable[[pa.RecordBatch], Iterator[Sets]], share: float, ranges: int):
    """Sends hashes to the task of their range, packed; one entry per hash and chunk.

    Sets that share a hash within a chunk are counted here, so a hash that many
    sets have costs one entry per chunk.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, hashes, first in sets_of(batch):
                keys, one = np.unique(keys, return_index=True)
                sizes = np.diff(first)[one]
                at, owner = spread(first[:-1][one], np.ceil(sizes * share).astype(np.int64))
                h = hashes[at]
                order = np.argsort(h)
                h, owner = h[order], owner[order]
                begins = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, np.int64)
                held = np.diff(np.append(begins, len(h)))
                here = np.repeat(held, held)
                counted = np.bincount(owner[here > 1], minlength=len(keys))
                weight = np.bincount(owner[here > 1], here[here > 1], minlength=len(keys)).astype(np.int64)
                some = np.flatnonzero(counted)
                sent = [(h[begins], keys[owner[begins]], held, np.zeros(len(begins), np.int64)),
                        (np.zeros(len(some), np.uint64), keys[some], counted[some], weight[some])]
                h, k, n, w = (np.concatenate(x) for x in zip(*sent))
                kind = np.repeat([0, 1], [len(begins), len(some)]).astype(np.int8)
                where = (mix(np.where(kind == 0, h, k)) % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(where, kind="stable")
                where = where[order]
                cuts = np.flatnonzero(np.append(True, where[1:] != where[:-1])) if len(where) else []
                ends = np.append(cuts[1:], len(where)) if len(where) else []
                columns = [x[order] for x in (h, k, n.astype(np.int32), w.astype(np.int32), kind)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where[cuts] if len(where) else [], pa.int64()),
                     *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for x in columns)],
                    ["range", "h", "k", "n", "w", "kind"])
    return pack


def count_range(table: pa.Table) -> pa.Table:
    """Per set, how many of the range's hashes other sets have too, and how many sets have them."""
    h, k, n, w, kind = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in
                        (("h", np.uint64), ("k", np.uint64), ("n", np.int32), ("w", np.int32), ("kind", np.int8)))
    counted = kind == 1
    done_k, done_n, done_w = k[counted], n[counted].astype(np.int64), w[counted].astype(np.int64)
    h, k, n = h[~counted], k[~counted], n[~counted]
    order = np.lexsort((n, k, h))
    h, k, n = h[order], k[order], n[order]
    if len(h):
        # The same set in several chunks is one set.
        new = np.append(True, (h[1:] != h[:-1]) | (k[1:] != k[:-1]) | (n[1:] > 1))
        h, k, n = h[new], k[new], n[new]
        begins = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
        total = np.add.reduceat(n.astype(np.int64), begins)
        total = np.repeat(total, np.diff(np.append(begins, len(h))))
        shared = (total > 1) & (n == 1)
        done_k = np.concatenate([done_k, k[shared]])
        done_n = np.concatenate([done_n, np.ones(int(shared.sum()), np.int64)])
        done_w = np.concatenate([done_w, total[shared]])
    keys, at = np.unique(done_k, return_inverse=True)
    return pa.table({"key": keys.view(np.int64),
                     "shared": np.bincount(at, done_n, minlength=len(keys)).astype(np.int64),
                     "weight": np.bincount(at, done_w, minlength=len(keys)).astype(np.int64)})


def shared_hashes(rows: DataFrame, sets_of, share: float, entries: int) -> DataFrame:
    """Per set key: ``shared``, at least the number of its looked-at hashes that other sets have, and ``weight``."""
    # A set gets one count from each range with a hash of its own, so there are no more ranges than needed.
    ranges = max(MIN_RANGES, entries // RANGE_ENTRIES)
    packed = rows.mapInArrow(packer(sets_of, share, ranges),
                             "range long, h binary, k binary, n binary, w binary, kind binary")
    return (packed.groupBy("range").applyInArrow(count_range, "key long, shared long, weight long")
            .groupBy("key").agg(F.sum("shared").alias("shared"), F.sum("weight").alias("weight")))


def compare_block(table: pa.Table) -> pa.Table:
    """Links between the askers of a block and its other documents."""
    table = table.combine_chunks()
    asks = table.column("asks").to_numpy(zero_copy_only=False)
    ids, lists = table.column("doc_id").to_numpy(), table.column("hashes").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    first = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.to_numpy()
    sizes = np.diff(first)
    there = np.flatnonzero(~asks)
    at, owner = spread(first[:-1][there], sizes[there])
    order = np.argsort(values[at])
    h, owner = values[at][order], owner[order]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(asks):
        own = values[first[i]:first[i + 1]]
        low, high = np.searchsorted(h, own, "left"), np.searchsorted(h, own, "right")
        both = np.bincount(owner[spread(low, high - low)[0]], minlength=len(there))
        union = sizes[i] + sizes[there] - both
        found = ids[there[100 * both >= PERCENT * union]]
        found = found[found != ids[i]]
        a.append(np.full(len(found), ids[i]))
        b.append(found)
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all linked documents of ``sets`` (doc_id, hashes ascending, weight)."""
    n = F.size("hashes")
    # ceil(0.8 n) in whole numbers
    needed = F.floor((n * PERCENT + 99) / 100).cast("int")
    # Linked documents are in one band of sizes or in two next to each other.
    band = F.floor(F.log(n.cast("double")) / math.log(BAND)).cast("int")
    cells = (sets.select("doc_id", "weight", band.alias("band"), F.explode(F.slice("hashes", 1, n - needed + 1)).alias("cell"))
             .withColumn("band", F.explode(F.array("band", F.col("band") + 1))))
    pivots = (cells.groupBy("cell", "band")
              .agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("pivot"), F.count(F.lit(1)).alias("held"))
              .where("held > 1"))
    # Where only the pivot has a document's hashes too, there is nothing else to compare it with.
    # Stored, so the hashes sent for the election are gone from the disks before whole sets are sent.
    placed = stored(cells.join(pivots, ["cell", "band"]).where("doc_id != pivot")
                    .groupBy("pivot", "doc_id").agg((F.max("held") > 2).alias("others")), "pivots-of-documents")
    centre = sets.select(F.col("doc_id").alias("pivot"), F.col("hashes").alias("centre"))
    both = F.size(F.array_intersect("hashes", "centre"))
    union = F.size("hashes") + F.size("centre") - both
    near = stored(placed.join(sets.select("doc_id", "hashes"), "doc_id").join(centre, "pivot")
                  .select("pivot", "doc_id", "others", (100 * both >= PERCENT * union).alias("linked"),
                          (1 - both / union).alias("distance")), "pivot-distances")

    radius = 1 - PERCENT / 100 + 1e-9
    crowd = near.where("others")
    regions = (crowd.groupBy("pivot").agg(F.min(F.when(~F.col("linked"), F.col("distance"))).alias("edge"),
                                          F.count_if(~F.col("linked")).alias("outside"),
                                          F.count(F.lit(1)).alias("n"))
               .where("outside > 0 and n > 1"))
    # Documents beyond the radius ask; they and those near the boundary answer.
    open_ = (crowd.join(regions, "pivot").where(~F.col("linked") | (F.col("distance") >= F.col("edge") - radius))
             .withColumn("rows", F.ceil(F.col("n") / BLOCK)).withColumn("columns", F.ceil(F.col("outside") / BLOCK)))
    own = F.xxhash64("doc_id")
    answers = open_.select("pivot", "doc_id", F.lit(False).alias("asks"), F.pmod(own, "rows").alias("row"),
                           F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    asks = (open_.where(~F.col("linked"))
            .select("pivot", "doc_id", F.lit(True).alias("asks"),
                    F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
                    F.pmod(own, "columns").alias("column")))
    found = (answers.union(asks).join(sets.select("doc_id", "hashes"), "doc_id")
             .groupBy("pivot", "row", "column").applyInArrow(compare_block, "a long, b long"))
    return near.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).union(found)


def near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id it is linked with.

    Ids are integers.  Links are transitive; a document is linked with itself.  A
    text of one to four words is one shingle; null text and text without words have
    none and no links.  Documents of equal shingles are one class; a row without an
    id belongs to the class of its text, or stands alone without a component.
    """
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(rows.mapInArrow(sign, "doc_id long, key long, n_shingles long"), "shingle-keys")
    classes = (signed.where("n_shingles > 0").groupBy("key", "n_shingles")
               .agg(F.min("doc_id").alias("first")))
    total = signed.agg(F.sum("n_shingles")).first()[0] or 0

    # Of the first ceil(0.25 n) hashes of each of two linked sets, some are common.
    looked = shared_hashes(rows, sets_of_texts, FIRST_LOOK, int(total * FIRST_LOOK))
    enough = (FIRST_LOOK - 1 + PERCENT / 100) * PERCENT / 100
    # Stored, so the hashes sent for counting are gone from the disks before the texts are sent.
    maybe = stored(classes.join(looked, "key").where(F.col("shared") >= F.floor(F.col("n_shingles") * enough))
                   .select(F.col("first").alias("doc_id"), "key", "n_shingles"), "maybe-copies")
    with early_filter(rows.sparkSession, maybe.count()):
        sets = stored(rows.join(maybe.where("n_shingles > 0").select("doc_id", "key"), "doc_id")
                      .select("doc_id", "key", "text").mapInArrow(with_sets, "doc_id long, key long, hashes array<long>"),
                      "shingle-sets")
    looked = shared_hashes(sets, sets_of_arrays, 1.0, total)
    near = stored(maybe.join(looked, "key").where(100 * F.col("shared") >= PERCENT * F.col("n_shingles"))
                  .select("key", "n_shingles", (F.col("weight") / F.col("n_shingles")).alias("weight")), "shared-hashes")
    with early_filter(rows.sparkSession, near.count()):
        sets = stored(sets.join(near.where("n_shingles > 0"), "key").select("doc_id", "hashes", "weight"), "near-sets")

    joined = components(links(sets))
    classes = (classes.join(joined, F.col("first") == F.col("node"), "left")
               .select("key", "n_shingles", F.coalesce("component", "first").alias("component")))
    return (signed.join(classes, ["key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` without their near copies: of each group the row with the smallest id stays.

    Rows that repeat an id are rows of their own, and a row without an id stays
    only if no other row of its group has one.  Texts without words all stay.
    """
    unclear = documents.groupBy(F.col(doc_id).alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1 or id is null")
    row, stays = free_name(documents, "row"), free_name(documents, "stays")
    if unclear.isEmpty():
        first = near_copies(documents, doc_id, text).where("doc_id = component_id").select(F.col("doc_id").alias(stays))
        return documents.join(first, F.col(doc_id) == F.col(stays), "left_semi")
    # Ids don't tell the rows apart, so they get numbers, stored to stay the same in every scan.
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_copies(numbered, row, text).select(F.col("doc_id").alias("member"), "component_id")
    ids = numbered.select(F.col(row).alias("member"), F.col(doc_id).alias("id"))
    first = (groups.join(ids, "member").groupBy("component_id")
             .agg(F.min_by("member", F.struct(F.col("id").isNull(), "id", "member")).alias(stays))
             .select(stays))
    return numbered.join(first, F.col(row) == F.col(stays), "left_semi").drop(row)
