"""Cut a corpus into shards of near equal size that never part equal texts.

Texts are hashed into 65,536 ordered cells, so all copies of a text share a
cell.  A cell is the atomic unit of the cut: one aggregation gives the cell
sizes, the smallest shard capacity for which a greedy pass gets by with the
wanted number of shards is found by binary search, and the ordered cells are
cut there.  A cell larger than an even share (a text copied very often) gets a
shard of its own first, so the others still come out even.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendwise.llm.columns import free_name, text_of
from blendwise.operators.ordering import global_ordinal

CELL_BITS = 16


def smallest_capacity(ends: list[int], shards: int) -> int:
    """Least capacity with which contiguous groups, ending at the sums ``ends``, fit into ``shards``."""
    def fits(capacity: int) -> bool:
        used, start = 0, 0
        while start < len(ends) and used < shards:
            full = bisect_right(ends, (ends[start - 1] if start else 0) + capacity)
            if full == start:
                return False
            used, start = used + 1, full
        return start == len(ends)

    low, high = 0, ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Index of the first group of each shard, for the smallest possible largest shard.

    Within that capacity each shard ends as near as possible to an even share of
    what is left, instead of leaving the last shard what the greedy pass spares.
    """
    ends = list(accumulate(sizes))
    total, capacity = (ends[-1] if ends else 0), smallest_capacity(ends, shards)
    # From the right: the first group from which k shards still suffice.
    suffices = [len(sizes)]
    for _ in range(shards):
        last = suffices[-1]
        reach = (ends[last - 1] if last else 0) - capacity
        suffices.append(bisect_left(ends, reach) + 1 if reach > 0 else 0)
    starts = [0]
    for left in range(shards - 1, 0, -1):
        start = starts[-1]
        before = ends[start - 1] if start else 0
        even = before + (total - before) / (left + 1)
        cut = bisect_left(ends, even)
        if cut < len(ends) and ends[cut] - even < even - (ends[cut - 1] if cut else 0):
            cut += 1
        starts.append(min(max(cut, suffices[left], start), bisect_right(ends, before + capacity)))
    return starts


def cut_cells(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards of the oversized cells, and the first cell of each other shard."""
    alone: dict[int, int] = {}
    left = sum(sizes.values())
    for cell, size in sorted(sizes.items(), key=lambda x: -x[1]):
        if len(alone) >= shards - 1 or size * (shards - len(alone)) <= left:
            break
        alone[cell] = len(alone)
        left -= size
    cells = sorted(set(sizes) - set(alone))
    starts = contiguous_cuts([sizes[c] for c in cells], shards - len(alone))
    return alone, [cells[i] if i < len(cells) else 1 << CELL_BITS for i in starts]


def shard_of(cell: Column, alone: dict[int, int], starts: list[int]) -> Column:
    """The shard of a cell: its own, or the last one that starts at or before it."""
    bounds = F.array(*(F.lit(s) for s in starts[1:])) if starts[1:] else F.array().cast("array<int>")
    shard = F.lit(len(alone)) + F.size(F.filter(bounds, lambda s: s <= cell))
    for own, number in alone.items():
        shard = F.when(cell == own, number).otherwise(shard)
    return shard.cast("int")


def with_shard(documents: DataFrame, shards: int, text: str = "text", row_bytes: int = 8,
               name: str = "shard") -> DataFrame:
    """``documents`` with the number of their shard in column ``name``.

    A row counts as its text's UTF-8 bytes plus ``row_bytes``; null text counts as
    empty text.  Some shards stay empty when there are fewer texts than shards.
    """
    body = text_of(text)
    cell = F.shiftrightunsigned(F.xxhash64(body), 64 - CELL_BITS).cast("int")
    size = (F.octet_length(body) + row_bytes).cast("bigint")
    # At most one row per cell, however many documents there are.
    sizes = {r["cell"]: r["size"] for r in
             documents.groupBy(cell.alias("cell")).agg(F.sum(size).alias("size")).collect()}
    return documents.withColumn(name, shard_of(cell, *cut_cells(sizes, shards)))


def assign_shards(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  row_bytes: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in its shard).

    Repeated rows get a slot each.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    placed = with_shard(rows, shards, row_bytes=row_bytes).select(
        "doc_id", (F.octet_length("text") + row_bytes).cast("bigint").alias("size"),
        F.crc32("text").alias("text_crc32"), "shard", F.xxhash64("text").alias("hash"))
    ordered = global_ordinal(placed, ["shard", "hash", "doc_id"])
    firsts = ordered.groupBy(F.col("shard").alias("own")).agg(F.min("ordinal").alias("first"))
    return (ordered.join(F.broadcast(firsts), F.col("shard") == F.col("own"))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("ordinal") - F.col("first")).alias("slot")))


def write_shards(documents: DataFrame, shards: int, path: str, text: str = "text") -> None:
    """Write the documents to ``path``, one folder ``<name>=N`` per shard."""
    name = free_name(documents, "shard")
    (with_shard(documents, shards, text, name=name)
     .hint("rebalance", name).write.partitionBy(name).parquet(path))
