"""Token ids packed into rows of fixed length for training.

Documents longer than a row are split into full rows and a rest; nothing is cut
off.  The rests and the shorter documents are packed best-fit-decreasing: the
longest first, each into the open row with the least space that still holds it.
A segment tree over the possible amounts of free space finds that row.

Each task packs its own documents in groups of bounded size, so no shuffle is
needed and memory does not grow with the corpus.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The pattern remembers every character of a run of white space, so long runs are encoded without it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# Tokens packed together.
GROUP_TOKENS = 4_000_000


class FreeSpace:
    """Open rows by free space, with a tree that finds the least sufficient space."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def put(self, row: int, space: int) -> None:
        self.rows.setdefault(space, []).append(row)
        node = self.leaves + space
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least space of at least ``size``, and that space."""
        node = self.leaves + size
        while not self.any[node]:
            # Up until a right neighbour holds larger spaces.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        space = node - self.leaves
        row = self.rows[space].pop()
        if not self.rows[space]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return row, space


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Items (by index) of each row; no item is longer than a row."""
    rows: list[list[int]] = []
    free = FreeSpace(length)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        row, space = free.take(sizes[item]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if space > sizes[item]:
            free.put(row, space - sizes[item])
    return rows


def load_ranks(path: str) -> dict[bytes, int]:
    """A .tiktoken file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Token ids of texts; runs of white space may be of any length."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words, self.whole = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                  for name, pattern in (("words", PATTERN), ("whole", r"[\s\S]+")))

    def ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The pattern leaves a run's last character to the word that follows.
            end = run.end() - (run.end() < len(text))
            parts += [(self.words, text[at:run.start()]), (self.whole, text[run.start():end])]
            at = end
        return np.concatenate([e.encode_to_numpy(part, disallowed_special=()) for e, part in [*parts, (self.words, text[at:])]])


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], length: int = 2048,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``length`` ids, with what a training job needs to keep documents apart.

    * ``ids``: the row as little-endian bytes, 16 bits per id (32 if the vocabulary needs them)
    * ``cu_seqlens``: 0 and the cumulative lengths of its segments
    * ``positions``: where in its document each segment begins; 0 resets the position
    * ``doc_ids``: the document of each segment

    Each document ends with the id after the vocabulary, so that null and empty
    text are one id; the same id fills up the end of a row.  Repeated rows are
    packed as often as they stand in the table.
    """
    end = max(ranks.values()) + 1
    kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    id_type = documents.schema[doc_id].dataType.simpleString()

    def pack(group: list[tuple[object, np.ndarray]], of: pa.DataType) -> pa.RecordBatch:
        parts = [(doc, at, ids[at:at + length]) for doc, ids in group for at in range(0, len(ids), length)]
        rows = best_fit([len(p[2]) for p in parts], length)
        matrix = np.full((len(rows), length), end, kind)
        ends = []
        for row, items in zip(matrix, rows):
            ends.append(np.cumsum([0, *(len(parts[i][2]) for i in items)]))
            for i, a, b in zip(items, ends[-1], ends[-1][1:]):
                row[a:b] = parts[i][2]
        return pa.RecordBatch.from_arrays(
            [pa.array([row.tobytes() for row in matrix], pa.binary()), pa.array(ends, pa.list_(pa.int32())),
             pa.array([[parts[i][1] for i in items] for items in rows], pa.list_(pa.int64())),
             pa.array([[parts[i][0] for i in items] for items in rows], pa.list_(of))],
            ["ids", "cu_seqlens", "positions", "doc_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        group, tokens, of = [], 0, pa.null()
        for batch in batches:
            of = batch.column("doc_id").type
            for doc, body in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encoder.ids(body.as_py() or ""), end).astype(kind)
                group.append((doc.as_py(), ids))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    yield pack(group, of)
                    group, tokens = [], 0
        if group:
            yield pack(group, of)

    return (documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, f"ids binary, cu_seqlens array<int>, positions array<long>, doc_ids array<{id_type}>"))
