"""SentencePiece encoding and decoding of whole texts in bounded memory.

A text is a path through a lattice of vocabulary pieces.  The encoder goes
through it once, keeping for each position the last piece of the best path
there.  It looks back no further than the longest piece, and whenever the paths
to all positions that a later piece can start from run through one boundary, it
commits the ids before that boundary and forgets them.

What makes a path the best depends on the model.  For a unigram model it is the
sum of the piece scores.  For a byte-pair model exactly one piece can end the
encoding of each prefix: the one that the merge rules would leave standing next
to its predecessor.

Between characters that no piece has side by side, such as a letter and the
next space, all paths always converge.  Texts are cut there first, and each
distinct unit is encoded once per worker while it stays in a bounded cache.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from blendwise.llm.columns import free_name
from blendwise.llm.words import chunks, split_words, spread

SPACE_MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
# Units a worker remembers before it starts anew.
CACHE_UNITS = 600_000
Back = tuple[int, int, float]  # piece (-1: unknown character), its length, score of the path


class PieceModel:
    """Vocabulary of a SentencePiece model file's bytes, with spaces as plain spaces."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE) or rules.precompiled_charsmap \
                or rules.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("needs a unigram or byte-pair model with byte fallback and no text normalization")
        self.model, self.kind, self.prefix = model, proto.trainer_spec.model_type, rules.add_dummy_prefix
        self.ids, self.scores, self.bytes_of = {}, {}, []
        self.byte_ids = [0] * 256
        for i, piece in enumerate(proto.pieces):
            text = piece.piece.replace(SPACE_MARK, " ")
            if piece.type == BYTE:
                self.byte_ids[int(piece.piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece.piece[3:5], 16)]))
            elif piece.type in (NORMAL, USER_DEFINED):
                self.ids[text], self.scores[text] = i, piece.score
                self.bytes_of.append(text.encode())
            else:
                self.bytes_of.append(b"")
        self.longest = max(map(len, self.ids), default=1)
        self.texts = {i: t for t, i in self.ids.items()}
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        # Pieces and their ends, the latter without an id: a longer piece can end where only these do.
        self.endings = {text[i:]: self.ids.get(text[i:], -1) for text in self.ids for i in range(len(text))}
        self.neighbours: dict[int, bool] = {}

    def __reduce__(self):
        return PieceModel, (self.model,)

    @cached_property
    def joined(self) -> np.ndarray:
        """Which pairs of bytes some piece has side by side."""
        out = np.zeros((256, 256), bool)
        for text in self.ids:
            b = np.frombuffer(text.encode(), np.uint8)
            out[b[:-1], b[1:]] = True
        return out

    def merged(self, text: str) -> list[str]:
        """The text after merging the best-scored neighbours again and again, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not scored:
                break
            i = min(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stand_together(self, a: int, b: int) -> bool:
        """Whether merging would leave pieces ``a`` and ``b`` side by side."""
        if len(self.neighbours) > CACHE_UNITS:
            self.neighbours.clear()
        pair = [self.texts[a], self.texts[b]]
        known = self.neighbours[a << 32 | b] = self.merged(pair[0] + pair[1]) == pair
        return known

    def best_piece(self, text: str, end: int, base: int, back: list[Back]) -> Back:
        """The piece that ends the path of the best score to ``end``; ``back`` has those of ``base`` and after."""
        start = end - 1
        piece = self.endings.get(text[start:end], -1)
        score = self.unknown_score if piece < 0 else self.scores[text[start:end]]
        best = piece, 1, back[start - base][2] + score
        while start > base:
            start -= 1
            piece = self.endings.get(text[start:end])
            if piece is None:
                break
            if piece >= 0:
                score = back[start - base][2] + self.scores[text[start:end]]
                if score > best[2]:
                    best = piece, end - start, score
        return best

    def merged_piece(self, text: str, end: int, base: int, back: list[Back]) -> Back:
        """The piece that ends the text up to ``end`` after merging."""
        endings, neighbours = self.endings, self.neighbours
        for start in range(end - 1, base - 1, -1):
            piece = endings.get(text[start:end])
            if piece is None:
                break
            if piece >= 0:
                before = back[start - base][0]
                if before < 0:
                    return piece, end - start, 0.0
                known = neighbours.get(before << 32 | piece)
                if known or known is None and self.stand_together(before, piece):
                    return piece, end - start, 0.0
        return -1, 1, 0.0

    def encode(self, text: str) -> list[int]:
        """Ids of a text as it stands, without the space put before whole texts."""
        ids: list[int] = []
        base, back = 0, [(-1, 0, 0.0)]
        last_piece = self.best_piece if self.kind == UNIGRAM else self.merged_piece
        for end in range(1, len(text) + 1):
            back.append(last_piece(text, end, base, back))
            if end - base >= 4 * self.longest or end == len(text):
                # Boundaries that later pieces can start from; replace the last by the one before it until one is left.
                open_ = {end} if end == len(text) else set(range(end - self.longest + 1, end + 1))
                while len(open_) > 1:
                    last = max(open_)
                    open_.remove(last)
                    open_.add(last - back[last - base][1])
                met = open_.pop()
                ids += self.trace(text, base, met, back)
                base, back = met, back[met - base:]
        return ids

    def trace(self, text: str, base: int, end: int, back: list[Back]) -> list[int]:
        found: list[int] = []
        while end > base:
            piece, length, _ = back[end - base]
            found += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[end - 1:end].encode())]
            end -= length
        return found[::-1]


class Encoder:
    """Encodes many texts at once, each distinct unit a single time."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.begins, self.ids = array("q", [0]), array("i")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE_MARK, " ")
        if self.model.prefix:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        words = split_words(texts)
        data, offsets = words.data, words.offsets
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.model.joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        units, first, at = np.unique(words.hash_of(starts, ends), return_index=True, return_inverse=True)
        if len(self.place) + len(units) > CACHE_UNITS:
            self.forget()
        where = np.empty(len(units), np.int64)
        whole = data.tobytes()
        for i, unit in enumerate(units.tolist()):
            place = self.place.get(unit)
            if place is None:
                place = self.place[unit] = len(self.begins) - 1
                j = first[i]
                self.ids.extend(self.model.encode(whole[starts[j]:ends[j]].decode()))
                self.begins.append(len(self.ids))
            where[i] = place
        begins, ids = np.array(self.begins), np.array(self.ids, np.int32)
        size = np.diff(begins)[where][at]
        out = ids[spread(begins[where][at], size)[0]]
        total = np.append(0, np.cumsum(size))
        return out, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def encoder_for(model: bytes) -> Encoder:
    """The worker's encoder, whose cache outlives a task."""
    return Encoder(PieceModel(model))


class Decoder:
    """Turns ids back into texts, many at once."""

    def __init__(self, model: PieceModel):
        self.prefix = model.prefix
        self.data = np.frombuffer(b"".join(model.bytes_of), np.uint8)
        self.size = np.array([len(b) for b in model.bytes_of])
        self.begin = np.cumsum(self.size) - self.size

    def __call__(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Texts as bytes; ids of a text are ``ids[first[i]:first[i + 1]]``."""
        data = self.data[spread(self.begin[ids], self.size[ids])[0]]
        offsets = np.append(0, np.cumsum(self.size[ids]))[first]
        if self.prefix:
            # Drop the space that encoding puts before each text.
            full = offsets[:-1][np.diff(offsets) > 0]
            data = np.delete(data, full)
            offsets = offsets - np.searchsorted(full, offsets, "left")
        return pa.Array.from_buffers(pa.large_binary(), len(first) - 1,
                                     [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def encode_texts(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``documents`` with ``pieces``, the piece ids of the text, and ``restored``.

    Null and empty text have no ids.  ``restored`` tells whether decoding the ids
    gives back the text; only a text that holds the model's own space mark fails.
    """
    pieces = free_name(documents, "pieces")
    restored = free_name(documents, "restored")
    at = documents.columns.index(text)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        decoder = Decoder(encoder.model)
        for batch in batches:
            for a, b in chunks(batch.column(at)):
                part = batch.slice(a, b - a)
                ids, first = encoder(part.column(at))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
                before = pc.fill_null(part.column(at), "").cast(pa.large_binary())
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pc.equal(decoder(ids, first), before)],
                                                 [*batch.schema.names, pieces, restored])

    schema = documents.select("*", F.array(F.lit(0)).alias(pieces), F.lit(True).alias(restored)).schema
    return documents.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: bytes, pieces: str = "pieces") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its piece ids; null or no ids give empty text.

    Ids that do not form valid UTF-8 give U+FFFD where they break off.
    """
    name = free_name(encoded, "decoded")
    at = encoded.columns.index(pieces)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(PieceModel(shared.value))
        for batch in batches:
            lists = pc.fill_null(batch.column(at), pa.scalar([], batch.column(at).type))
            first = lists.offsets.to_numpy().astype(np.int64)
            data = decoder(lists.values.to_numpy()[first[0]:first[-1]], first - first[0])
            try:
                texts = data.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([b.as_py().decode("utf-8", "replace") for b in data], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, name])

    return encoded.mapInArrow(run, encoded.select("*", F.lit("").alias(name)).schema)
