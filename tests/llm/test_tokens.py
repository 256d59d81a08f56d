"""Piece ids against the SentencePiece library, and packed rows unpacked again."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from odd_documents import SCHEMA, odd_rows
from sentencepiece import sentencepiece_model_pb2

from blendwise.llm import packing, pieces
from blendwise.llm.queries import piece_model

ODD = ["a", "  a  b   c", " x", "\n\n", "é😀 ü\x00z", "a" * 3000, "ab" * 500 + " " * 70 + "q"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("kind", [pieces.BPE, pieces.UNIGRAM])
def test_ids_are_those_of_the_library(docs, kind):
    proto = sentencepiece_model_pb2.ModelProto.FromString(piece_model())
    if kind == pieces.UNIGRAM:
        # The same vocabulary read as a unigram model, with scores that leave no ties.
        proto.trainer_spec.model_type = kind
        for i, piece in enumerate(proto.pieces):
            piece.score = -5 - (i * 7919 % 32000) / 3000 if piece.type == 1 else piece.score
    model = proto.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = pieces.PieceModel(model)
    for text in ODD:
        got, expected = own.encode(" " + text), library.encode(text)
        # Periodic text has several unigram paths of the same score.
        assert got == expected or kind == pieces.UNIGRAM and len(set(text)) < 5 and sum(
            map(library.get_score, got)) == pytest.approx(sum(map(library.get_score, expected)), rel=1e-4), text[:20]
    encoded = pieces.encode_texts(docs, model)
    for r in encoded.collect():
        assert r["pieces"] == library.encode(r["text"] or "") and r["restored"]
    decoded = pieces.decode_pieces(encoded, model).select("text", "decoded").collect()
    assert all(r["decoded"] == (r["text"] or "") for r in decoded)


def test_best_fit_takes_the_tightest_row():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    assert packing.best_fit([], 10) == []
    rng = random.Random(0)
    sizes = [rng.randint(1, 50) for _ in range(500)]
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, space in enumerate(free) if space >= size]
        i = min(fits, key=lambda i: free[i]) if fits else len(free)
        free += [50] if i == len(free) else []
        free[i] -= size
    rows = packing.best_fit(sizes, 50)
    assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(free)


def test_packed_rows_hold_every_document(docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 3000)
    ranks = packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found: dict[int, dict[int, list[int]]] = {}
    for r in packing.pack_documents(docs, ranks, length=64).collect():
        row, cuts = np.frombuffer(r["ids"], "<u2").tolist(), r["cu_seqlens"]
        assert len(row) == 64 and set(row[cuts[-1]:]) <= {len(ranks)}
        for doc, at, a, b in zip(r["doc_ids"], r["positions"], cuts, cuts[1:]):
            found.setdefault(doc, {})[at] = row[a:b]
    library = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in docs.collect():
        ids = [i for _, part in sorted(found.pop(r["doc_id"]).items()) for i in part]
        assert ids.pop() == len(ranks) and library.decode(ids) == (r["text"] or "")
    assert not found
    assert packing.pack_documents(docs.limit(0), ranks).collect() == []


def test_white_space_of_any_length_is_packed(spark):
    ranks = packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = packing.Encoder(ranks)
    library = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for run in (" " * 20_000, "\n" * 20_001, "\u3000\t " * 9_000):
        for text in (run, f"one{run}", f"{run}two", f"one {run}two{run}!{run}", f"a{run}\n b"):
            assert encoder.ids(text).tolist() == library.encode(text)
    texts = [" " * 3_000_000, "word" + "\n" * 3_000_000 + " end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {}
    for r in packing.pack_documents(table, ranks).collect():
        ids = np.frombuffer(r["ids"], "<u2")
        for doc, at, a, b in zip(r["doc_ids"], r["positions"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            found.setdefault(doc, {})[at] = ids[a:b]
    for doc, text in enumerate(texts):
        assert library.decode(np.concatenate([found[doc][at] for at in sorted(found[doc])])[:-1].tolist()) == text
