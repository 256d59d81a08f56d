"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from odd_documents import SCHEMA, odd_rows

from blendwise.llm.columns import LOWER, UPPER
from blendwise.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall((text or "").translate(str.maketrans(UPPER, LOWER)))


def brute_force(docs, items, k=20):
    """Rows (item_id, rank, doc_id, score) from the score's definition."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    n, length = len(counts), sum(size for _, _, size in counts)
    holders = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c, size in counts:
            m = 100 - 25 + (25 * size * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed, segment_postings, block_items", [(1, 1 << 20, 5000), (2, 300, 7)])
def test_same_as_scoring_every_document(spark, seed, segment_postings, block_items):
    rng = random.Random(seed)
    words = ["the", "of", "And", "été", *(f"w{i}" for i in range(400)), "foo_bar", "x-y", "日本", "3.14"]
    weights = [200, 150, 100, 50, *(100 / (i + 1) for i in range(400)), 1, 1, 1, 1]

    def text(most):
        return " ".join(rng.choices(words, weights, k=rng.randint(0, most)))
    docs = [(i, text(120)) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(90)] + [(None, docs[7][1]), (3, docs[3][1]), (3, docs[3][1])]
    docs += [(2000, None), (2001, ""), (2002, "-- !!")]
    items = [(i, text(40)) for i in range(30)] + [(50, docs[5][1]), (51, None), (52, "..."), (53, "unheardof"), (54, docs[7][1])]
    found = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                   spark.createDataFrame(items, "item_id long, text string"),
                   block_items=block_items, segment_postings=segment_postings)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == brute_force(docs, items)


def test_odd_documents_and_empty_tables(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    items = [(1, "lorem ipsum été"), (2, "long made-up document")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert rows(search(docs, asked)) == brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], items)
    assert search(docs.limit(0), asked).collect() == []
    assert search(docs, asked.limit(0)).collect() == []
