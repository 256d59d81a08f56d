"""The Jaccard join against all pairs compared one by one, on texts made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from odd_documents import SCHEMA, odd_rows

from blendwise.llm import jaccard_join
from blendwise.llm.columns import early_filter
from blendwise.llm.components import components
from blendwise.llm.words import shingle_sets, split_words
from blendwise.runtime import setting

LOWER = {c: c + 32 for c in range(65, 91)}


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def brute_set(text):
    w = word_list(text)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute_components(rows):
    sets = {r[0]: brute_set(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and root(a) != root(b):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(sets[i]), root(i)) for i in sets}


def family_rows(seed=3):
    """Texts with edited, cut and extended copies around the threshold, and passages many texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([12, 60, 150, 400]))]
        if rng.random() < 0.5:
            base += passage
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.4:
                copy = copy[:int(len(copy) * rng.uniform(0.75, 1))]
            texts += [" ".join(copy)] * rng.choice([1, 1, 1, 4])
    rng.shuffle(texts)
    return [(i, t, "en", "s", len(t), "x", 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows", [odd_rows(), family_rows(), family_rows(4)], ids=["odd", "families", "more families"])
def test_components_match_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_copies(docs).collect()}
    assert out == brute_components(rows)


def test_sets_of_very_different_sizes_are_not_compared(spark, monkeypatch):
    """Sets made up here: ten share their smallest hashes, two and two of a size are linked."""
    pairs, real = [], jaccard_join.stored

    def watched(df, name):
        out = real(df, name)
        if name == "pivot-distances":
            pairs.extend((r["pivot"], r["doc_id"]) for r in out.collect())
        return out

    monkeypatch.setattr(jaccard_join, "stored", watched)
    sizes = [10, 30, 90, 270, 810]
    rows = [(2 * i + twin, [*range(3), *range(1000 * (i + 1), 1000 * (i + 1) + n - 4), 10_000 + twin], 1.0)
            for i, n in enumerate(sizes) for twin in (0, 1)]
    sets = spark.createDataFrame(rows, "doc_id long, hashes array<long>, weight double")
    assert {frozenset((r["a"], r["b"])) for r in jaccard_join.links(sets).collect()} == {frozenset((i, i + 1)) for i in range(0, 10, 2)}
    assert {frozenset(p) for p in pairs} == {frozenset((i, i + 1)) for i in range(0, 10, 2)}


def test_texts_without_a_partner_stay_where_they_are(spark, tmp_path):
    spark.range(1000).selectExpr("id as doc_id", "'text' as text").write.parquet(f"{tmp_path}/texts")
    spark.range(10).selectExpr("id as doc_id", "1 as n").write.parquet(f"{tmp_path}/few")
    texts, few = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("texts", "few"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), early_filter(spark, 10):
        joined = texts.join(few.where("n > 0"), "doc_id")
        assert "might_contain" in joined._jdf.queryExecution().optimizedPlan().toString()
        assert joined.count() == 10


def test_nulls_repeats_and_empty_table(spark):
    text = "some words of a made-up text that is repeated"
    rows = [(1, text), (1, text), (None, text), (None, "alone here"), (7, None), (8, ""), (5, text + " again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(tuple(r) for r in jaccard_join.near_copies(docs.where("doc_id is not null")).collect())
    assert out == [(1, 5, 1), (1, 5, 1), (5, 6, 1), (7, 0, 7), (8, 0, 8)]
    assert {(r[1], r[2]) for r in jaccard_join.near_copies(docs).where("doc_id is null").collect()} == {(5, 1), (1, None)}
    assert jaccard_join.near_copies(docs.limit(0)).collect() == []


def test_words_and_shingles_match_plain_python():
    texts = [r[1] for r in odd_rows(5)]
    words = split_words(pa.array(texts), lower=True)
    assert words.counts.tolist() == [len(word_list(t)) for t in texts]
    every = {}
    for t, a, b in zip(texts, words.first, words.first[1:]):
        for w, h in zip(word_list(t), words.hashes[a:b].tolist()):
            assert every.setdefault(w, h) == h
    assert len(set(every.values())) == len(every)
    values, first = shingle_sets(pa.array(texts))
    assert np.diff(first).tolist() == [len(brute_set(t)) for t in texts]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    out = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_one_row_of_each_group_stays(spark):
    """Texts are made up: ``a`` and ``near`` are near copies, ``b`` is not."""
    words = [f"w{i}" for i in range(60)]
    a, near, b = " ".join(words), " ".join([*words[:-1], "other"]), " ".join(reversed(words))
    schema = "doc_id bigint, text string, row int, stays string"

    def left(rows):
        table = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], schema).repartition(3)
        kept = jaccard_join.one_of_each_group(table)
        assert kept.columns == table.columns
        return sorted((r[:2] for r in kept.collect()), key=str)

    assert left([(3, a), (2, near), (5, b), (6, None), (7, "")]) == [(2, near), (5, b), (6, None), (7, "")]
    assert left([(3, a), (3, a), (None, near), (None, b), (None, b)]) == [(3, a), (None, b)]
    assert left([(3, a), (3, b), (4, near), (1, b)]) == [(1, b), (3, a)]
    assert left([]) == []


def test_hashes_sent_for_counting_are_gone_before_texts_are_sent(spark, monkeypatch):
    """Counting and the joins after it are steps of their own, so the disks hold the files of one at a time."""
    plans, real = {}, jaccard_join.stored

    def watched(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return real(df, name)

    monkeypatch.setattr(jaccard_join, "stored", watched)
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (2, f"{text} more")], "doc_id long, text string")
    assert {r["component_id"] for r in jaccard_join.near_copies(rows).collect()} == {1}
    assert "FlatMapGroupsInArrow" in plans["maybe-copies"] and "FlatMapGroupsInArrow" in plans["shared-hashes"]
    assert "FlatMapGroupsInArrow" not in plans["shingle-sets"] + plans["near-sets"]
