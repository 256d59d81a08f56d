"""What the corpus queries return for a folder of tables: columns, types, and values by their definition."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from row_checks import data_dir
from test_merkle import brute_force as brute_proofs
from test_merkle import leaf
from test_search import brute_force as brute_search

from blendwise.llm import queries
from blendwise.llm.columns import LOWER, UPPER

ASCII_LOWER = str.maketrans(UPPER, LOWER)
COLUMNS = {
    queries.near_copies: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.corpus_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.shared_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.row_proofs: "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.benchmark_search: "item_id bigint, rank int, doc_id bigint, score bigint",
}


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


@pytest.fixture(scope="module")
def docs(spark, tables):
    return queries.documents_of(spark, tables).collect()


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_columns_and_one_row_per_document(spark, tables, docs, query):
    found = query(spark, tables)
    promised = COLUMNS[query].split(", ")
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema][:len(promised)] == promised
    if query is not queries.benchmark_search:
        assert sorted((r["doc_id"] for r in found.collect()), key=str) == sorted((d["doc_id"] for d in docs), key=str)


def test_exact_copies(spark, tables, docs):
    groups = {}
    for d in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", d["text"] or ""), []).append(d["doc_id"])
    expected = [(i, min(ids), len(ids), i == min(ids), sha(text)) for text, ids in groups.items() for i in ids]
    assert rows(queries.exact_copies(spark, tables), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]) == sorted(expected, key=str)


def test_shared_lines(spark, tables, docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    holders = {}
    for d in docs:
        for k in set(map(key, (d["text"] or "").split("\n"))):
            if len(k) >= 40:
                holders.setdefault(k, set()).add(d["doc_id"])
    keeper = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    expected = []
    for d in docs:
        lines = (d["text"] or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), d["doc_id"]) == d["doc_id"]]
        expected.append((d["doc_id"], len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert rows(queries.shared_lines(spark, tables), ["doc_id", "n_lines", "n_dropped", "kept_sha256"]) == sorted(expected, key=str)


def test_near_copies(spark, tables, docs):
    sets, label = {}, {}
    for d in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (d["text"] or "").translate(ASCII_LOWER))
        sets[d["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        label[d["doc_id"]] = d["doc_id"]
    ids = sorted(sets, key=lambda i: len(sets[i]))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if 100 * len(sets[a]) < 80 * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    expected = [(i, len(sets[i]), top(i)) for i in ids]
    assert rows(queries.near_copies(spark, tables), ["doc_id", "n_shingles", "component_id"]) == sorted(expected, key=str)


def test_row_proofs(spark, tables, docs):
    def leaves(d):
        texts = [d["text"], d["text"] and d["text"].translate(ASCII_LOWER)]
        plain, lower = (leaf(d["doc_id"], d["source"], d["lang"], d["n_chars"], t) for t in texts)
        return d["doc_id"], d["lang"], plain, lower if zlib.crc32(str(d["doc_id"]).encode()) % 3 == 0 else plain
    found = sorted((tuple(r) for r in queries.row_proofs(spark, tables).collect()), key=str)
    assert found == brute_proofs(list(map(leaves, docs)))
    assert {r[-1] for r in found} == {True, False}


def test_benchmark_search(spark, tables, docs):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    found = queries.benchmark_search(spark, tables)
    assert rows(found, found.columns) == brute_search([(d["doc_id"], d["text"]) for d in docs], items)
