"""Merkle proofs against trees built whole in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from odd_documents import SCHEMA, odd_rows
from pyspark.sql import functions as F

from blendwise.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def paths(leaves):
    """The root over ``leaves`` and each one's siblings, level by level."""
    nodes, beside, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p // 8 * 8:p // 8 * 8 + 8]
            beside[i].append((run[:p % 8], run[p % 8 + 1:]))
            at[i] = p // 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def brute_force(rows):
    """Proof rows of (doc_id, tree value, leaf, claimed leaf)."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    inside = {t: paths([r[2] for r in trees[t]]) for t in order}
    root, above = paths([inside[t][0] for t in order])
    out = []
    for place, t in enumerate(order):
        subroot, beside = inside[t]
        for row, own in zip(trees[t], beside):
            proof, value = own + above[place], row[3]
            for left, right in proof:
                value = digest(*left, value, *right)
            out.append((row[0], row[2], subroot, root, digest(*(x for left, right in proof for x in left + right)),
                        value, value == root))
    return sorted(out, key=str)


def proofs(spark, rows, **options):
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, now string").repartition(3)
    manifest = merkle.build_manifest(table.select(merkle.tree_key(F.col("lang")).alias("tree"), "doc_id", "leaf", "now"))
    return manifest, sorted((tuple(r) for r in merkle.prove(manifest, manifest.leaves, "now", **options).collect()), key=str)


@pytest.mark.parametrize("sizes, part", [({"en": 700, None: 65, "": 8, "é": 1, **{f"t{i}": 2 for i in range(9)}}, 64),
                                         ({"en": 9}, 4096), ({"en": 1}, 4096)])
def test_proofs_equal_those_of_whole_trees(spark, sizes, part):
    rows = [(i, lang, leaf(i, lang), leaf(i, lang if i % 3 else "changed")) for lang, n in sizes.items() for i in range(n)]
    if len(rows) > 100:
        rows += [(5, "en", leaf("again"), leaf("again"))] * 2 + [(None, "en", leaf(None), leaf(None))]
    manifest, found = proofs(spark, rows, partition_leaves=part)
    assert found == brute_force(rows)
    assert manifest.root == found[0][3]


def test_some_leaves_are_proved_alone(spark):
    rows = [(i, "en" if i % 4 else "de", leaf(i), leaf(i)) for i in range(300)]
    manifest, found = proofs(spark, rows)
    few = merkle.prove(manifest, manifest.leaves.where("doc_id in (0, 7, 8, 250)"), partition_leaves=64)
    assert sorted((tuple(r) for r in few.collect()), key=str) == [r for r in found if r[0] in (0, 7, 8, 250)]


def test_missing_nodes_are_the_smallest_set():
    assert list(merkle.missing_nodes(set(range(20)), 20)) == []
    assert list(merkle.missing_nodes({0, 9}, 17)) == [(0, i) for i in (*range(1, 9), *range(10, 16))] + [(1, 2)]


def test_leaves_of_odd_documents(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    for r in docs.select("*", merkle.leaf_of(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))).alias("leaf")).collect():
        assert r["leaf"] == leaf(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])


def test_no_rows(spark):
    manifest, found = proofs(spark, [(1, "en", "x", "x")][:0])
    assert manifest.root is None and found == []
