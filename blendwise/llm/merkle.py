"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf: the SHA-256 of its values.  The leaves of one tree (one
language, say) stand in the order of their ids, and every eight neighbours are
hashed to one node, level by level, up to one node: the tree's root.  The roots of
all trees are hashed in the same way to the manifest's root, one digest for the
whole dataset.

A proof lists the siblings on a leaf's way up to the root.  Proofs of many leaves
share most of them, so leaves are proved in partitions of neighbours: a partition
works out the smallest set of nodes that it needs and cannot derive, fetches these
once, derives the rest, and writes out each leaf's own proof.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendwise.llm.columns import stored
from blendwise.operators.ordering import global_ordinal

# Neighbours hashed to one node.
WIDTH = 8
# The tree above all trees; no other has the empty string as its key.
ABOVE = ""


def field(value: Column) -> Column:
    """A value as the leaf hashes it: its length in bytes, a colon and the value; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_of(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def tree_key(value: Column) -> Column:
    """A tree's key: null sorts first, then values by their UTF-8 bytes."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("-"))


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``position`` within their ``tree`` (from 0, by ``order``) and the tree's ``size``."""
    ordered = global_ordinal(leaves, ["tree", *order], "_ordinal")
    trees = ordered.groupBy("tree").agg(F.min("_ordinal").alias("_first"), F.count(F.lit(1)).alias("size"))
    return (ordered.join(trees, "tree")
            .select(*leaves.columns, (F.col("_ordinal") - F.col("_first")).alias("position"), "size"))


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, level, position, size, digest) and every level above them, each stored.

    ``size`` is the number of the tree's nodes on that level.
    """
    levels = [nodes]
    while not levels[-1].where("size > 1").isEmpty():
        children = F.array_sort(F.collect_list(F.struct("position", "digest")))
        levels.append(stored(
            levels[-1].where("size > 1")
            .groupBy("tree", "level", "size", F.floor(F.col("position") / WIDTH).alias("parent"))
            .agg(F.sha2(F.array_join(children["digest"], ""), 256).alias("digest"))
            .select("tree", (F.col("level") + 1).alias("level"), F.col("parent").alias("position"),
                    F.ceil(F.col("size") / WIDTH).alias("size"), "digest"), "merkle-level"))
    return levels


@dataclass(frozen=True)
class Manifest:
    """``leaves`` as placed in their trees, all ``nodes``, the roots of the ``trees`` and the ``root`` above them."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame
    root: str | None


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: columns tree, doc_id, leaf (a digest) and any others.

    Within a tree, leaves stand by ascending doc_id (null first), then by leaf, so
    rows that repeat an id have a fixed order.  A lone leaf is its tree's root.
    Without leaves there is no root (None).
    """
    leaves = stored(placed(leaves, ["doc_id", "leaf"]), "merkle-leaves")

    def as_nodes(df: DataFrame, digest: str) -> DataFrame:
        return df.select("tree", F.lit(0).alias("level"), "position", "size", F.col(digest).alias("digest"))

    levels = levels_above(as_nodes(leaves, "leaf"))
    roots = union(level.where("size = 1") for level in levels).select(F.lit(ABOVE).alias("tree"), F.col("tree").alias("of"), "digest")
    trees = stored(placed(roots, ["of"]), "merkle-trees")
    top = levels_above(as_nodes(trees, "digest"))
    root = top[-1].where("size = 1").first()
    return Manifest(leaves, union([*levels, *top]),
                    trees.select(F.col("of").alias("tree"), F.col("position").alias("place"), F.col("size").alias("trees")),
                    root and root["digest"])


def union(parts: Iterable[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part)
    return first


def missing_nodes(known: set[int], size: int) -> Iterator[tuple[int, int]]:
    """Level and position of every node that is needed besides the ``known`` leaves to derive the root."""
    level = 0
    while size > 1:
        parents = {position // WIDTH for position in known}
        for parent in sorted(parents):
            for child in range(parent * WIDTH, min(size, (parent + 1) * WIDTH)):
                if child not in known:
                    yield level, child
        known, size, level = parents, -(-size // WIDTH), level + 1


def digest_of(digests: Iterable[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def siblings_above(nodes: dict[tuple[int, int], str], known: set[int], size: int) -> tuple[str, dict[int, list[tuple[str, str]]]]:
    """The root, and each known leaf's siblings on its left and right at every level.

    ``nodes`` has the digests of the known and the missing nodes by level and position.
    """
    paths: list[dict[int, tuple[str, str]]] = []
    positions, level = known, 0
    while size > 1:
        beside = {}
        parents = {position // WIDTH for position in positions}
        for parent in parents:
            run = [nodes[level, child] for child in range(parent * WIDTH, min(size, (parent + 1) * WIDTH))]
            nodes[level + 1, parent] = digest_of(run)
            for i in range(len(run)):
                if parent * WIDTH + i in positions:
                    beside[parent * WIDTH + i] = "".join(run[:i]), "".join(run[i + 1:])
        paths.append(beside)
        positions, size, level = parents, -(-size // WIDTH), level + 1
    return nodes[level, 0], {leaf: [beside[leaf // WIDTH ** i] for i, beside in enumerate(paths)] for leaf in known}


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for left, right in path:
        digest = digest_of((left, digest, right))
    return digest


def prove(manifest: Manifest, leaves: DataFrame, claimed: str = "leaf", partition_leaves: int = 4096) -> DataFrame:
    """Proofs of ``leaves``, some or all of ``manifest.leaves``, and whether they hold for ``claimed``.

    ``claimed`` names the column of the digest to verify, computed from the row as it
    is now.  Columns: doc_id, leaf, subroot (of its tree), root, proof_sha256 (of all
    siblings, from the leaf up, left to right), folded_root (what the claimed digest
    leads to) and verified (whether that is the manifest's root).  A partition has at
    most ``partition_leaves`` neighbours.
    """
    rows = (leaves.join(manifest.trees, "tree")
            .select("doc_id", "leaf", F.col(claimed).alias("claimed"), "tree", "position", "size", "place", "trees",
                    F.floor(F.col("position") / partition_leaves).alias("part")))

    def ask(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        tree, part = (k.as_py() for k in key)
        size, place, trees = (group.column(c)[0].as_py() for c in ("size", "place", "trees"))
        wanted = [(tree, *node) for node in missing_nodes(set(group.column("position").to_pylist()), size)]
        wanted += [(ABOVE, *node) for node in missing_nodes({place}, trees)]
        of, level, position = zip(*wanted) if wanted else ((), (), ())
        return pa.table({"asker": pa.array([tree] * len(wanted), pa.string()), "part": pa.array([part] * len(wanted), pa.int64()),
                         "tree": pa.array(of, pa.string()), "level": pa.array(level, pa.int32()),
                         "position": pa.array(position, pa.int64())})

    wanted = (rows.select("tree", "part", "position", "size", "place", "trees").groupBy("tree", "part")
              .applyInArrow(ask, "asker string, part bigint, tree string, level int, position bigint"))
    fetched = (wanted.join(manifest.nodes.select("tree", "level", "position", "digest"), ["tree", "level", "position"])
               .select("asker", "part", (F.col("tree") == ABOVE).alias("above"), "level", "position", "digest"))
    root = manifest.root

    def expand(group: pa.Table, nodes: pa.Table) -> pa.Table:
        inside, above = {}, {}
        for is_above, level, position, digest in zip(*(nodes.column(c).to_pylist() for c in ("above", "level", "position", "digest"))):
            (above if is_above else inside)[level, position] = digest
        positions, leaf = group.column("position").to_pylist(), group.column("leaf").to_pylist()
        size, place, trees = (group.column(c)[0].as_py() for c in ("size", "place", "trees"))
        inside.update(((0, p), digest) for p, digest in zip(positions, leaf))
        subroot, paths = siblings_above(inside, set(positions), size)
        above[0, place] = subroot
        shared = siblings_above(above, {place}, trees)[1][place]
        proofs = [[*paths[p], *shared] for p in positions]
        folded = [fold(digest, path) for digest, path in zip(group.column("claimed").to_pylist(), proofs)]
        return pa.table({
            "doc_id": group.column("doc_id"), "leaf": group.column("leaf"),
            "subroot": pa.array([subroot] * len(leaf)), "root": pa.array([root] * len(leaf)),
            "proof_sha256": pa.array([digest_of(side for beside in path for side in beside) for path in proofs]),
            "folded_root": pa.array(folded), "verified": pa.array([digest == root for digest in folded])})

    id_type = leaves.schema["doc_id"].dataType.simpleString()
    return (rows.groupBy("tree", "part").cogroup(fetched.groupBy("asker", "part"))
            .applyInArrow(expand, f"doc_id {id_type}, leaf string, subroot string, root string, "
                                      "proof_sha256 string, folded_root string, verified boolean"))
