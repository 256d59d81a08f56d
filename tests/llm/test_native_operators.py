"""Copies, shared lines, shards and the source mix against brute force on small odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from odd_documents import SCHEMA, odd_rows
from pyspark.sql import functions as F

from blendwise.llm import exact_dedup, line_dedup, mixing, sharding

WS = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    return odd_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    expected = {i: (min(g), len(g), i == min(g), sha(t)) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_copies(docs).collect()} == expected
    assert exact_dedup.exact_copies(empty).collect() == []


def test_repeated_rows_are_marked_alike(docs, rows):
    out = exact_dedup.exact_copies(docs.union(docs))
    assert out.count() == 2 * len(rows)
    assert out.groupBy("doc_id").agg(F.count_distinct("kept").alias("n")).where("n > 1").count() == 0


def test_index_splits_overfull_buckets(docs, tmp_path):
    index = exact_dedup.write_index(docs, str(tmp_path / "index"), bucket_records=8).collect()
    sizes = Counter(r["bucket"] for r in index)
    assert max(sizes.values()) <= 8 < len(index)
    by_key = [r["bucket"] for r in sorted(index, key=lambda r: r["key"] % 2**64)]
    assert by_key == sorted(by_key)


def test_directory_doubles_where_buckets_are_overfull(spark):
    """Keys with the first bits 0011 (many), 0100 and 1111; none of the ranges between them has a record."""
    keys = [(3 << 60) + i for i in range(100)] + [4 << 60, -1]
    records = spark.createDataFrame([(k,) for k in keys], "key long")
    found = {r["entry"]: r["bucket"] for r in exact_dedup.directory_of(records, 10, bits=4).collect()}
    assert found == {3: 3, 4: 4, 15: 8}
    assert {r["bucket"] for r in exact_dedup.directory_of(records, 102, bits=4).collect()} == {0}
    assert exact_dedup.directory_of(records.limit(0), 10, bits=4).collect() == []


def test_buckets_keep_their_size_in_a_large_index(spark, tmp_path):
    texts = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("made up "), "id").alias("text"))
    index = exact_dedup.write_index(texts, str(tmp_path / "index"), bucket_records=16)
    assert index.count() == 300_000
    sizes = index.groupBy("bucket").count()
    assert sizes.agg(F.max("count")).first()[0] <= 16 and sizes.count() > 2**14


def brute_lines(rows, least=5, chars=40):
    key = lambda line: line.strip(WS).translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    split = {r[0]: (r[1] or "").split("\n") for r in rows}
    for i, lines in split.items():
        for line in lines:
            if len(key(line)) >= chars:
                holders[key(line)].add(i)
    out = {}
    for i, lines in split.items():
        kept = [x for x in lines if len(h := holders[key(x)]) < least or max(h) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def test_first_lines_come_from_the_sorted_stream(spark, docs):
    lines = spark.createDataFrame([(k % 3, k % 3, d, p) for k in range(9) for d in (None, 1, 2) for p in (5, 2, 9)],
                                  "key long, check long, doc_id long, position int").repartition(4)
    firsts = line_dedup.first_occurrences(lines)
    assert sorted(map(tuple, firsts.collect()), key=str) == sorted(((k, k, d, 2) for k in range(3) for d in (None, 1, 2)), key=str)
    plan = firsts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    assert plan.count("Sort [key") == 1
    # Columns named like the join's own do no harm.
    clashing = docs.withColumn("_doc_id", F.lit(1)).withColumn("_text_hash", F.lit(2))
    assert line_dedup.drop_shared_lines(clashing).count() == docs.count()


def test_shared_lines(docs, rows, empty):
    out = line_dedup.drop_shared_lines(docs)
    assert out.columns == [*docs.columns, "lines_"]
    got = {r["doc_id"]: (r["lines_"]["total"], r["lines_"]["dropped"], sha(r["text"] or "")) for r in out.collect()}
    expected = brute_lines(rows)
    assert got == expected and sum(x[1] for x in expected.values()) > 10
    assert line_dedup.drop_shared_lines(empty).collect() == []


def test_shards(docs, rows, empty):
    out = sharding.assign_shards(docs, 6).collect()
    text = {r[0]: r[1] or "" for r in rows}
    slots, places = defaultdict(list), defaultdict(set)
    for r in out:
        body = text[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 8, zlib.crc32(body))
        slots[r["shard"]].append(r["slot"])
        places[body].add(r["shard"])
    assert len(out) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values()) and set(slots) <= set(range(6))
    assert sharding.assign_shards(empty, 6).collect() == []


def brute_minimax(sizes, shards):
    if shards == 1:
        return sum(sizes)
    return min(max(sum(sizes[:i]), brute_minimax(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))


@pytest.mark.parametrize("sizes", [[], [5], [1, 2, 3, 4, 5], [9, 1, 1, 1, 9], [3] * 7, [0, 0, 7, 0, 2, 8, 1]])
@pytest.mark.parametrize("shards", [1, 2, 3, 4])
def test_cuts_are_minimax(sizes, shards):
    starts = sharding.contiguous_cuts(sizes, shards)
    ends = [*starts[1:], len(sizes)]
    assert starts == sorted(starts) and len(starts) == shards
    assert max(sum(sizes[a:b]) for a, b in zip(starts, ends)) == brute_minimax(sizes, shards)


def test_oversized_cell_gets_its_own_shard():
    sizes = {c: 10 for c in range(100)} | {50: 5000}
    alone, starts = sharding.cut_cells(sizes, 4)
    assert alone == {50: 0} and len(starts) == 3
    assert sharding.contiguous_cuts([10] * 99, 3) == [0, 33, 66]


def test_written_shards_hold_every_row(docs, spark, tmp_path):
    sharding.write_shards(docs, 5, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == docs.count()
    assert back.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def brute_targets(sizes, weights, budget, epochs):
    fixed = {s: 0.0 for s in sizes if not weights.get(s)}
    while True:
        free = [s for s in sizes if s not in fixed]
        if not free:
            return fixed
        level = (budget - sum(fixed.values())) / sum(weights[s] for s in free)
        over = [s for s in free if weights[s] * level > epochs * sizes[s]]
        if not over:
            return fixed | {s: weights[s] * level for s in free}
        fixed |= {s: epochs * sizes[s] for s in over}


def test_mix(docs, rows, empty):
    weights = mixing.cyclic_weights(docs, (3, 1, 2))
    dealt = {r["source"]: r["weight"] for r in weights.collect()}
    assert dealt == {"s1": 3, "z": 1, "é": 2, None: 3}
    sizes, longest = Counter(), Counter()
    for r in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
        sizes[r[3]] += n
        longest[r[3]] = max(longest[r[3]], n)
    expected = brute_targets(sizes, dealt, 1.5 * sum(sizes.values()), 2)
    plan = mixing.plan_mix(docs, weights, 1.5, 2)
    counted = mixing.with_copies(docs, plan)
    assert counted.columns == [*docs.columns, "mix_"]
    taken = Counter()
    for r in counted.collect():
        assert r["mix_"]["target"] == pytest.approx(expected[r["source"]])
        assert 0 <= r["mix_"]["copies"] <= 2
        taken[r["source"]] += r["mix_"]["copies"] * len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= longest[s]
    mixed = mixing.mix_sources(docs, weights, 1.5, 2)
    assert mixed.columns == docs.columns
    assert sorted(r[0] for r in mixed.collect()) == sorted(
        r["doc_id"] for r in counted.collect() for _ in range(r["mix_"]["copies"]))
    assert mixing.mix_sources(empty, mixing.cyclic_weights(empty, (1,)), 1.5).collect() == []


def test_source_without_weight_gives_nothing(docs, spark):
    weights = spark.createDataFrame([("s1", 1.0), ("z", None)], "source string, weight double")
    assert {r[0] for r in mixing.mix_sources(docs, weights, 0.1).select("source").distinct().collect()} == {"s1"}
