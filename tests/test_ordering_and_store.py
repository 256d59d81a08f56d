"""Global ordinal against a plain sort, and the store connectors against a
small file-backed stand-in built here (the data is made up for the test)."""

from __future__ import annotations

import json
import os
import random
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from blendwise.operators.ordering import global_ordinal, rank_in_group
from blendwise.sources.store import fetch_lists, lists_to_publish, publish_lists
from row_checks import rows_of


def test_global_ordinal_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"s{rnd.randint(0, 30)}", f"c{i}", float(rnd.randint(-5, 5))) for i in range(500)]
    df = spark.createDataFrame(rows, "seed_id string, candidate_id string, score double").repartition(7)
    got = rows_of(global_ordinal(df, ["score", "seed_id", "candidate_id"]))
    expected = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    assert sorted(got, key=lambda r: r[3]) == [r + (i + 1,) for i, r in enumerate(expected)]


class DirStore:
    """One JSON file per key under a folder; shared by worker processes."""

    def __init__(self, root):
        self.root = root

    def _path(self, key):
        return os.path.join(self.root, key.encode().hex() + ".json")

    def fetch(self, keys):
        out = {}
        for k in keys:
            if os.path.exists(self._path(k)):
                with open(self._path(k)) as f:
                    out[k] = [(bytes.fromhex(m), s) for m, s, _ in json.load(f)]
        return out

    def replace(self, items):
        for key, members, exp in items:
            if not members:
                if os.path.exists(self._path(key)):
                    os.remove(self._path(key))
                continue
            tmp = self._path(key) + ".tmp"
            with open(tmp, "w") as f:
                json.dump([(m.hex(), s, exp) for m, s in members], f)
            os.replace(tmp, self._path(key))


def factory(root):
    def make():
        return DirStore(root)
    return make


# Executors cannot import this test module, so ship its classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_fetch_carries_columns_and_skips_missing_keys(spark, tmp_path):
    root = str(tmp_path)
    DirStore(root).replace([("m_a", [(b"x", 1.0), (b"y", 0.5)], None), ("m_b", [(b"z", 2.0)], None)])
    keys = spark.createDataFrame([("m_a", 1, "a"), ("m_b", 1, "b"), ("m_c", 1, "c")],
                                 "key string, model_id int, seed_id string")
    got = sorted(rows_of(fetch_lists(keys, factory(root), batch_size=2)))
    assert got == [("m_a", 1, "a", "x", 1.0), ("m_a", 1, "a", "y", 0.5), ("m_b", 1, "b", "z", 2.0)]


def test_publish_replaces_and_empties_keys(spark, tmp_path):
    root = str(tmp_path)
    store = DirStore(root)
    store.replace([("k1", [(b"old", 1.0)], 5), ("k2", [(b"old", 1.0)], 5), ("k3", [(b"keep", 1.0)], 5)])
    touched = spark.createDataFrame([("k1",), ("k2",)], "key string")
    served = spark.createDataFrame([("k1", "new", 0.9)], "key string, candidate_id string, score double")
    publish_lists(lists_to_publish(touched, served, 99), factory(root))
    assert store.fetch(["k1", "k2", "k3"]) == {"k1": [(b"new", 0.9)], "k3": [(b"keep", 1.0)]}


def test_rank_in_group_spreads_a_hot_group(spark):
    rows = [("hot", (i * 37) % 500) for i in range(500)] + [("b", 3), ("b", 1), ("z", 9)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(8)
    got = rows_of(rank_in_group(df, ["g"], [F.col("v").desc()]))
    assert sorted(got) == sorted([("hot", v, 500 - v) for v in range(500)] + [("b", 3, 1), ("b", 1, 2), ("z", 9, 1)])
