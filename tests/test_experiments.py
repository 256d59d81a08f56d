"""Traffic split, reranking and affinity merging against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

from blendwise.operators import experiments as X
from row_checks import rows_of
from test_blend import make_config


def python_bucket(experiment: str, user_id: int, total: int) -> int:
    return int(hashlib.md5(f"{experiment}:{user_id}".encode()).hexdigest()[:8], 16) % total


def test_assignment_matches_python_hash(spark):
    cfg = make_config(spark, models=[(1, "a_songid", "zset", 1)],
                      products=[("p", "song", "o_songid", 9, 1), ("q", "song", "q_songid", 8, 2)],
                      strategy=[("p", 1, 1.0), ("q", 1, 1.0)],
                      arms=[("e", 0, "p", "30"), ("e", 1, "q", "0"), ("e", 2, "q", "70")])
    ts = dt.datetime(2026, 11, 1)
    users = [4503599627370509 + 7919 * i for i in range(300)]
    reqs = spark.createDataFrame([(i, "e", u, "s", ts) for i, u in enumerate(users)] + [(999, "e", None, "s", ts)],
                                 "request_id bigint, experiment string, user_id bigint, seed_id string, "
                                 "requested_at timestamp")
    got = {r[1]: (r[2], r[3]) for r in rows_of(X.traffic_split(reqs, cfg))}
    assert len(got) == 300
    for u in users:
        b = python_bucket("e", u, 100)
        assert got[u] == (b, 0 if b < 30 else 2)


def test_rerank_boosts_by_latest_affinity(spark):
    served = spark.createDataFrame(
        [(1, 7, "a", 0.5, 2), (1, 7, "b", 0.4, 2), (2, 7, "a", 0.5, 1), (2, 7, "b", 0.4, 1)],
        "request_id bigint, user_id bigint, candidate_id string, score double, rerank_id int")
    t1, t2 = dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 2)
    affinity = spark.createDataFrame(
        [(7, "b", 0.1, t1), (7, "b", 0.5, t2), (7, "b", 0.2, t2), (7, "a", None, t2)],
        "user_id bigint, item_id string, affinity double, updated_at timestamp")
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows_of(
        X.rerank(served, affinity).select("request_id", "candidate_id", "affinity", "rerank_score", "rank"))}
    assert got[(1, "b")] == (0.5, 0.4 * 1.5, 1) and got[(1, "a")] == (0.0, 0.5, 2)
    assert got[(2, "a")] == (0.0, 0.5, 1) and got[(2, "b")] == (0.5, 0.4, 2)


def test_affinity_exports_are_merged_once_each(spark, tmp_path):
    t1, t2, t3 = (dt.datetime(2026, 11, day) for day in (1, 2, 3))

    def upsert(*rows):
        export = spark.createDataFrame(rows, "user_id bigint, item_id string, affinity double, updated_at timestamp")
        return sorted(rows_of(X.upsert_affinity(spark, str(tmp_path), export)))
    first = [(1, "x", 0.3, t1), (1, "x", None, t2), (1, "y", 0.2, t1), (1, "y", 0.2, t1)]
    assert upsert(*first) == [(1, "x", None, t2), (1, "y", 0.2, t1)]
    assert upsert((1, "y", 0.4, t3), (2, "x", 0.5, t1)) == [(1, "x", None, t2), (1, "y", 0.4, t3), (2, "x", 0.5, t1)]
    # An old export merged again changes nothing; merges started together are all taken in.
    assert upsert(*first) == [(1, "x", None, t2), (1, "y", 0.4, t3), (2, "x", 0.5, t1)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda user: upsert((user, "z", 0.1, t1)), (5, 6, 7)))
    assert [r[0] for r in upsert(*first)] == [1, 1, 2, 5, 6, 7]
