"""Key-value store connectors: fetch model lists and publish served lists.

The live store holds one sorted set per key.  Reads and writes run on the
executors, never on the driver: each partition opens one client from a
picklable factory and talks to the store in batches of keys.

* :func:`fetch_lists` turns a DataFrame of keys into the members stored under
  them (``mapInArrow``: one client per task, ``batch_size`` keys per request).
* :func:`publish_lists` replaces whole lists (``foreachPartition``): each key is
  deleted, refilled and given its expiry in one atomic step, so a reader never
  sees a half-written list and a replayed task writes the same result again.
  Any failed write raises and fails the job.

A client is any object with these methods::

    fetch(keys: list[str]) -> dict[str, list[tuple[bytes, float]]]
    replace(items: list[tuple[str, list[tuple[bytes, float]], int | None]]) -> None

:class:`RedisClient` implements them on redis-py when that package is
installed (pipelined ``ZRANGE``; ``MULTI``/``DEL``/``ZADD``/``EXPIREAT``/``EXEC``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED_FIELDS = [
    T.StructField("member", T.BinaryType()),
    T.StructField("score", T.DoubleType()),
]

DEFAULT_BATCH = 500


class SortedSetClient(Protocol):
    def fetch(self, keys: list[str]) -> dict[str, list[tuple[bytes, float]]]: ...

    def replace(self, items: list[tuple[str, list[tuple[bytes, float]], int | None]]) -> None: ...


class RedisClient:
    """Sorted-set client on redis-py (imported lazily; optional dependency)."""

    def __init__(self, host: str, port: int, db: int = 0):
        import redis  # optional: only needed against a live store

        self._r = redis.Redis(host=host, port=port, db=db)

    def fetch(self, keys: list[str]) -> dict[str, list[tuple[bytes, float]]]:
        pipe = self._r.pipeline(transaction=False)
        for k in keys:
            pipe.zrange(k, 0, -1, withscores=True)
        return {k: [(m, float(s)) for m, s in res] for k, res in zip(keys, pipe.execute())}

    def replace(self, items: list[tuple[str, list[tuple[bytes, float]], int | None]]) -> None:
        pipe = self._r.pipeline(transaction=True)
        for key, members, expires_at in items:
            pipe.delete(key)
            if members:
                pipe.zadd(key, {m: s for m, s in members})
                if expires_at is not None:
                    pipe.expireat(key, expires_at)
        pipe.execute()


def redis_factory(host: str, port: int, db: int = 0) -> Callable[[], SortedSetClient]:
    """A picklable factory of :class:`RedisClient` for the executors."""
    def make() -> SortedSetClient:
        return RedisClient(host, port, db)
    return make


def _chunks(values: list, size: int) -> Iterator[list]:
    for i in range(0, len(values), size):
        yield values[i:i + size]


def fetch_lists(keys: DataFrame, client_factory: Callable[[], SortedSetClient],
                batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Every member stored under each key of ``keys``.

    ``keys`` has a ``key`` column plus any columns to carry along (such as the
    model and seed a key was built from); each returned member comes out as
    one row of those columns plus ``member`` (bytes) and ``score``.  A missing
    key gives no rows.
    """
    carried = [f for f in keys.schema.fields]
    schema = T.StructType(carried + FETCHED_FIELDS)
    names = [f.name for f in carried]
    key_index = names.index("key")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            cols = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            rows = [r for r in zip(*cols) if r[key_index] is not None]
            for part in _chunks(rows, batch_size):
                got = client.fetch([r[key_index] for r in part])
                out: list[list] = [[] for _ in range(len(names) + 2)]
                for r in part:
                    for m, score in got.get(r[key_index], []):
                        for i, v in enumerate(r):
                            out[i].append(v)
                        out[-2].append(m if isinstance(m, bytes) else str(m).encode("utf-8"))
                        out[-1].append(score)
                if out[-1]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(out[i], type=batch.schema.field(i).type) for i in range(len(names))]
                        + [pa.array(out[-2], pa.binary()), pa.array(out[-1], pa.float64())],
                        names=names + ["member", "score"])

    return keys.mapInArrow(fetch, schema)


def publish_lists(lists: DataFrame, client_factory: Callable[[], SortedSetClient],
                  batch_size: int = DEFAULT_BATCH) -> None:
    """Replace each key's whole list in the store.

    ``lists`` has one row per key: key, items (array of struct member string,
    score double; may be empty, which deletes the key) and expires_at (epoch
    seconds or null).
    """
    def write(rows) -> None:
        client = client_factory()
        pending: list[tuple[str, list[tuple[bytes, float]], int | None]] = []
        for r in rows:
            members = [(it["member"].encode("utf-8"), float(it["score"])) for it in (r["items"] or [])]
            pending.append((r["key"], members, r["expires_at"]))
            if len(pending) >= batch_size:
                client.replace(pending)
                pending = []
        if pending:
            client.replace(pending)

    lists.select("key", "items", "expires_at").foreachPartition(write)


def lists_to_publish(touched_keys: DataFrame, served: DataFrame, expires_at: int) -> DataFrame:
    """One row per touched key with its served items (empty if none).

    ``served`` rows (key, candidate_id, score) are already capped per key, so
    each collected list is bounded by the cap.
    """
    items = served.groupBy("key").agg(
        F.collect_list(F.struct(F.col("candidate_id").alias("member"), F.col("score"))).alias("items"))
    return (touched_keys.select("key").distinct().join(items, "key", "left")
            .select("key",
                    F.coalesce("items", F.array().cast("array<struct<member:string,score:double>>")).alias("items"),
                    F.lit(expires_at).cast("bigint").alias("expires_at")))
