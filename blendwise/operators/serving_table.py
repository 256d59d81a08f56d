"""The stored serving table: versions of key buckets, published to by any number of jobs at once.

Rows lie in buckets by key.  Keys that start alike, up to their first digit, share a
group of buckets, so one product's lists fill few of them.  A publish writes the
buckets that its keys fall into anew and leaves the files of all others alone.

A version is a small file that names every bucket's folder and the publishes so far.
Readers take the newest version, so they see a publish whole or not at all.  A
publisher merges its lists into the newest version and claims the next number; only
one can get it.  Who comes second merges again what has changed meanwhile and
claims the number after, so publishes that run together all take effect.

A publish belongs to a run date.  Publishing a product again for the same date
corrects the earlier attempt: keys that only the earlier one replaced get back the
rows that they had before it.  A repeat of the last publish changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendwise.operators.serving import STATE_SCHEMA, is_live
from blendwise.sources.shared_files import create_once, names_in, read_text

GROUPS = 16
BUCKETED = T.StructType([*STATE_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
TOUCHED = "product string, key string, bucket int"


@dataclass(frozen=True)
class Publish:
    """One publish: its products' lists of a run date.  ``content`` tells two attempts apart."""

    run_date: str
    products: list[str]
    content: str
    touched: str  # folder of the keys it replaced
    version: int = 0  # the version it made


@dataclass(frozen=True)
class Version:
    number: int
    slices: int
    folders: dict[int, str]  # of each bucket that was ever written
    publishes: list[Publish] = field(default_factory=list)

    def text(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def parse(cls, text: str) -> Version:
        raw = json.loads(text)
        return cls(raw["number"], raw["slices"], {int(b): f for b, f in raw["folders"].items()},
                   [Publish(**p) for p in raw["publishes"]])


def bucket_of(key: Column, slices: int) -> Column:
    stem = F.regexp_extract(key, "^[^0-9]*", 0)
    return (F.pmod(F.xxhash64(stem), F.lit(GROUPS)) * slices + F.pmod(F.xxhash64(key), F.lit(slices))).cast("int")


class ServingTable:
    """The serving table under ``root``, which starts as ``initial`` when it has no version yet.

    ``slices`` is the number of buckets that one product's keys spread over; it is
    fixed with the first version.  A few million rows per slice is a good size.
    """

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame | None = None, slices: int = 4):
        self.spark, self.root = spark, root.rstrip("/")
        if not self.versions():
            if initial is None:
                raise FileNotFoundError(f"no serving table under {root}")
            folder = self._write(initial.withColumn("bucket", bucket_of(F.col("key"), slices)))
            self._claim(Version(1, slices, dict.fromkeys(range(GROUPS * slices), folder)))

    def versions(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in names_in(self.spark, f"{self.root}/versions")]

    def version(self, number: int | None = None) -> Version:
        """The version of that number, by default the newest."""
        return Version.parse(read_text(self.spark, self._path(number or self.versions()[-1])))

    def read(self, version: Version | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets, of the newest or the given version."""
        return self._bucketed(version or self.version(), buckets).drop("bucket")

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """The rows in the buckets that the keys (column ``key``) fall into; other buckets are not read."""
        now = self.version()
        return self.read(now, self._buckets(keys.select(bucket_of(F.col("key"), now.slices).alias("bucket"))))

    def publish(self, run_date: dt.date, products: list[str], content: str, touched: DataFrame, rows: DataFrame) -> None:
        """Replace the lists of all ``touched`` keys (product, key) by ``rows`` (as in the table).

        Keys without rows end up empty.  Nothing happens if the products' last publish
        of that run date had the same ``content``.
        """
        now = self.version()
        attempt = Publish(run_date.isoformat(), sorted(products), content, f"{self.root}/touched/{uuid.uuid4().hex}")
        if self._is_repeat(now, attempt):
            return
        (touched.select("product", "key").distinct().withColumn("bucket", bucket_of(F.col("key"), now.slices))
         .write.parquet(attempt.touched))
        keys = self._touched(attempt)
        own_buckets = self._buckets(keys)
        new = rows.withColumn("bucket", bucket_of(F.col("key"), now.slices))

        def change(version: Version) -> tuple[set[int], Callable[[DataFrame, list[int]], DataFrame]]:
            back = self._withdrawn(version, attempt)

            def merge(old: DataFrame, buckets: list[int]) -> DataFrame:
                replaced = keys if back is None else keys.select("key").union(back.select("key"))
                kept = old.join(replaced.select("key").distinct(), "key", "left_anti")
                added = new if back is None else new.select(*BUCKETED.names).unionByName(back.where("member is not null"))
                return kept.unionByName(added.where(F.col("bucket").isin(buckets)).select(*BUCKETED.names))

            return own_buckets | (set() if back is None else self._buckets(back)), merge

        self._commit(change, attempt)

    def drop_expired(self, as_of: int) -> None:
        """Leave out rows expired at ``as_of``, rewriting only buckets that have some."""

        def change(version: Version) -> tuple[set[int], Callable[[DataFrame, list[int]], DataFrame]]:
            return (self._buckets(self._bucketed(version).where(~is_live(as_of))),
                    lambda old, buckets: old.where(is_live(as_of)))

        self._commit(change, None)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """Bucket folders that none of the newest ``keep`` versions reads, for the owner of the storage to remove.

        Correcting a run needs the version before it, so keep as many as may have to be corrected.
        """
        used = {folder for number in self.versions()[-keep:] for folder in self.version(number).folders.values()}
        return [f"{self.root}/buckets/{name}" for name in names_in(self.spark, f"{self.root}/buckets")
                if f"{self.root}/buckets/{name}" not in used]

    def _commit(self, change: Callable, attempt: Publish | None) -> None:
        """Rewrite the buckets that ``change`` names and claim the next version, again until one is got."""
        made: dict[int, tuple[str | None, str]] = {}  # bucket: the folder merged into, the folder written
        while True:
            now = self.version()
            if attempt and self._is_repeat(now, attempt):
                return
            buckets, merge = change(now)
            stale = sorted(b for b in buckets if b not in made or made[b][0] != now.folders.get(b))
            if stale:
                folder = self._write(merge(self._bucketed(now, stale), stale))
                made |= {b: (now.folders.get(b), folder) for b in stale}
            if not buckets and not attempt:
                return
            number = now.number + 1
            if self._claim(Version(number, now.slices, now.folders | {b: made[b][1] for b in buckets},
                                   [*now.publishes, *([replace(attempt, version=number)] if attempt else [])])):
                return

    def _is_repeat(self, version: Version, attempt: Publish) -> bool:
        same = [p for p in version.publishes if p.run_date == attempt.run_date and set(p.products) & set(attempt.products)]
        return bool(same) and (same[-1].products, same[-1].content) == (attempt.products, attempt.content)

    def _withdrawn(self, version: Version, attempt: Publish) -> DataFrame | None:
        """Keys that only earlier publishes of the attempt's products and run date replaced, with their rows from before.

        A key without such rows has one row with a null member.  Where a publish of
        another run date replaced the key too, it gets that one's rows.
        """
        first: dict[int, list[str]] = {}
        for product in attempt.products:
            at = [i for i, p in enumerate(version.publishes) if p.run_date == attempt.run_date and product in p.products]
            if at:
                first.setdefault(at[0], []).append(product)
        back = []
        for at, products in first.items():
            since = [p for p in version.publishes[at:] if set(p.products) & set(products)]
            keys = self._union([self._touched(p).where(F.col("product").isin(products))
                                for p in since if p.run_date == attempt.run_date]).select("key", "bucket").distinct()
            keys = keys.join(self._touched(attempt), "key", "left_anti")
            for other in reversed([p for p in since if p.run_date != attempt.run_date]):
                back.append(self._as_in(other.version, keys.join(self._touched(other), "key", "left_semi")))
                keys = keys.join(self._touched(other), "key", "left_anti")
            back.append(self._as_in(since[0].version - 1, keys))
        return self._union(back) if back else None

    def _as_in(self, number: int, keys: DataFrame) -> DataFrame:
        """The rows that the keys had in a version; a null member where there are none."""
        rows = self._bucketed(self.version(number), self._buckets(keys)).drop("bucket")
        return keys.select("key", "bucket").join(rows, "key", "left").select(*BUCKETED.names)

    def _touched(self, publish: Publish) -> DataFrame:
        return self.spark.read.schema(TOUCHED).parquet(publish.touched)

    def _buckets(self, rows: DataFrame) -> set[int]:
        return {r["bucket"] for r in rows.select("bucket").distinct().collect()}

    def _bucketed(self, version: Version, buckets: Iterable[int] | None = None) -> DataFrame:
        inside: dict[str, list[int]] = {}
        for bucket in version.folders if buckets is None else buckets:
            inside.setdefault(version.folders[bucket], []).append(bucket)
        return self._union([self.spark.read.schema(BUCKETED).parquet(folder).where(F.col("bucket").isin(some))
                            for folder, some in inside.items()] or [self.spark.createDataFrame([], BUCKETED)])

    @staticmethod
    def _union(parts: list[DataFrame]) -> DataFrame:
        whole, *rest = parts
        for part in rest:
            whole = whole.unionByName(part)
        return whole

    def _write(self, rows: DataFrame) -> str:
        folder = f"{self.root}/buckets/{uuid.uuid4().hex}"
        rows.select(*BUCKETED.names).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        return folder

    def _path(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def _claim(self, version: Version) -> bool:
        return create_once(self.spark, self._path(version.number), version.text())
