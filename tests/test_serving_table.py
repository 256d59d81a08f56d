"""The stored serving table: buckets, concurrent publishes, repeats and corrections, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from row_checks import rows_of

from blendwise.operators.serving import STATE_SCHEMA
from blendwise.operators.serving_table import ServingTable
from blendwise.plans import publishing as P
from blendwise.sources import shared_files
from blendwise.sources.tables import Tables

DAY, NEXT_DAY = dt.date(2026, 11, 29), dt.date(2026, 11, 30)


def state(spark, rows):
    """Rows from ``{key: expiry}``: one member, ``m``, each."""
    return spark.createDataFrame([(k, bytearray(b"m"), 1.0, e) for k, e in rows.items()], STATE_SCHEMA)


def publish(table, product, keys, expiry, day=DAY, emptied=()):
    touched = table.spark.createDataFrame([(product, k) for k in (*keys, *emptied)], "product string, key string")
    table.publish(day, [product], f"{sorted(keys)} {expiry}", touched, state(table.spark, dict.fromkeys(keys, expiry)))


def contents(table):
    return {r["key"]: r["expires_at"] for r in table.read().collect()}


def files(table):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(f"{table.root}/buckets") for name in names if name.endswith(".parquet")}


def test_publish_leaves_other_products_files_alone(spark, tmp_path):
    start = {f"{stem}_{i}": 5 for stem in ("one", "two") for i in range(40)}
    table = ServingTable(spark, str(tmp_path), state(spark, start))
    before, old = files(table), table.version()
    publish(table, "one", [f"one_{i}" for i in range(30)], 9, emptied=["one_39"])
    assert contents(table) == {k: 9 if k.startswith("one") and int(k[4:]) < 30 else e
                               for k, e in start.items() if k != "one_39"}
    now = table.version()
    changed = {b for b in now.folders if now.folders[b] != old.folders[b]}
    assert 0 < len(changed) <= now.slices
    assert before.items() <= files(table).items()
    # Readers of the old version still see it, and lookups read only the keys' buckets.
    assert table.read(old).count() == 80
    found = table.read_keys(spark.createDataFrame([("two_7",), ("unheardof_1",)], "key string"))
    assert {r["key"] for r in found.collect()} >= {"two_7"} and not any("bucket=" in f and "one" in f for f in found.inputFiles())
    assert len(found.inputFiles()) < len(table.read().inputFiles())


def test_publishes_started_together_all_take_effect(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path), state(spark, {"shared_1": 1}))
    jobs = [("a", ["k_1", "k_2"]), ("b", ["k_3"]), ("c", ["other_1"]), ("d", ["k_4", "k_5"])]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda job: publish(ServingTable(spark, str(tmp_path)), *job, 7), jobs))
    assert contents(table) == {"shared_1": 1, **{k: 7 for _, keys in jobs for k in keys}}
    assert table.versions() == [1, 2, 3, 4, 5]


def test_repeats_change_nothing_and_corrections_take_the_place(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path), state(spark, {"k_1": 1, "k_2": 1, "k_3": 1, "k_9": 1}))
    publish(table, "p", ["k_1", "k_2", "k_4", "k_5"], 7)
    publish(table, "q", ["k_3"], 7)
    publish(table, "p", ["k_1", "k_2", "k_4", "k_5"], 7)
    assert table.versions() == [1, 2, 3]
    publish(table, "p", ["k_5"], 8, day=NEXT_DAY)
    # Only the faulty lists had k_2 and k_4: one gets its old row back, the other goes.  k_5 is the next day's.
    publish(table, "p", ["k_1"], 9)
    assert contents(table) == {"k_1": 9, "k_2": 1, "k_3": 7, "k_5": 8, "k_9": 1}
    # The first lists again are a new correction, and so are the second.
    publish(table, "p", ["k_1", "k_2", "k_4", "k_5"], 7)
    assert contents(table) == {"k_1": 7, "k_2": 7, "k_3": 7, "k_4": 7, "k_5": 7, "k_9": 1}
    publish(table, "p", ["k_1"], 9)
    assert contents(table) == {"k_1": 9, "k_2": 1, "k_3": 7, "k_5": 8, "k_9": 1}


def test_expired_rows_go_and_unused_folders_are_named(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path), state(spark, {"a_1": 5, "b_1": None, "c_1": 50}))
    table.drop_expired(10)
    table.drop_expired(10)
    assert contents(table) == {"b_1": None, "c_1": 50} and table.versions() == [1, 2]
    assert table.unused_folders() == []
    for expiry in (60, 61):
        publish(table, "c", ["c_1"], expiry)
    unused = table.unused_folders(keep=1)
    assert unused and not set(unused) & set(table.version().folders.values())
    with pytest.raises(FileNotFoundError):
        ServingTable(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize("way", ["link", "rename"])
def test_a_file_is_created_once(spark, tmp_path, way):
    path = str(tmp_path / "1.json")

    def create(text):
        if way == "link":
            return shared_files.create_once(spark, path, text)
        return shared_files._rename(spark, *shared_files._located(spark, path), text)
    assert create("first é") and not create("second")
    assert shared_files.read_text(spark, path) == "first é"
    assert shared_files.names_in(spark, str(tmp_path)) == ["1.json"]


def test_a_corrected_dump_is_published_like_a_clean_run(spark, sf0001, tmp_path):
    faulty = {"score_entries": Tables(spark, sf0001).score_entries_previous}
    corrected, clean = P.WorkFolders(str(tmp_path / "corrected")), P.WorkFolders(str(tmp_path / "clean"))
    P.run_daily(spark, sf0001, corrected, instead=faulty)
    again = sorted(rows_of(P.run_daily(spark, sf0001, corrected)), key=str)
    assert again == sorted(rows_of(P.run_daily(spark, sf0001, clean)), key=str)
    P.run_daily(spark, sf0001, corrected)
    assert ServingTable(spark, corrected.serving).versions() == [1, 2, 3]
