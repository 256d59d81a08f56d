"""The documented commands, one after another on one work folder."""

from __future__ import annotations

import os
import subprocess
import sys

import pyspark
import pytest

import blendwise
from blendwise.__main__ import main
from blendwise.operators.serving_table import ServingTable
from blendwise.sources.tables import read_table, table_path


def publishes(spark, work):
    return len(ServingTable(spark, str(work / "serving")).version().publishes)


def test_commands_publish(spark, sf0001, tmp_path, capsys):
    where = ["--tables", sf0001, "--work", str(tmp_path), "--run-date", "2026-11-29"]
    assert main(["validate", "--tables", sf0001]) == 0
    assert "sim_video" in capsys.readouterr().out
    assert main(["daily", *where, "--publish-time", "5"]) == 0
    assert main(["daily", *where, "--publish-time", "6", "--product", "sim_song_a"]) == 0
    assert main(["daily", *where, "--publish-time", "7", "--product", "sim_song_a", "--existing"]) == 0
    assert publishes(spark, tmp_path) == 3
    scores = ["--scores", str(tmp_path / "scores")]
    assert main(["ingest", "--tables", sf0001, *scores]) == 0
    assert main(["correct", *where, *scores, "--publish-time", "8", "--product", "sim_song_a", "--product", "sim_song_c"]) == 0
    assert publishes(spark, tmp_path) == 5
    assert "sim_video" in next((tmp_path / "rejected" / "run_date=2026-11-29").glob("*.json")).read_text()
    with pytest.raises(SystemExit):
        main(["daily", *where, "--existing"])


def test_backfill_runs_missed_days_once(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "catalog_lines")
    for c in ("song", "album", "singer"):
        lines.where(lines.entity_class == c).select("line").write.text(str(tmp_path / f"{c}.txt"))
    day = ["--tables", sf0001, "--work", str(tmp_path), "--catalogs", str(tmp_path)]
    first = ["--dump", f"2026-11-28={table_path(sf0001, 'score_entries_previous')}"]
    second = ["--dump", f"2026-11-29={table_path(sf0001, 'score_entries')}"]
    # Given in any order, runs go by date; days already published are not published again.
    assert main(["backfill", *day, *second, *first]) == 0
    assert main(["backfill", *day, *second]) == 0
    assert publishes(spark, tmp_path) == 2
    assert main(["backfill", *day, *first, "--product", "sim_album"]) == 0
    assert publishes(spark, tmp_path) == 3


def test_python_workers_find_the_package_from_any_folder(tmp_path):
    """A new session started elsewhere, without the package's folder on the workers' path."""
    package = os.path.dirname(os.path.dirname(blendwise.__file__))
    script = f"""
import sys
sys.path.insert(0, {package!r})
from blendwise.session import build_session
spark = build_session("local[1]")
def name_of(batches):
    from blendwise.functions import keys
    for batch in batches:
        yield batch.rename_columns([keys.__name__])
print(spark.range(1).mapInArrow(name_of, "id long").count(), "row")
"""
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYTHONPATH": os.path.dirname(os.path.dirname(pyspark.__file__))}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=120)
    assert "1 row" in done.stdout, done.stderr[-2000:]
