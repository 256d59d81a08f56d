"""How likely users are to look at a list position, apart from how good the items there are.

A click needs two things: the user looks at the position, and the item appeals.
Both chances are estimated in turn from the views.  A position's chance is one number,
so all positions' fit on the driver; items are many and stay in Spark.  An item's
appeal follows from its own views and the positions' chances so far, so each round
works it out again instead of storing it, and a lost executor costs a round nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwise.runtime import collect_small

START = 0.5


def views_by_item(views: DataFrame) -> DataFrame:
    """One row per item: its positions with their clicked and other views.

    ``views`` has one row per view: item_id, position (not null), clicked (boolean).
    """
    per_place = views.groupBy("item_id", "position").agg(
        F.count_if("clicked").alias("clicked"), F.count_if(~F.col("clicked")).alias("missed"))
    columns = ("position", "clicked", "missed")
    places = per_place.groupBy("item_id").agg(F.collect_list(F.struct(*columns)).alias("places"))
    return places.select("item_id", *(F.col(f"places.{c}").alias(c) for c in columns))


class _Items:
    """A batch of items as flat arrays, and the items' appeal after some rounds."""

    def __init__(self, batch: pa.RecordBatch, positions: np.ndarray, rounds: list[np.ndarray]):
        position, self.clicked, self.missed = (batch.column(c).flatten().to_numpy() for c in ("position", "clicked", "missed"))
        self.at = np.searchsorted(positions, position)
        n = batch.num_rows
        owner = np.repeat(np.arange(n), batch.column("position").value_lengths().to_numpy())
        clicked, views = np.bincount(owner, self.clicked, n), np.bincount(owner, self.clicked + self.missed, n)
        self.appeal = np.full(n, START)
        for examined in rounds:
            e, a = examined[self.at], self.appeal[owner]
            self.appeal = (clicked + np.bincount(owner, self.missed * _share(a, e), n)) / views
        self.appeal_there = self.appeal[owner]


def _share(of: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The chance that one condition held, though no click came of both."""
    none = 1 - of * other
    return np.divide(of * (1 - other), none, out=np.zeros_like(none), where=none > 0)


def fit(items: DataFrame, rounds: int = 50) -> tuple[DataFrame, DataFrame]:
    """Positions (position, views, clicked_views, examined) and items (item_id, appeal) after ``rounds`` rounds.

    ``items`` comes from :func:`views_by_item`, stored, as every round reads it.
    """
    spark = items.sparkSession
    totals = (items.select(F.inline(F.arrays_zip("position", "clicked", "missed"))).groupBy("position")
              .agg(F.sum("clicked").alias("clicked"), F.sum("missed").alias("missed")))
    found = sorted(collect_small(totals, "list positions"))
    positions = np.array([r["position"] for r in found], np.int64)
    clicked, missed = (np.array([r[c] for r in found], float) for c in ("clicked", "missed"))
    history = [np.full(len(positions), START)]

    def looks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(positions))
        for batch in batches:
            part = _Items(batch, positions, history[:-1])
            total += np.bincount(part.at, part.missed * _share(history[-1][part.at], part.appeal_there), len(positions))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(positions)), pa.int32()), pa.array(total)], ["at", "looks"])

    for _ in range(rounds if found else 0):
        sums = np.zeros(len(positions))
        for row in items.mapInArrow(looks, "at int, looks double").groupBy("at").agg(F.sum("looks").alias("looks")).collect():
            sums[row["at"]] = row["looks"]
        history.append((clicked + sums) / (clicked + missed))

    def appeals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(_Items(batch, positions, history[:-1]).appeal)],
                                             ["item_id", "appeal"])

    examined = spark.createDataFrame(
        [(int(p), int(c + m), int(c), float(e)) for p, c, m, e in zip(positions, clicked, missed, history[-1])],
        "position int, views bigint, clicked_views bigint, examined double")
    return examined, items.mapInArrow(appeals, "item_id string, appeal double")
