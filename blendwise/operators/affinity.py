"""Affinities that the user model left out, predicted from those it has.

A prediction is a user's level times an item's factor, both fitted in turn by least
squares and drawn towards the mean where little is known.  How strongly is
decided on a tenth of the rows that the fit does not see; several strengths are
fitted side by side in the same aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRENGTHS = (1.0, 10.0, 100.0, 10_000.0)
ROUNDS = 4


def fit(known: DataFrame, strengths: tuple[float, ...]) -> tuple[float, DataFrame, DataFrame]:
    """The mean affinity, users' levels ``u0``, ``u1``, ... and items' factors ``v0``, ``v1``, ..., one per strength.

    ``known`` has user_id, item_id, affinity, and is stored, as every round reads it.
    """
    mean = known.agg(F.avg("affinity")).first()[0]
    mean = 0.5 if mean is None else mean

    def update(key: str, mine: str, theirs: str, others: DataFrame | None, prior: float, weight: float) -> DataFrame:
        rows = known if others is None else known.join(others, "item_id" if key == "user_id" else "user_id")

        def level(i: int, strength: float) -> Column:
            other = F.lit(1.0) if others is None else F.col(f"{theirs}{i}")
            pull = strength * weight
            return ((F.sum(F.col("affinity") * other) + pull * prior) / (F.sum(other * other) + pull)).alias(f"{mine}{i}")
        return rows.groupBy(key).agg(*(level(i, s) for i, s in enumerate(strengths)))

    users = update("user_id", "u", "v", None, mean, 1.0)
    for i in range(ROUNDS):
        # An item's factor is 1 where nothing is known; levels are about the mean.
        items = update("item_id", "v", "u", users, 1.0, max(mean * mean, 1e-6))
        if i < ROUNDS - 1:
            users = update("user_id", "u", "v", items, mean, 1.0)
    return mean, users, items


def predicted(pairs: DataFrame, mean: float, users: DataFrame, items: DataFrame, i: int) -> DataFrame:
    """``pairs`` with ``predicted``, from 0 to 1; unknown users have the mean, unknown items the factor 1."""
    value = F.coalesce(F.col(f"u{i}"), F.lit(mean)) * F.coalesce(F.col(f"v{i}"), F.lit(1.0))
    return (pairs.join(users.select("user_id", f"u{i}"), "user_id", "left").join(items.select("item_id", f"v{i}"), "item_id", "left")
            .select(*pairs.columns, F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)).alias("predicted")))


def best_strength(known: DataFrame) -> float:
    """The strength with the smallest error on a tenth of the rows, fitted to the others."""
    apart = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(10)) == 0
    mean, users, items = fit(known.where(~apart), STRENGTHS)
    rows = known.where(apart).join(users, "user_id", "left").join(items, "item_id", "left")

    def error(i: int) -> Column:
        value = F.coalesce(F.col(f"u{i}"), F.lit(mean)) * F.coalesce(F.col(f"v{i}"), F.lit(1.0))
        return F.avg(F.pow(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) - F.col("affinity"), 2))
    errors = rows.agg(*(error(i) for i in range(len(STRENGTHS)))).first()
    return min(zip((math.inf if e is None else e for e in errors), STRENGTHS))[1]


def fill(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, item_id and any others) with a predicted affinity, learned from ``known``."""
    mean, users, items = fit(known, (best_strength(known),))
    return predicted(pairs, mean, users, items, 0)
