"""Lists made from what users did and from other lists: co-used items, and lists for cold seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwise.operators.blend import list_order, rank_within_seed
from blendwise.operators.ordering import rank_in_group


def co_used_items(liked: DataFrame) -> DataFrame:
    """For every two items that a user has in common: how many do, and their Jaccard index.

    ``liked`` has distinct (user_id, seed_id).  Columns: seed_id, candidate_id, shared,
    score, rank; each pair stands in both directions and lists are not cut.  A user
    with very many items makes as many pairs as the lists have to hold; adaptive
    execution splits such a user's join.
    """
    users = liked.groupBy("seed_id").agg(F.count(F.lit(1)).alias("users"))
    shared = (liked.join(liked.select("user_id", F.col("seed_id").alias("candidate_id")), "user_id")
              .where(F.col("seed_id") < F.col("candidate_id"))
              .groupBy("seed_id", "candidate_id").agg(F.count(F.lit(1)).alias("shared")))
    scored = (shared.join(users, "seed_id")
              .join(users.select(F.col("seed_id").alias("candidate_id"), F.col("users").alias("others")), "candidate_id")
              .withColumn("score", F.col("shared") / (F.col("users") + F.col("others") - F.col("shared"))))
    directions = F.inline(F.array(F.struct("seed_id", "candidate_id"),
                                  F.struct(F.col("candidate_id").alias("seed_id"), F.col("seed_id").alias("candidate_id"))))
    # A popular item's list may be too long for one task.
    return rank_in_group(scored.select(directions, "shared", "score"), ["seed_id"], list_order())


def unused_prefix(templates: list[str], base: str) -> str:
    """``base``, made longer until no model's keys can be taken for it nor the other way round."""
    while any(t.startswith(base) or base.startswith(t.rstrip("abcdefghijklmnopqrstuvwxyz")) for t in templates):
        base = f"new_{base}"
    return base


def cold_lists(served: DataFrame, cold: DataFrame, k: int) -> DataFrame:
    """Lists for seeds that have none: the seeds whose served lists hold them, with the score they have there.

    ``served`` has product, seed_id, candidate_id, score; ``cold`` has product, seed_id.
    """
    holders = served.select("product", F.col("candidate_id").alias("seed_id"), F.col("seed_id").alias("candidate_id"), "score")
    return rank_within_seed(holders.join(cold.select("product", "seed_id"), ["product", "seed_id"], "left_semi"), k)
