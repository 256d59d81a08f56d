"""Stable hash bucketing for traffic splitting.

A user's bucket in an experiment is the first 8 hex digits of
``md5(experiment + ':' + user_id)`` read as an unsigned number, modulo the
experiment's rate total.  The same user always lands in the same bucket, and
changing rates only moves users whose bucket changes owner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(experiment: Column, user_id: Column) -> Column:
    """First 32 bits of ``md5('<experiment>:<user_id>')`` as a non-negative bigint."""
    digest = F.md5(F.concat(experiment, F.lit(":"), user_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def bucket(experiment: Column, user_id: Column, total_rate: Column) -> Column:
    """The user's bucket in ``[0, total_rate)``."""
    return F.pmod(hash32(experiment, user_id), total_rate.cast("bigint"))


def arm_of(experiment: Column, bucket_col: Column,
           arms: Sequence[tuple[str, int, int, int]]) -> Column:
    """The arm order owning ``bucket_col``, from configuration rows
    ``(experiment, arm_order, lo, hi)``: each arm owns ``[lo, hi)``.

    The arms are folded into one ``CASE`` expression (configuration is small),
    so assignment is a projection, not a range join.
    """
    out = F.lit(None).cast("int")
    for exp, order, lo, hi in reversed(list(arms)):
        if hi > lo:
            hit = (experiment == F.lit(exp)) & (bucket_col >= F.lit(lo)) & (bucket_col < F.lit(hi))
            out = F.when(hit, F.lit(order)).otherwise(out)
    return out


def rate_total(experiment: Column, totals: dict[str, int]) -> Column:
    """The experiment's rate total from a configuration mapping."""
    out = F.lit(None).cast("bigint")
    for exp, total in totals.items():
        out = F.when(experiment == F.lit(exp), F.lit(total)).otherwise(out)
    return out
