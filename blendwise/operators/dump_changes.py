"""How far each model's score dump moved since the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwise.sources.scores import attribute_entries


def dump_changes(before: DataFrame, after: DataFrame, models: DataFrame) -> DataFrame:
    """Per model with a key in either dump (null: keys of no model), its keys and entries in both.

    Lists are compared as sets of (member, score).  Entries are first combined per
    key, member and score, so repeated rows count once and no list is gathered in
    one place.  Columns: model_id, keys_before, keys_after, added, removed, changed,
    unchanged, entries_before, entries_after.
    """
    columns = ["key", "member", "score"]
    both = (before.select(*columns, F.lit(True).alias("old"), F.lit(False).alias("new"))
            .union(after.select(*columns, F.lit(False), F.lit(True))))
    entries = both.groupBy(*columns).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    keys = entries.groupBy("key").agg(F.count_if("old").alias("old"), F.count_if("new").alias("new"),
                                      F.count_if(F.col("old") != F.col("new")).alias("differ"))
    old, new, differ = F.col("old"), F.col("new"), F.col("differ")
    return attribute_entries(keys, models).groupBy("model_id").agg(
        F.count_if(old > 0).alias("keys_before"), F.count_if(new > 0).alias("keys_after"),
        F.count_if(old == 0).alias("added"), F.count_if(new == 0).alias("removed"),
        F.count_if((old > 0) & (new > 0) & (differ > 0)).alias("changed"), F.count_if(differ == 0).alias("unchanged"),
        F.sum("old").alias("entries_before"), F.sum("new").alias("entries_after"))
