"""Configuration reports as plans over the configuration tables.

They list what :class:`blendwise.operators.config.Config` rejects or resolves, by
the rules written there, for registries kept and read as tables.  ``tables`` has
the attributes ``model_registry``, ``product_config``, ``strategy_weights`` and
``experiment_arms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendwise.functions.keys import ENTITY_CLASSES
from blendwise.operators.config import DEFAULT_WEIGHT
from blendwise.sources.tables import Tables


def _any(condition: Column) -> Column:
    return F.coalesce(F.bool_or(condition), F.lit(False))


def _reasons(**conditions: Column) -> Column:
    """One row per reason whose condition holds."""
    return F.explode(F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in conditions.items()))))


def strategy_terms(tables: Tables) -> DataFrame:
    """Each strategy row with its weight and its model: product, model_id, weight, known, struct, template."""
    models = tables.model_registry.select("model_id", "struct", F.col("key_template").alias("template"),
                                          F.lit(True).alias("known")).distinct()
    return (tables.strategy_weights
            .select("product", "model_id", F.coalesce("weight", F.lit(DEFAULT_WEIGHT)).alias("weight"))
            .join(models, "model_id", "left").withColumn("known", F.coalesce("known", F.lit(False))))


def rejected_products(tables: Tables) -> DataFrame:
    """Every rejected product with each reason: product, reason."""
    weight = F.col("weight")
    found = strategy_terms(tables).groupBy("product").agg(
        _any(~F.col("known")).alias("unknown"), _any(weight < 0).alias("negative"), F.sum("weight").alias("total"),
        _any((weight > 0) & F.col("known") & ~F.col("struct").eqNullSafe("zset")).alias("other_struct"))
    sources = tables.model_registry.select(F.expr("try_cast(source as int)").alias("source"),
                                           F.lit(True).alias("clash")).where("source is not null").distinct()
    return (tables.product_config.select("product", "entity_class", "source").distinct()
            .join(found, "product", "left").join(sources, "source", "left")
            .select("product", _reasons(
                unknown_class=~F.coalesce(F.col("entity_class").isin(*ENTITY_CLASSES), F.lit(False)),
                unknown_model=F.col("unknown"), negative_weight=F.col("negative"),
                zero_total_weight=F.coalesce("total", F.lit(0.0)) <= 0,
                not_zset=F.col("other_struct"), source_clash=F.col("clash")).alias("reason")))


def rejections(tables: Tables) -> DataFrame:
    """Every rejected product and experiment with each reason: item_type, item_id, reason."""
    products = rejected_products(tables)
    known = tables.product_config.select("product", F.lit(True).alias("known")).distinct()
    invalid = products.select("product", F.lit(True).alias("invalid")).distinct()
    rate = F.when(F.col("rate").rlike(r"\A[0-9]+\z"), F.col("rate").cast("decimal(38,0)"))
    experiments = (tables.experiment_arms.distinct().withColumn("rate", rate)
                   .join(known, "product", "left").join(invalid, "product", "left")
                   .groupBy("experiment").agg(
                       _any(F.col("known").isNull()).alias("missing"), _any(F.col("invalid")).alias("invalid"),
                       (_any(F.col("rate").isNull()) | (F.sum("rate") <= 0)).alias("bad"))
                   .select("experiment", _reasons(arm_names_no_product=F.col("missing"), arm_product_invalid=F.col("invalid"),
                                                  bad_rate=F.col("bad")).alias("reason")))
    return (products.select(F.lit("product").alias("item_type"), F.col("product").alias("item_id"), "reason")
            .union(experiments.select(F.lit("experiment"), "experiment", "reason")))


def resolved_strategy(tables: Tables) -> DataFrame:
    """Each valid product's strategy as the per-model terms of its blend.

    One row per product and model: ``weight`` sums the model's strategy rows,
    ``total_weight`` all of the product's.  ``counts`` says whether the model adds
    scores: a weight above 0, a sorted set, and a template for the product's class.
    ``input_prefix`` starts the model's store keys, ``output_prefix`` the product's.
    """
    valid = (tables.product_config.select("product", "entity_class", F.col("key_template").alias("output")).distinct()
             .join(rejected_products(tables), "product", "left_anti"))
    per_model = strategy_terms(tables).groupBy("product", "model_id", "struct", "template").agg(F.sum("weight").alias("weight"))
    totals = per_model.groupBy("product").agg(F.sum("weight").alias("total_weight"))
    placeholder = F.concat("entity_class", F.lit("id"))
    counts = F.coalesce((F.col("weight") > 0) & (F.col("struct") == "zset") & F.col("template").endswith(placeholder),
                        F.lit(False))
    return (valid.join(per_model, "product").join(totals, "product").withColumn("counts", counts)
            .select("product", "model_id", "weight", "total_weight", "counts",
                    F.when(F.col("counts"), F.expr("left(template, length(template) - length(entity_class) - 2)"))
                    .alias("input_prefix"),
                    F.regexp_replace("output", r"[^_]*\z", "").alias("output_prefix")))
