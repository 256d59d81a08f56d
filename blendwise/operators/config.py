"""Configuration: validation of models, products, strategies and experiments,
and resolution of each valid product's strategy into the weights the blend uses.

The configuration is the query: which models a product mixes, with which
weights, for which entity class, and under which store keys.  It is a handful
of rows, fixed in size whatever the data volume, so it is loaded once (behind a
row-count check), validated on the driver before any score data is scanned, and
handed to the data plans as small local tables that Spark broadcasts.  Every
rejected item is reported with its reason.

Rules
-----
A product is rejected when

* ``unknown_class``: its entity class is not song, album or singer;
* ``unknown_model``: its strategy names a model id missing from the registry;
* ``negative_weight``: a strategy weight is negative;
* ``zero_total_weight``: its weights (a missing weight counts as 1) do not sum
  above 0;
* ``not_zset``: a strategy model with weight above 0 is not stored as a sorted
  set (only sorted sets hold scored lists);
* ``source_clash``: its source tag equals a model's source tag, which would make
  feedback ambiguous.

An experiment is rejected when an arm names no product (``arm_names_no_product``),
names a rejected product (``arm_product_invalid``), or its rates are not
non-negative integers summing above 0 (``bad_rate``).
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blendwise.functions.keys import ENTITY_CLASSES
from blendwise.runtime import collect_small
from blendwise.sources.tables import Tables

# A missing strategy weight means weight 1.
DEFAULT_WEIGHT = 1.0

STRATEGY_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("total_weight", T.DoubleType()),
    T.StructField("counts", T.BooleanType()),
    T.StructField("input_prefix", T.StringType()),
    T.StructField("output_prefix", T.StringType()),
    T.StructField("entity_class", T.StringType()),
])

ARMS_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("arm_order", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("rate", T.LongType()),
    T.StructField("total_rate", T.LongType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
])

_RATE = re.compile(r"[0-9]+")


def weight_of(value: float | None) -> float:
    return DEFAULT_WEIGHT if value is None else float(value)


def output_prefix_of(template: str) -> str:
    """A product template without its last ``_``-separated segment."""
    return template[: template.rfind("_") + 1]


def parse_rate(text: str | None) -> int | None:
    """An arm's rate text as a non-negative integer, or None if it is not one."""
    if text is None or not _RATE.fullmatch(text):
        return None
    return int(text)


def _int_or_none(text: str | None) -> int | None:
    try:
        return int(text) if text is not None else None
    except ValueError:
        return None


@dataclass
class Config:
    """The four configuration tables as rows, with derived results cached."""

    spark: SparkSession
    models: list[dict]
    products: list[dict]
    strategy: list[dict]
    arms: list[dict]
    _cache: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def from_tables(cls, tables: Tables) -> "Config":
        def rows(df: DataFrame, what: str) -> list[dict]:
            return [r.asDict() for r in collect_small(df, what)]
        return cls(
            spark=tables.spark,
            models=rows(tables.model_registry, "model_registry"),
            products=rows(tables.product_config, "product_config"),
            strategy=rows(tables.strategy_weights, "strategy_weights"),
            arms=rows(tables.experiment_arms.distinct(), "experiment_arms"),
        )

    def product_reasons(self) -> dict[str, list[str]]:
        """Rejected products and their reasons, in rule order."""
        if "products" in self._cache:
            return self._cache["products"]
        models = {m["model_id"]: m for m in self.models}
        model_sources = {_int_or_none(m["source"]) for m in self.models} - {None}
        by_product: dict[str, list[dict]] = defaultdict(list)
        for s in self.strategy:
            by_product[s["product"]].append(s)
        out: dict[str, list[str]] = {}
        for p in self.products:
            rows = by_product.get(p["product"], [])
            reasons = []
            if p["entity_class"] not in ENTITY_CLASSES:
                reasons.append("unknown_class")
            if any(s["model_id"] not in models for s in rows):
                reasons.append("unknown_model")
            if any(s["weight"] is not None and s["weight"] < 0 for s in rows):
                reasons.append("negative_weight")
            if sum(weight_of(s["weight"]) for s in rows) <= 0:
                reasons.append("zero_total_weight")
            if any(weight_of(s["weight"]) > 0 and s["model_id"] in models
                   and models[s["model_id"]]["struct"] != "zset" for s in rows):
                reasons.append("not_zset")
            if p["source"] is not None and p["source"] in model_sources:
                reasons.append("source_clash")
            if reasons:
                out[p["product"]] = reasons
        self._cache["products"] = out
        return out

    def experiment_reasons(self) -> dict[str, list[str]]:
        """Rejected experiments and their reasons."""
        if "experiments" in self._cache:
            return self._cache["experiments"]
        known = {p["product"] for p in self.products}
        rejected = self.product_reasons()
        by_exp: dict[str, list[dict]] = defaultdict(list)
        for a in self.arms:
            by_exp[a["experiment"]].append(a)
        out: dict[str, list[str]] = {}
        for exp, arms in by_exp.items():
            reasons = []
            if any(a["product"] not in known for a in arms):
                reasons.append("arm_names_no_product")
            if any(a["product"] in rejected for a in arms):
                reasons.append("arm_product_invalid")
            rates = [parse_rate(a["rate"]) for a in arms]
            if any(r is None for r in rates) or sum(r or 0 for r in rates) <= 0:
                reasons.append("bad_rate")
            if reasons:
                out[exp] = reasons
        self._cache["experiments"] = out
        return out

    def valid_product_rows(self) -> list[dict]:
        rejected = self.product_reasons()
        return [p for p in self.products if p["product"] not in rejected]

    def resolved_rows(self) -> list[tuple]:
        """Rows of ``STRATEGY_SCHEMA`` for every valid product."""
        models = {m["model_id"]: m for m in self.models}
        out = []
        for p in self.valid_product_rows():
            rows = [s for s in self.strategy if s["product"] == p["product"]]
            total = sum(weight_of(s["weight"]) for s in rows)
            weights: dict[int, float] = {}
            for s in rows:
                weights[s["model_id"]] = weights.get(s["model_id"], 0.0) + weight_of(s["weight"])
            ph = p["entity_class"] + "id"
            for model_id in sorted(weights):
                m = models[model_id]
                counts = (weights[model_id] > 0 and m["struct"] == "zset"
                          and m["key_template"].endswith(ph))
                prefix = m["key_template"][: len(m["key_template"]) - len(ph)] if counts else None
                out.append((p["product"], model_id, weights[model_id], total, counts, prefix,
                            output_prefix_of(p["key_template"]), p["entity_class"]))
        return out

    def valid_arm_rows(self) -> list[tuple]:
        """Rows of ``ARMS_SCHEMA``: arms of valid experiments with the bucket
        range ``[lo, hi)`` each owns; arms own consecutive ranges in arm order."""
        rejected = self.experiment_reasons()
        by_exp: dict[str, list[dict]] = defaultdict(list)
        for a in self.arms:
            if a["experiment"] not in rejected:
                by_exp[a["experiment"]].append(a)
        out = []
        for exp, arms in by_exp.items():
            arms = sorted(arms, key=lambda a: a["arm_order"])
            total = sum(parse_rate(a["rate"]) for a in arms)
            lo = 0
            for a in arms:
                rate = parse_rate(a["rate"])
                out.append((exp, a["arm_order"], a["product"], rate, total, lo, lo + rate))
                lo += rate
        return out


def require_valid_product(cfg: Config, product: str) -> None:
    """Raise ``ValueError`` unless ``product`` is configured and valid.

    Runs on the configuration alone, before any score data is read.
    """
    if product not in {p["product"] for p in cfg.products}:
        raise ValueError(f"unknown product {product!r}")
    reasons = cfg.product_reasons().get(product)
    if reasons:
        raise ValueError(f"product {product!r} is rejected: " + ", ".join(reasons))
