"""Learning from feedback: model weights fitted to clicks, and bandit rates.

``fit_weights`` turns each product's logged impressions into a click
classifier whose features are the product's counting models' scores for the
shown pair.  A logistic regression with non-negative coefficients (Spark ML,
distributed) gives relative model weights; they are rescaled to the product's
current counting weight so scores stay on the same scale.  The held-out AUC of
the blend with current and with fitted weights shows whether the change helps.

``bandit_rates`` is Thompson sampling, replayed day by day: each arm's click
rate has a Beta(1 + clicks, 1 + views - clicks) posterior from the events
before the day, and an arm's rate is the share of posterior draws in which it
is best.  Sampling runs per (experiment, day) group, a handful of arms each, in
a grouped pandas function; the counts behind it come from Spark aggregations.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
import datetime as dt
import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwise.operators import blend as B
from blendwise.operators.config import Config
from blendwise.operators.feedback import CLICK, VIEW, clean_events, cumulative_arm_counts
from blendwise.runtime import work_dir

# Share of impressions (by event id hash) held out for evaluation: 1 in 5.
HOLDOUT_BUCKETS = 5
BANDIT_DRAWS = 20_000
# Products whose weights are fitted at the same time.
PARALLEL_FITS = 4


def impressions(log: DataFrame, cfg: Config) -> DataFrame:
    """Views of valid products' lists with a click label: product, seed_id,
    candidate_id, event_id, clicked (1.0 when the same user clicked the same
    item on the same list).

    Events of logged-out users are left out: nothing tells those users apart, so
    one click would count for every one of their views.
    """
    events = clean_events(log, ["user_id", "source", "seed_id", "item_id", "event_type"]).where("user_id is not null")
    sources = cfg.spark.createDataFrame(
        [(p["product"], p["source"]) for p in cfg.valid_product_rows()], "product string, source int")
    clicks = (events.where(F.col("event_type") == CLICK)
              .select("source", "seed_id", "item_id", "user_id").distinct().withColumn("clicked", F.lit(1.0)))
    labelled = events.where(F.col("event_type") == VIEW).join(clicks, ["source", "seed_id", "item_id", "user_id"], "left")
    return (labelled.join(F.broadcast(sources), "source")
            .select("product", "seed_id", F.col("item_id").alias("candidate_id"), "event_id",
                    F.coalesce("clicked", F.lit(0.0)).alias("clicked")))


def beats_chance(auc: float | None, clicked: int, ignored: int) -> bool:
    """Whether an AUC lies more than two standard errors of a random order above one half."""
    if auc is None or not clicked or not ignored:
        return False
    return auc > 0.5 + 2 * math.sqrt((clicked + ignored + 1) / (12 * clicked * ignored))


def fit_product(rows: DataFrame, current: dict[int, float]) -> tuple[dict[int, float], int, float | None, float | None, bool]:
    """Fitted weights of one product's models, training size, both held-out AUCs and whether there was a signal.

    ``rows`` has clicked, holdout and a score column ``s<id>`` per model.
    """
    sizes = {(r["holdout"], r["clicked"]): r["count"] for r in rows.groupBy("holdout", "clicked").count().collect()}
    train, test = rows.where(~F.col("holdout")), rows.where(F.col("holdout"))
    fitted = dict(current)
    if sizes.get((False, 0.0)) and sizes.get((False, 1.0)):
        features = VectorAssembler(inputCols=[f"s{m}" for m in current], outputCol="features")
        lr = LogisticRegression(featuresCol="features", labelCol="clicked", regParam=0.01,
                                lowerBoundsOnCoefficients=Matrices.dense(1, len(current), [0.0] * len(current)))
        coef = lr.fit(features.transform(train)).coefficients.toArray()
        if coef.sum() > 0:
            scale = sum(current.values()) / coef.sum()
            fitted = {m: float(c * scale) for m, c in zip(current, coef)}

    clicked, ignored = sizes.get((True, 1.0), 0), sizes.get((True, 0.0), 0)

    def auc(weights: dict[int, float]) -> float | None:
        if not clicked or not ignored:
            return None
        score = sum((F.col(f"s{m}") * F.lit(w) for m, w in weights.items()), F.lit(0.0))
        ranking = BinaryClassificationEvaluator(labelCol="clicked", rawPredictionCol="raw", metricName="areaUnderROC")
        return float(ranking.evaluate(test.withColumn("raw", score)))

    before, after = auc(current), auc(fitted)
    signal = fitted != current and beats_chance(after, clicked, ignored)
    return (fitted if signal else current), sizes.get((False, 0.0), 0) + sizes.get((False, 1.0), 0), before, after, signal


def fit_weights(log: DataFrame, inputs: B.BlendInputs, cfg: Config) -> DataFrame:
    """Per product and counting model: current and fitted weight, training
    size, held-out AUC with current and fitted weights, and ``signal``.

    Without a signal, that is when the fitted weights rank held-out clicks no better
    than chance, ``fitted_weight`` stays at the current weight.
    """
    spark = cfg.spark
    work_dir(spark)
    shown = impressions(log, cfg).checkpoint()
    # Only lists that were shown are blended.
    grouped, models = B.blend_by_model(
        replace(inputs, seeds=shown.select("product", "seed_id").distinct()), with_scores=True)
    data = (shown.join(grouped, ["product", "seed_id", "candidate_id"], "left")
            .select("product", "clicked", (F.pmod(F.xxhash64("event_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("holdout"),
                    *(F.coalesce(f"s{m}", F.lit(0.0)).alias(f"s{m}") for m in models)).checkpoint())
    by_product: dict[str, dict[int, float]] = {}
    for term in sorted(inputs.counting, key=lambda t: (t[0], t[1])):
        by_product.setdefault(term[0], {})[term[1]] = float(term[2])
    # The fits are independent; their small jobs share the cluster.
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        fits = list(pool.map(lambda p: fit_product(data.where(F.col("product") == p), by_product[p]), by_product))
    out = [(p, m, by_product[p][m], fitted[m], n, before, after, signal)
           for p, (fitted, n, before, after, signal) in zip(by_product, fits) for m in by_product[p]]
    return spark.createDataFrame(
        out, "product string, model_id int, current_weight double, fitted_weight double, "
             "train_impressions bigint, auc_current double, auc_fitted double, signal boolean")


def _thompson(group: pd.DataFrame) -> pd.DataFrame:
    key = f"{group['experiment'].iloc[0]}|{group['day'].iloc[0]}"
    rng = np.random.default_rng(int(hashlib.sha256(key.encode()).hexdigest()[:16], 16))
    group = group.sort_values("arm_order").reset_index(drop=True)
    clicks = group["clicks"].to_numpy(dtype=float)
    views = group["views"].to_numpy(dtype=float)
    alpha = 1.0 + clicks
    beta = 1.0 + np.maximum(views - clicks, 0.0)
    draws = rng.beta(alpha[:, None], beta[:, None], size=(len(group), BANDIT_DRAWS))
    wins = np.bincount(draws.argmax(axis=0), minlength=len(group))
    group["rate"] = 100.0 * wins / BANDIT_DRAWS
    return group[["experiment", "arm_order", "day", "product", "views", "clicks", "rate"]]


def bandit_rates(log: DataFrame, cfg: Config, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Daily Thompson-sampling traffic rates per arm from the feedback before
    each day (the first day has no feedback, so arms split evenly)."""
    counts = cumulative_arm_counts(log, cfg, first_day, last_day).select(
        "experiment", "arm_order", "day", "product",
        F.col("views").cast("bigint").alias("views"), F.col("clicks").cast("bigint").alias("clicks"))
    return counts.groupBy("experiment", "day").applyInPandas(
        _thompson, "experiment string, arm_order int, day date, product string, views bigint, "
                   "clicks bigint, rate double")
