"""Model weights learned from clicks that were planted for the test."""

from __future__ import annotations

import datetime as dt
import random

from blendwise.operators.blend import BlendInputs
from blendwise.operators.learning import beats_chance, fit_weights, impressions
from blendwise.sources.tables import FEEDBACK_LOG
from row_checks import rows_of
from test_blend import catalog_df, entries_df, make_config


def log_df(spark, events):
    """Made-up events (user, item, type) on list 1 of source 40."""
    at = dt.datetime(2026, 11, 1)
    return spark.createDataFrame([(i, user, 40, "1", item, 1, kind, at, at) for i, (user, item, kind) in enumerate(events)],
                                 FEEDBACK_LOG)


def two_models(spark):
    return make_config(spark, models=[(1, "good_songid", "zset", 3), (2, "noise_songid", "zset", 4)],
                       products=[("p", "song", "rs_songid", 40, 1)], strategy=[("p", 1, 1.0), ("p", 2, 3.0)])


def fitted(spark, chance_of_click):
    rng = random.Random(5)
    cfg = two_models(spark)
    good = {f"c{i}": i / 100 for i in range(100)}
    noise = {item: rng.random() for item in good}
    entries = entries_df(spark, [(key, item, score) for key, scores in (("good_1", good), ("noise_1", noise))
                                 for item, score in scores.items()])
    events = []
    for user in range(20):
        for item, score in good.items():
            events.append((user, item, "view"))
            if rng.random() < chance_of_click(score):
                events.append((user, item, "click"))
    inputs = BlendInputs.build(cfg, catalog_df(spark, "song", ["1"]), entries)
    return {r[1]: r[2:] for r in rows_of(fit_weights(log_df(spark, events), inputs, cfg))}


def test_clicks_move_weight_to_the_model_that_foresees_them(spark):
    found = fitted(spark, lambda score: score ** 2)
    (_, good, n, before, after, signal), (_, noise, *_) = found[1], found[2]
    assert signal and 1400 < n < 1800
    assert good > 3.5 and noise < 0.5 and abs(good + noise - 4) < 1e-9
    assert after > 0.75 and after > before + 0.05


def test_without_clicks_weights_stay(spark):
    found = fitted(spark, lambda score: 0.0)
    assert {m: (r[0], r[1], r[4], r[5]) for m, r in found.items()} == {1: (1.0, 1.0, None, False), 2: (3.0, 3.0, None, False)}


def test_logged_out_users_are_no_single_user(spark):
    log = log_df(spark, [(None, "x", "view"), (None, "x", "click"), (7, "x", "view"), (8, "x", "view"), (8, "x", " Click")])
    got = rows_of(impressions(log, two_models(spark)).select("event_id", "clicked"))
    assert sorted(got) == [(2, 0.0), (3, 1.0)]


def test_chance_needs_two_standard_errors():
    assert beats_chance(0.6, 500, 500) and not beats_chance(0.6, 10, 10)
    assert not beats_chance(None, 5, 5) and not beats_chance(1.0, 0, 5)
