"""Configuration validation and strategy resolution on dirty configurations."""

from __future__ import annotations

import pytest

from blendwise.operators.config import require_valid_product
from blendwise.operators.config_checks import rejections, resolved_strategy
from blendwise.operators.experiments import arm_rows
from blendwise.sources.tables import SCHEMAS, Tables
from row_checks import rows_of
from test_blend import make_config


@pytest.fixture()
def cfg(spark):
    return make_config(
        spark,
        models=[(1, "a_songid", "zset", 3), (2, "b_albumid", "zset", 4), (3, "c_songid", "string", 5)],
        products=[("ok", "song", "rs_a_songid", 40, 1), ("video", "video", "v_videoid", 41, 1),
                  ("neg", "song", "n_songid", 42, 1), ("zero", "song", "z_songid", 43, 1),
                  ("str", "song", "s_songid", 44, 1), ("ghost", "song", "g_songid", 45, 1),
                  ("clash", "song", "c_songid", 3, 1), ("nostrategy", "song", "e_songid", 46, 1)],
        strategy=[("ok", 1, None), ("ok", 2, 1.0), ("ok", 1, 0.5), ("video", 1, 1.0),
                  ("neg", 1, -1.0), ("neg", 2, 3.0), ("zero", 1, 0.0), ("str", 3, 1.0),
                  ("ghost", 99, 1.0), ("clash", 1, 1.0)],
        arms=[("e1", 0, "ok", "50"), ("e1", 1, "ok", "50"), ("e2", 0, "ok", "x"),
              ("e3", 0, "missing", "10"), ("e4", 0, "video", "10"), ("e5", 0, "ok", "0"), ("e6", 0, "ok", "50\n")])


@pytest.fixture()
def tables(spark, cfg):
    """The same configuration as tables."""
    rows = {"model_registry": cfg.models, "product_config": cfg.products, "strategy_weights": cfg.strategy,
            "experiment_arms": cfg.arms}
    return Tables(spark, "", {name: spark.createDataFrame(
        [tuple(r[c] for c in SCHEMAS[name].fieldNames()) for r in found], SCHEMAS[name]) for name, found in rows.items()})


def test_every_reason_is_listed(cfg, tables):
    got = rows_of(rejections(tables))
    assert len(got) == len(set(got))
    # Jobs stop for the same reasons before they read any data.
    assert {r[1:] for r in got if r[0] == "product"} == {(p, r) for p, rs in cfg.product_reasons().items() for r in rs}
    assert {r[1:] for r in got if r[0] == "experiment"} == {(e, r) for e, rs in cfg.experiment_reasons().items() for r in rs}
    assert set(got) == {
        ("product", "video", "unknown_class"), ("product", "neg", "negative_weight"),
        ("product", "zero", "zero_total_weight"), ("product", "str", "not_zset"),
        ("product", "ghost", "unknown_model"), ("product", "clash", "source_clash"),
        ("product", "nostrategy", "zero_total_weight"),
        ("experiment", "e2", "bad_rate"), ("experiment", "e3", "arm_names_no_product"),
        ("experiment", "e4", "arm_product_invalid"), ("experiment", "e5", "bad_rate"),
        ("experiment", "e6", "bad_rate"),
    }


def test_resolved_table_equals_the_terms_of_the_blend(cfg, tables):
    assert sorted(rows_of(resolved_strategy(tables))) == sorted(r[:7] for r in cfg.resolved_rows())


def test_resolution_sums_weights_and_keeps_denominator(cfg):
    rows = {r[1]: r for r in cfg.resolved_rows() if r[0] == "ok"}
    assert rows[1][2] == 1.5 and rows[1][3] == 2.5 and rows[1][4] is True and rows[1][5] == "a_"
    # model 2 is an album model: it does not count but keeps its weight in the total
    assert rows[2][4] is False and rows[2][5] is None and rows[2][6] == "rs_a_"


def test_rejected_product_raises(cfg):
    with pytest.raises(ValueError):
        require_valid_product(cfg, "video")
    require_valid_product(cfg, "ok")


def test_arm_ranges(cfg):
    assert arm_rows(cfg) == [("e1", 0, "ok", 50, 100, 0, 50), ("e1", 1, "ok", 50, 100, 50, 100)]
