"""Approximate queries against exact answers within their stated error, and
the learning queries by their purpose."""

from __future__ import annotations

from blendwise.plans import blending, experimentation
from row_checks import duck, rows_of

CLEAN = """SELECT DISTINCT ON (event_id) event_id, user_id, source, item_id,
           lower(trim(event_type, ' ' || chr(9) || chr(13) || chr(10))) AS event_type, event_ts
           FROM feedback_log ORDER BY event_id"""


def test_daily_users_within_five_percent(spark, sf001):
    exact = dict(((r[0], r[1]), r[2]) for r in duck(sf001).sql(
        "SELECT source, CAST(timezone('UTC', event_ts) AS DATE), count(DISTINCT user_id) FROM feedback_log "
        "WHERE user_id IS NOT NULL GROUP BY ALL").fetchall())
    got = {(r[0], r[1]): r[2] for r in rows_of(experimentation.approx_arm_users(spark, sf001))}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_score_quantiles_within_rank_error(spark, sf001):
    served = rows_of(blending.blend_all_products(spark, sf001).select("product", "score"))
    by_product: dict[str, list[float]] = {}
    for p, s in served:
        by_product.setdefault(p, []).append(s)
    for p, p50, p90, p99 in rows_of(blending.approx_score_quantiles(spark, sf001)):
        scores = sorted(by_product[p])
        n = len(scores)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = [i + 1 for i, s in enumerate(scores) if s == v]
            assert ranks, (p, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (p, q)


def test_top_clicked_within_bounds(spark, sf001):
    clicks = duck(sf001).sql(f"SELECT source, item_id, count(*) FROM ({CLEAN}) "
                             "WHERE event_type = 'click' AND source IS NOT NULL GROUP BY ALL").fetchall()
    per_source: dict[int, dict[str, int]] = {}
    for s, i, n in clicks:
        per_source.setdefault(s, {})[i] = n
    got = rows_of(experimentation.approx_top_clicked(spark, sf001))
    for source, items in per_source.items():
        n_total = sum(items.values())
        tenth = sorted(items.values(), reverse=True)[:10][-1]
        mine = [r for r in got if r[0] == source]
        assert len(mine) == min(10, len(items))
        for _, item, approx, _ in mine:
            assert abs(approx - items[item]) <= 0.001 * n_total
            assert items[item] >= tenth - 0.002 * n_total


def test_bandit_rates_sum_to_100_per_day(spark, sf001):
    rows = rows_of(experimentation.arm_bandit_rates(spark, sf001))
    totals: dict[tuple, float] = {}
    for exp, _, day, _, _, _, rate in rows:
        totals[(exp, day)] = totals.get((exp, day), 0.0) + rate
    assert all(abs(v - 100.0) < 1e-9 for v in totals.values())
    again = rows_of(experimentation.arm_bandit_rates(spark, sf001))
    assert sorted(rows) == sorted(again)


def test_fitted_weights_keep_scale(spark, sf001):
    rows = rows_of(experimentation.weight_fit_from_clicks(spark, sf001))
    per_product: dict[str, list] = {}
    for r in rows:
        per_product.setdefault(r[0], []).append(r)
    for product, rs in per_product.items():
        assert abs(sum(r[2] for r in rs) - sum(r[3] for r in rs)) < 1e-6
        assert all(r[3] >= 0 for r in rs)
