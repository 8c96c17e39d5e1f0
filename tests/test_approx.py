"""Approximate answers stay within their stated error bounds of the exact ones."""

from __future__ import annotations

import math


from quotelake.plans import market, news
from quotelake.sources import tables
from tests.conftest import scale_dir

SOURCE = "sf0.01"


def test_distinct_titles_within_five_percent(spark):
    folder = scale_dir(SOURCE)
    exact = news.normalized_title_dedupe(spark, folder).groupBy("calc_date").count().toPandas().set_index("calc_date")
    approx = news.approx_distinct_titles_daily(spark, folder).toPandas().set_index("calc_date")
    assert len(exact) == len(approx)
    for d, row in exact.iterrows():
        assert abs(approx.loc[d, "approx_titles"] - row["count"]) <= 0.05 * row["count"]


def _rank_ok(values, picked, p):
    s = sorted(values)
    n = len(s)
    target = math.ceil(p * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == picked]
    return any(abs(k - target) <= tol for k in ranks)


def test_price_quantiles_within_rank_tolerance(spark):
    folder = scale_dir(SOURCE)
    q = market._quotes(spark, folder).toPandas().dropna(subset=["timestamp", "price_usd"])
    q["calc_date"] = q["timestamp"].dt.date
    groups = {k: g.price_usd.tolist() for k, g in q.groupby(["coin_id", "calc_date"])}
    got = market.approx_price_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.coin_id, r.calc_date)]
        assert r.n_quotes == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


def test_lag_percentiles_exact_and_approx(spark):
    folder = scale_dir(SOURCE)
    exact = {r.coin_id: r for r in market.feed_lag_percentiles(spark, folder).collect()}
    for r in market.approx_feed_lag_percentiles(spark, folder).collect():
        e = exact[r.coin_id]
        assert r.n == e.n and r.max_lag_s == e.max_lag_s


def test_top_titles_meet_heavy_hitter_bounds(spark):
    folder = scale_dir(SOURCE)
    raw = tables.raw_headlines(spark, folder).where("title is not null").toPandas()
    counts = raw.groupby("title").size()
    n = len(raw)
    got = {r.title: r.approx_count for r in news.approx_top_titles(spark, folder).collect()}
    for title, c in counts.items():
        if c > 0.002 * n:
            assert title in got
    for title, c in got.items():
        assert counts[title] > 0.001 * n and counts[title] <= c <= counts[title] + 0.001 * n
