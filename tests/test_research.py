"""Correlations and least-squares fits checked against pandas and numpy."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from quotelake.operators import events
from quotelake.plans import gold, market, research, silver
from tests.conftest import scale_dir

SOURCE = "sf0.01"


def _pairs(spark, folder, lagged=False):
    ret = market.daily_returns(spark, folder).toPandas().dropna(subset=["ret"])
    sent = gold.daily_sentiment(spark, folder).toPandas().dropna(subset=["calc_date"])
    s = dict(zip(sent.calc_date, sent.avg_sentiment))
    key = "prev_date" if lagged else "calc_date"
    ret["sentiment"] = [s.get(d, 0.0) for d in ret[key]]
    return ret


def test_price_sentiment_correlation(spark):
    folder = scale_dir(SOURCE)
    pairs = _pairs(spark, folder)
    got = {r.coin_id: r for r in research.price_sentiment_correlation(spark, folder).collect()}
    for coin, g in pairs.groupby("coin_id"):
        r = got[coin]
        assert r.n_days == len(g)
        if len(g) >= 3 and g.ret.nunique() > 1 and g.sentiment.nunique() > 1:
            assert r.corr == pytest.approx(np.corrcoef(g.ret, g.sentiment)[0, 1], abs=1e-9)
            assert r.slope == pytest.approx(np.polyfit(g.sentiment, g.ret, 1)[0], rel=1e-6)
        else:
            assert r.corr is None


def test_cross_asset_correlation(spark):
    folder = scale_dir(SOURCE)
    ret = market.daily_returns(spark, folder).toPandas().dropna(subset=["ret"])
    wide = ret.pivot(index="calc_date", columns="coin_id", values="ret")
    got = {(r.coin_a, r.coin_b): r for r in research.cross_asset_return_correlation(spark, folder).collect()}
    coins = sorted(wide.columns)
    expected = 0
    for i, a in enumerate(coins):
        for b in coins[i + 1:]:
            both = wide[[a, b]].dropna()
            if len(both) < 20:
                continue
            expected += 1
            r = got[(a, b)]
            assert r.n_days == len(both)
            assert r.corr == pytest.approx(both[a].corr(both[b]), abs=1e-7)
    assert expected == len(got)


def test_sentiment_return_model(spark):
    folder = scale_dir(SOURCE)
    ret = market.daily_returns(spark, folder).toPandas().dropna(subset=["ret"])
    sent = gold.daily_sentiment(spark, folder).toPandas().dropna(subset=["calc_date"])
    s = dict(zip(sent.calc_date, sent.avg_sentiment))
    got = {r.coin_id: r for r in research.sentiment_return_model(spark, folder).collect()}
    checked = 0
    for coin, g in ret.groupby("coin_id"):
        by_date = dict(zip(g.calc_date, g.ret))
        rows = [(s.get(p, 0.0), by_date[p], r) for p, r in zip(g.prev_date, g.ret) if p in by_date]
        if len(rows) < 10:
            assert coin not in got
            continue
        x = np.array([[1.0, a, b] for a, b, _ in rows])
        y = np.array([c for _, _, c in rows])
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        r = got[coin]
        assert r.n_rows == len(rows)
        assert [r.intercept, r.beta_sentiment, r.beta_return] == pytest.approx(list(beta), rel=1e-5, abs=1e-9)
        checked += 1
    assert checked > 0


def test_direction_model_scores_held_out_days(spark):
    folder = scale_dir(SOURCE)
    out = research.next_day_direction_model(spark, folder).toPandas()
    assert set(out.split) == {"train", "test"}
    assert out[out.split == "train"].calc_date.max() < out[out.split == "test"].calc_date.min()
    test = out[out.split == "test"]
    accuracy = (test.prediction == test.label).mean()
    assert 0.0 <= accuracy <= 1.0 and out.p_up.between(0, 1).all()


def test_regimes_cover_every_asset_day(spark):
    folder = scale_dir(SOURCE)
    out = research.asset_regime_clusters(spark, folder).toPandas()
    assert set(out.regime) <= {0, 1, 2, 3}
    assert not out.duplicated(["coin_id", "calc_date"]).any()
    centres = out.groupby("regime").ret.mean().sort_index()
    assert centres.is_monotonic_increasing


def test_source_reliability(spark):
    from quotelake.plans import silver

    folder = scale_dir(SOURCE)
    ret = market.daily_returns(spark, folder).toPandas().dropna(subset=["ret"])
    sc = silver.scored_headlines(spark, folder).toPandas().dropna(subset=["timestamp"])
    sc["d"] = sc["timestamp"].dt.date
    days = sc.groupby(["source", "d"]).sentiment_score.mean().reset_index()
    pairs = ret.merge(days, left_on="prev_date", right_on="d")
    got = {r.source: r for r in research.source_reliability(spark, folder).collect()}
    assert set(got) == set(pairs.source)
    for source, g in pairs.groupby("source"):
        r = got[source]
        assert r.n_pairs == len(g)
        if len(g) >= 3 and g.ret.nunique() > 1 and g.sentiment_score.nunique() > 1:
            assert r.corr == pytest.approx(np.corrcoef(g.ret, g.sentiment_score)[0, 1], abs=1e-6)


def test_forecast_gain_equals_a_fit_per_day(spark):
    folder = scale_dir(SOURCE)
    sent = gold.daily_sentiment(spark, folder).toPandas().dropna(subset=["calc_date"])
    tone = dict(zip(sent.calc_date, sent.avg_sentiment))
    returns = events.close_returns(silver.dedupe_quotes(spark, folder)).toPandas()
    errors = {}
    for coin, g in returns.groupby("coin_id"):
        ret = dict(zip(g.calc_date, g.ret))
        cases = [(1.0, ret[d], tone.get(d, 0.0), ret[d + timedelta(1)]) for d in sorted(ret) if d + timedelta(1) in ret]
        for i in range(30, len(cases)):
            past, now = np.array(cases[:i]), np.array(cases[i])
            fits = [np.linalg.lstsq(past[:, :k], past[:, 3], rcond=None) for k in (3, 2)]
            if fits[0][2] == 3 and fits[1][2] == 2:
                for key in (coin, None):
                    errors.setdefault(key, []).append([(now[:k] @ f[0] - now[3]) ** 2 for k, f in zip((3, 2), fits)])
    got = {r.coin_id: r for r in research.news_forecast_gain(spark, folder).collect()}
    assert got.keys() == errors.keys() and len(got) > 1
    for coin, e in errors.items():
        news, plain = np.mean(e, axis=0)
        r = got[coin]
        assert r.n_forecasts == len(e)
        assert (r.mse_news, r.mse_plain, r.gain) == pytest.approx((news, plain, 1 - news / plain), rel=1e-6)
