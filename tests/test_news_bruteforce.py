"""Mentions, as-of lookups and reactions checked against pandas brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
import regex

from quotelake.operators.news import price_reaction
from quotelake.plans import news, silver
from quotelake.sources import tables
from tests.conftest import scale_dir

SOURCE = "sf0.01"


def _frames(spark, folder):
    scored = silver.scored_headlines(spark, folder).toPandas()
    quotes = silver.dedupe_quotes(spark, folder).toPandas()
    assets = sorted({r.coin_id for r in tables.quote_ticks(spark, folder).select("coin_id").distinct().collect()})
    return scored, quotes, assets


def _mentions(scored, assets):
    names = {}
    for a in assets:
        names.setdefault(a.split("-", 1)[0], []).append(a)
    rows = []
    for r in scored.itertuples():
        if r.title is None or pd.isna(r.timestamp):
            continue
        toks = set(regex.findall(r"[\p{L}\p{Nd}.]+", r.title.lower()))
        for t in toks:
            for a in names.get(t, []):
                rows.append((r.title, r.timestamp, a, r.sentiment_score))
    return pd.DataFrame(rows, columns=["title", "ts", "coin_id", "sentiment_score"])


def test_asset_news_sentiment(spark):
    folder = scale_dir(SOURCE)
    scored, _, assets = _frames(spark, folder)
    m = _mentions(scored, assets)
    m["calc_date"] = m["ts"].dt.date
    want = m.groupby(["coin_id", "calc_date"]).agg(n=("title", "size"), s=("sentiment_score", "mean"))
    got = news.asset_news_sentiment(spark, folder).toPandas().set_index(["coin_id", "calc_date"])
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert got.loc[key, "n_mentions"] == row.n
        assert got.loc[key, "avg_sentiment"] == pytest.approx(row.s)


def test_asof_and_reaction(spark):
    folder = scale_dir(SOURCE)
    scored, quotes, assets = _frames(spark, folder)
    m = _mentions(scored, assets)
    q = quotes.dropna(subset=["timestamp", "price_usd"])
    got = news.price_reaction_after_news(spark, folder).toPandas().set_index(["title", "ts", "coin_id"])
    assert len(got) == len(m)
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    by_asset = {a: g.sort_values("timestamp") for a, g in q.groupby("coin_id")}
    for r in m.itertuples():
        g = by_asset.get(r.coin_id)
        before = g[(g.timestamp <= r.ts) & (g.timestamp >= r.ts - day)] if g is not None else None
        after = g[(g.timestamp >= r.ts + hour) & (g.timestamp <= r.ts + 3 * hour)] if g is not None else None
        row = got.loc[(r.title, r.ts, r.coin_id)]
        if before is None or before.empty:
            assert pd.isna(row.price_usd)
        else:
            assert row.price_usd == before.iloc[-1].price_usd
        if after is None or after.empty:
            assert pd.isna(row.after_price)
        else:
            assert row.after_time == after.iloc[0].timestamp
            assert row.after_price == after.iloc[0].price_usd


def test_lookups_carry_the_nearest_quote_along(spark, capsys):
    at = dt.datetime(2025, 3, 1, 12)
    scored = spark.createDataFrame([("aurelcoin rises", at, 0.5)], "title string, timestamp timestamp, sentiment_score float")
    quotes = spark.createDataFrame(
        [("aurelcoin", at + dt.timedelta(minutes=m), p) for m, p in ((-5, 2.0), (0, 4.0), (59, 9.0), (60, 5.0), (61, 6.0))],
        "coin_id string, timestamp timestamp, price_usd double")
    found = price_reaction(scored, quotes, quotes.select("coin_id"))
    row = found.first()
    assert (row.price_usd, row.after_price, row.reaction) == (4.0, 5.0, 0.25)
    found.explain()
    # A frame that ends with the day is read to its end again for each of the day's rows.
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()
