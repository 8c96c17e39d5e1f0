"""Bronze files on disk through silver to gold, on a hand-worked example."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from quotelake.operators import metrics as M
from quotelake.operators import polls as P
from quotelake.plans.silver import silver_headlines_from_files, silver_quotes_from_files
from quotelake.sources.bronze import read_file_folder

# Test lexicon with exact binary weights.
LEXICON = [
    ("good", "polarity", 0.75), ("bad", "polarity", -0.75), ("very", "intensifier", 1.5),
    ("is", "intensifier", 1.5), ("not", "negator", -0.5), ("no", "negator", -0.5),
]


def _entry(usd, vol, t):
    return {"usd": usd, "usd_market_cap": 1000.0, "usd_24h_vol": vol, "last_updated_at": t}


SNAPSHOTS = {
    "2024-01-01/market_data_100000.json": {"alpha": _entry(100, 10.0, 1704103200), "beta": _entry(1.00, 5.0, 1704103200)},
    "2024-01-01/market_data_100030.json": {"alpha": _entry(100, 10.0, 1704103200), "beta": _entry(1.00, 5.0, 1704103200)},
    "2024-01-01/market_data_180000.json": {"alpha": _entry(103.0, 30.0, 1704132000),
                                          "beta": _entry(1.01, 4.0, 1704132000), "_meta": "x"},
    "2024-01-02/market_data_100000.json": {"alpha": _entry(1234.5, 20.0, 1704189600)},
}

HEADLINES = {
    "2024-01-01/headlines_090000.json": [
        {"source": "wire", "title": "Earnings look good today", "scraped_at": "2024-01-01T09:00:00.000001"},
        {"source": "wire", "title": "Earnings look good today", "scraped_at": "2024-01-01T09:00:00.000001"},
        {"source": "wire", "title": "Earnings look good today", "scraped_at": "2024-01-01T15:00:00"},
        {"source": "wire", "title": "Outlook is not good at all", "scraped_at": "2024-01-01T09:00:00.000002"},
    ],
    "2024-01-03/headlines_090000.json": [
        {"source": "wire", "title": "A very bad day for traders", "scraped_at": "2024-01-03T09:00:00"},
    ],
}


def _write(root, files):
    for rel, doc in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            json.dump(doc, f, indent=4, ensure_ascii=False)


def test_hand_worked_example(spark):
    root = tempfile.mkdtemp(prefix="quotelake-bronze-")
    _write(f"{root}/market", SNAPSHOTS)
    _write(f"{root}/news", HEADLINES)
    lex = spark.createDataFrame(LEXICON, "word string, kind string, weight double")
    stamp = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    quotes = silver_quotes_from_files(read_file_folder(spark, f"{root}/market/*/*.json"), stamp)
    news = silver_headlines_from_files(read_file_folder(spark, f"{root}/news/*/*.json"), lex, stamp)
    assert quotes.count() == 5 and news.count() == 4
    gold = M.presentation_order(M.gold_metrics(quotes, news)).collect()
    assert [tuple(r) for r in gold] == [
        (dt.date(2024, 1, 2), "alpha", 1234.5, 20.0, 0.0, 0),
        (dt.date(2024, 1, 1), "alpha", 101.5, 30.0, 0.375, 3),
        (dt.date(2024, 1, 1), "beta", 1.01, 5.0, 0.375, 3),
    ]


def test_wide_and_map_snapshots_give_the_same_rows(spark):
    docs = [json.dumps(d) for d in SNAPSHOTS.values()]
    polls = spark.createDataFrame(
        [(i, "usd", 200, d, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) for i, d in enumerate(docs)],
        "poll_id bigint, vs_currency string, status int, body string, ingested_at timestamp",
    )
    from_map = P.flatten_quotes(polls).select("poll_id", "coin_id", "price", "volume_24h", "timestamp")
    wide = spark.read.json(spark.sparkContext.parallelize([json.dumps({"poll_id": i, **json.loads(d)})
                                                           for i, d in enumerate(docs)]))
    from_wide = P.stack_assets(wide, ["poll_id"]).select("poll_id", "coin_id", "price", "volume_24h", "timestamp")
    assert sorted(map(tuple, from_map.collect())) == sorted(map(tuple, from_wide.collect()))
    assert from_wide.where(F.col("coin_id") == "_meta").count() == 0
