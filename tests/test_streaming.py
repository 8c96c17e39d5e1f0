"""Streams over shuffled, file-by-file arrivals (with a restart) equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quotelake.plans import gold, silver
from quotelake.sources import tables
from quotelake.streaming import alarms as stream_alarms
from quotelake.streaming import gold as stream_gold
from quotelake.streaming import silver as stream_silver
from quotelake.streaming import watermark as stream_watermark
from tests.compare import diff_rows
from tests.conftest import scale_dir

SOURCE = "sf0.001"


def arrival_copy(spark, names, parts=4, first=None):
    """Copies tables into part files in shuffled order; ``first`` keeps only that many parts at first."""
    src = scale_dir(SOURCE)
    dst = tempfile.mkdtemp(prefix="quotelake-stream-in-")
    staged = {}
    for name in names:
        df = tables.read_table(spark, src, name)
        if name == "lexicon":
            df.write.parquet(f"{dst}/{name}.parquet")
            continue
        shuffled = df.repartition(parts, F.rand(seed=11)).sortWithinPartitions(F.rand(seed=5))
        stage = f"{dst}/_all_{name}"
        shuffled.write.parquet(stage)
        files = sorted(f for f in os.listdir(stage) if f.endswith(".parquet"))
        os.makedirs(f"{dst}/{name}.parquet")
        staged[name] = (stage, files)
        for f in files[: first if first is not None else len(files)]:
            os.link(f"{stage}/{f}", f"{dst}/{name}.parquet/{f}")
    return dst, staged


def release_rest(dst, staged, first):
    for name, (stage, files) in staged.items():
        for f in files[first:]:
            os.link(f"{stage}/{f}", f"{dst}/{name}.parquet/{f}")


def assert_same(a, b):
    cols = b.columns
    problems = diff_rows(a.select(*cols).collect(), b.collect(), len(cols))
    assert not problems, "\n".join(problems)


def test_headline_stream_with_restart_equals_batch(spark):
    dst, staged = arrival_copy(spark, ["raw_headlines", "lexicon"], first=2)
    lake = tempfile.mkdtemp(prefix="quotelake-lake-")
    stream_silver.stream_headline_scoring(spark, dst, lake_dir=lake, max_files=1)
    release_rest(dst, staged, 2)
    got = stream_silver.stream_headline_scoring(spark, dst, lake_dir=lake, max_files=1)
    assert_same(got, silver.scored_headlines(spark, scale_dir(SOURCE)))


def test_quote_stream_equals_batch_silver(spark):
    dst, staged = arrival_copy(spark, ["price_polls"], first=1)
    lake = tempfile.mkdtemp(prefix="quotelake-lake-")
    stream_silver.stream_quotes_to_silver(spark, dst, lake_dir=lake, max_files=1)
    release_rest(dst, staged, 1)
    got = stream_silver.stream_quotes_to_silver(spark, dst, lake_dir=lake, max_files=1)
    polls = tables.price_polls(spark, scale_dir(SOURCE))
    want = stream_silver.latest_quotes(stream_silver.poll_quotes(polls)).select(*got.columns)
    assert_same(got, want)
    landed = spark.read.json(f"{lake}/bronze/market")
    assert landed.count() == landed.select("poll_id").distinct().count()


def test_gold_stream_equals_batch(spark):
    dst, _ = arrival_copy(spark, ["quote_ticks", "raw_headlines", "lexicon"])
    got = stream_gold.stream_daily_metrics(spark, dst, lake_dir=tempfile.mkdtemp(prefix="quotelake-lake-"),
                                           max_files=1)
    assert_same(got, gold.gold_rows(spark, scale_dir(SOURCE)))


def test_watermark_stream_closes_days(spark):
    dst, _ = arrival_copy(spark, ["raw_headlines", "lexicon"])
    got = stream_watermark.stream_sentiment_with_watermark(
        spark, dst, lake_dir=tempfile.mkdtemp(prefix="quotelake-lake-"), max_files=1)
    batch = {r.calc_date: r for r in gold.daily_sentiment(spark, scale_dir(SOURCE)).collect() if r.calc_date}
    rows = got.collect()
    assert rows
    for r in rows:
        assert r.calc_date in batch
        assert r.news_volume <= batch[r.calc_date].news_volume
        assert -1.0 <= r.avg_sentiment <= 1.0


def test_alarms_of_shuffled_polls_with_restart_equal_one_pass_in_order(spark):
    dst, staged = arrival_copy(spark, ["price_polls"], parts=3, first=1)
    lake = tempfile.mkdtemp(prefix="quotelake-lake-")
    stream_alarms.stream_price_alarms(spark, dst, lake_dir=lake, max_files=1)
    release_rest(dst, staged, 1)
    got = stream_alarms.stream_price_alarms(spark, dst, lake_dir=lake, max_files=1)
    polls = tables.price_polls(spark, scale_dir(SOURCE))
    quotes = stream_silver.latest_quotes(stream_silver.poll_quotes(polls)).where("timestamp IS NOT NULL AND price_usd > 0")
    want, base = [], {}
    for q in quotes.orderBy("timestamp").collect():
        at, price = base.setdefault(q.coin_id, (q.timestamp, q.price_usd))
        if abs(q.price_usd / price - 1) >= 0.05:
            want.append((q.coin_id, q.timestamp, q.price_usd, at, price, q.price_usd / price - 1))
            base[q.coin_id] = (q.timestamp, q.price_usd)
    assert len(want) > 50
    assert sorted(map(tuple, got.collect())) == sorted(want)
