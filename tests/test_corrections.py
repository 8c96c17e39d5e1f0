"""Corrections of landed headlines against lakes that never held what they remove or replace."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quotelake.functions.html import headings_of
from quotelake.operators import metrics as M
from quotelake.operators import quotes as Q
from quotelake.plans import corrections, gold
from quotelake.plans.silver import scored_headline_rows
from quotelake.sources import tables
from tests.compare import diff_rows
from tests.conftest import scale_dir


def scratch():
    return tempfile.mkdtemp(prefix="quotelake-corrections-")


def test_retracted_source_leaves_no_trace(spark):
    folder = scale_dir("odd")
    records, lexicon = tables.raw_headlines(spark, folder), tables.lexicon(spark, folder)
    source = records.groupBy("source").count().orderBy(F.desc("count")).first()[0]  # has the most shared titles
    quotes = Q.dedupe_quotes(tables.quote_ticks(spark, folder))
    without = scored_headline_rows(records.where(F.col("source") != source), lexicon)
    want = M.gold_metrics(quotes, without).collect()
    path = scratch()
    got = corrections.retract_news_source(spark, folder, source, path).collect()
    assert not diff_rows([r[:6] for r in got], want, 2)
    before = {r[:2]: r[4:6] for r in gold.gold_rows(spark, folder).collect()}
    assert all(r.revised == (before[r[:2]] != r[4:6]) for r in got) and any(r.revised for r in got)

    lake = corrections.NewsLake(spark, path, lexicon)
    silver = lake.silver.read().select(*without.columns).collect()
    assert not diff_rows(silver, without.collect(), 4)
    assert lake.bronze.read().where(F.col("source") == source).isEmpty()
    assert lake.bronze.read().count() == records.where(F.col("source") != source).count()
    assert lake.bronze.unused_folders() and lake.silver.unused_folders()
    versions = [t.versions() for t in (lake.bronze, lake.silver, lake.gold)]
    lake.retract(source)
    lake.retract("a source that isn't there")
    assert versions == [t.versions() for t in (lake.bronze, lake.silver, lake.gold)]


def test_retraction_that_stops_halfway_is_finished_by_the_next(spark, monkeypatch):
    # Made-up headlines: two sources share a title.
    rows = [("a", "shared good title", "2025-01-01T10:00:00"), ("b", "shared good title", "2025-01-01T10:00:00"),
            ("a", "only bad title", "2025-01-01T11:00:00"), ("b", "other title", "2025-01-02T11:00:00"), (None, None, "x")]
    records = spark.createDataFrame(rows, "source string, title string, scraped_at string").withColumn("ingest_date", F.lit("2025-01-03").cast("date"))
    lexicon = spark.createDataFrame([("good", "polarity", 0.5), ("bad", "polarity", -0.5)], "word string, kind string, weight double")
    quotes = spark.sql("SELECT 'x' coin_id, 1D price_usd, 1D volume_24h, timestamp'2025-01-01 01:00:00Z' timestamp")
    for layer in ("gold", "silver", "bronze"):
        lake = corrections.NewsLake(spark, scratch(), lexicon)
        lake.load(records, quotes)
        table = getattr(lake, layer)
        with monkeypatch.context() as m:
            m.setattr(table, "_publish", lambda version: 1 / 0)  # a made-up stop
            with pytest.raises(ZeroDivisionError):
                lake.retract("a")
        lake.retract("a")
        assert sorted((r.source or "", r.title or "") for r in lake.silver.read().collect()) == [("", ""), ("b", "other title"), ("b", "shared good title")]
        assert [(r.sentiment_index, r.news_count) for r in lake.gold.read().collect()] == [(0.5, 1)]
        assert lake.bronze.read().where("source = 'a'").isEmpty()


def test_reharvest(spark):
    folder, path = scale_dir("odd"), scratch()
    got = {r.calc_date: r for r in corrections.reharvest_with_separator(spark, folder, lake_dir=path).collect()}
    lexicon = tables.lexicon(spark, folder)
    pages = [p for p in tables.news_pages(spark, folder).withColumn("day", F.to_date("fetched_at")).collect() if p.status < 400 and p.html]
    want, titles = {}, {"": [], " ": []}
    for p in pages:
        for old, new in zip(headings_of(p.html, "h3"), headings_of(p.html, "h3", " ")):
            if len(old) > 15 or len(new) > 15:
                want[p.day] = want.get(p.day, 0) + (old != new)
            for sep, text in (("", old), (" ", new)):
                if len(text) > 15:
                    titles[sep].append(("news_page", text, p.fetched_at.isoformat()))
    assert {d: r.n_changed for d, r in got.items()} == want and sum(want.values()) > 0
    for sep, name in (("", "old"), (" ", "new")):
        scored = scored_headline_rows(spark.createDataFrame(titles[sep], "source string, title string, scraped_at string"), lexicon)
        days = {r.calc_date: r for r in M.daily_sentiment(scored).collect()}
        for d, r in got.items():
            assert r[f"{name}_count"] == (days[d].news_volume if d in days else 0)
            assert r[f"{name}_index"] == pytest.approx(days[d].avg_sentiment if d in days else 0.0)
    lake = corrections.NewsLake(spark, path, lexicon)
    assert sorted(r.title for r in lake.bronze.read().collect()) == sorted(t for _, t, _ in titles[" "])
    same = corrections.reharvest_with_separator(spark, folder, separator="").collect()
    assert all(r.n_changed == 0 and r[2] == r[3] and r[4] == r[5] for r in same)
