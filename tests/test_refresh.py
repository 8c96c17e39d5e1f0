"""End-to-end refresh, resuming after stops, and keyed upserts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from quotelake.operators import headlines as H
from quotelake.operators import metrics as M
from quotelake.operators import polls as P
from quotelake.operators.polarity import Scorer
from quotelake.plans import refresh, silver
from quotelake.sources import tables
from quotelake.streaming.silver import latest_quotes, poll_quotes
from tests.compare import diff_rows
from tests.conftest import scale_dir

SOURCE = "sf0.01"


def expected_gold(spark, folder):
    polls = tables.price_polls(spark, folder)
    quotes = latest_quotes(poll_quotes(polls))
    records = H.harvest(tables.news_pages(spark, folder)).withColumn("timestamp", F.col("fetched_at"))
    scored = Scorer(tables.lexicon(spark, folder)).score(H.dedupe_headlines(records))
    return M.gold_metrics(quotes, scored)


def same(a, b):
    cols = b.columns
    return diff_rows(a.select(*cols).collect(), b.collect(), len(cols))


def test_refresh_all_matches_direct_computation(spark):
    folder = scale_dir(SOURCE)
    got = refresh.refresh_all(spark, folder, lake_dir=tempfile.mkdtemp(prefix="quotelake-lake-"))
    assert not same(got, expected_gold(spark, folder))


def test_restart_lands_once_and_equals_one_run(spark):
    folder = scale_dir(SOURCE)
    lake_dir = tempfile.mkdtemp(prefix="quotelake-lake-")
    got = refresh.restart_refresh_after_stop(spark, folder, lake_dir=lake_dir)
    assert not same(got, expected_gold(spark, folder))
    lake = refresh.LakeRefresh(spark, lake_dir)
    landed = spark.read.json(lake.bronze_quotes)
    usable = P.usable_polls(tables.price_polls(spark, folder)).count()
    assert landed.count() == usable == landed.select("poll_id").distinct().count()
    news = spark.read.json(lake.bronze_news)
    kept = H.harvest(tables.news_pages(spark, folder)).count()
    assert news.count() == kept == news.select("page_id", "position").distinct().count()
    again = lake.run(tables.price_polls(spark, folder), tables.news_pages(spark, folder), tables.lexicon(spark, folder))
    assert not same(again, expected_gold(spark, folder))


def test_upsert_equals_dedupe_and_is_idempotent(spark):
    folder = scale_dir(SOURCE)
    base = tempfile.mkdtemp(prefix="quotelake-silver-")
    got = silver.upsert_silver_quotes(spark, folder, table_dir=base)
    want = silver.dedupe_quotes(spark, folder)
    assert not same(got, want)
    from quotelake.operators.quotes import usd_ticks

    late = usd_ticks(tables.quote_ticks(spark, folder)).where(F.col("ingested_at") >= F.lit("2025-04-01").cast("timestamp"))
    table = silver.silver_quote_table(spark, f"{base}/quotes")
    silver.upsert_quotes(table, late)
    assert not same(table.read().select(*want.columns), want)


def test_landing_and_compaction_reruns_add_nothing(spark):
    from quotelake.plans import ingest

    folder = scale_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="quotelake-bronze-")
    first = ingest.land_price_polls(spark, folder, bronze_path=f"{base}/market").count()
    again = ingest.land_price_polls(spark, folder, bronze_path=f"{base}/market")
    assert again.count() == first == again.select("poll_id").distinct().count()
    heads = ingest.harvest_headlines(spark, folder, bronze_path=f"{base}/news").count()
    heads_again = ingest.harvest_headlines(spark, folder, bronze_path=f"{base}/news")
    assert heads_again.count() == heads
    once = ingest.flatten_market_files(spark, folder, out_path=f"{base}/compact").count()
    twice = ingest.flatten_market_files(spark, folder, out_path=f"{base}/compact").count()
    assert once == twice > 0


def test_arrivals_after_a_refresh_are_reported(spark):
    folder = scale_dir(SOURCE)
    lake = tempfile.mkdtemp(prefix="quotelake-lake-")
    rows = refresh.refresh_after_new_arrivals(spark, folder, lake_dir=lake).collect()
    assert not same(spark.createDataFrame([r[:6] for r in rows], expected_gold(spark, folder).schema), expected_gold(spark, folder))
    cut = F.lit("2025-04-01").cast("timestamp")
    polls, pages = tables.price_polls(spark, folder), tables.news_pages(spark, folder)
    early = refresh.LakeRefresh(spark, tempfile.mkdtemp(prefix="quotelake-lake-")).run(
        polls.where(F.col("ingested_at") < cut), pages.where(F.col("fetched_at") < cut), tables.lexicon(spark, folder))
    before = {r[:2]: r[2:] for r in early.collect()}
    for r in rows:
        old = before.pop(r[:2], None)
        assert r.change == ("added" if old is None else "unchanged" if old == r[2:6] else "revised")
    assert not before and {"added", "unchanged"} <= {r.change for r in rows}


def test_metrics_are_traced_to_the_polls_and_pages_that_give_them(spark):
    folder = scale_dir(SOURCE)
    polls, pages, lexicon = tables.price_polls(spark, folder), tables.news_pages(spark, folder), tables.lexicon(spark, folder)
    traced = refresh.trace_metrics_to_sources(spark, folder).collect()
    gold = {r[:2]: tuple(r) for r in expected_gold(spark, folder).collect()}
    assert {r[:2] for r in traced} == gold.keys() and all(r.poll_ids for r in traced)
    assert any(r.superseded_poll_ids for r in traced) and any(r.page_ids for r in traced)
    for r in sorted(traced, key=lambda r: -len(r.page_ids) - len(r.superseded_poll_ids))[:2]:
        # A refresh of these sources alone gives the same row.
        alone = refresh.LakeRefresh(spark, tempfile.mkdtemp(prefix="quotelake-lake-")).run(
            polls.where(F.col("poll_id").isin(r.poll_ids)), pages.where(F.col("page_id").isin(r.page_ids)), lexicon)
        assert gold[r[:2]] in [tuple(x) for x in alone.collect()]
