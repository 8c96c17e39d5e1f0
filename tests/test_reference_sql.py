"""Every job that SQL can state is compared with its reference statement run by DuckDB,
on the regular tables and on the small table copy with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from quotelake.plans import gold, ingest, market, news, quality, research, silver
from quotelake.plans import reference_sql as R
from tests.compare import diff_rows
from tests.conftest import duck_for, scale_dir

CASES = {
    "dedupe_quotes": (silver.dedupe_quotes, R.DEDUPE_QUOTES_SQL),
    "parse_scrape_times": (silver.parse_scrape_times, R.PARSE_SCRAPE_TIMES_SQL),
    "dedupe_headlines": (silver.dedupe_headlines, R.DEDUPE_HEADLINES_SQL),
    "score_headlines": (silver.score_headlines, R.SCORE_HEADLINES_SQL),
    "scored_headlines": (silver.scored_headlines, R.SCORED_HEADLINES_SQL),
    "daily_sentiment": (gold.daily_sentiment, R.DAILY_SENTIMENT_SQL),
    "daily_market": (gold.daily_market, R.DAILY_MARKET_SQL),
    "daily_metrics": (gold.daily_metrics, R.DAILY_METRICS_SQL),
    "sql_over_silver": (gold.sql_over_silver, R.DAILY_METRICS_SQL),
    "distinct_assets": (gold.distinct_assets, R.DISTINCT_ASSETS_SQL),
    "latest_metrics": (gold.latest_metrics, R.LATEST_METRICS_SQL),
    "asset_history": (gold.asset_history, R.ASSET_HISTORY_SQL),
    "weekly_rollup": (gold.weekly_rollup, R.WEEKLY_ROLLUP_SQL),
    "monthly_asset_summary": (gold.monthly_asset_summary, R.MONTHLY_ASSET_SUMMARY_SQL),
    "sentiment_ewma": (gold.sentiment_ewma, R.SENTIMENT_EWMA_SQL),
    "hourly_ohlc": (market.hourly_ohlc, R.HOURLY_OHLC_SQL),
    "daily_returns": (market.daily_returns, R.DAILY_RETURNS_SQL),
    "rolling_7d_price": (market.rolling_7d_price, R.ROLLING_7D_PRICE_SQL),
    "intraday_volatility": (market.intraday_volatility, R.INTRADAY_VOLATILITY_SQL),
    "market_cap_dominance": (market.market_cap_dominance, R.MARKET_CAP_DOMINANCE_SQL),
    "top_movers_daily": (market.top_movers_daily, R.TOP_MOVERS_DAILY_SQL),
    "stale_poll_rate": (market.stale_poll_rate, R.STALE_POLL_RATE_SQL),
    "feed_lag_percentiles": (market.feed_lag_percentiles, R.FEED_LAG_PERCENTILES_SQL),
    "quote_gaps": (market.quote_gaps, R.QUOTE_GAPS_SQL),
    "missing_asset_days": (market.missing_asset_days, R.MISSING_ASSET_DAYS_SQL),
    "price_anomalies": (market.price_anomalies, R.PRICE_ANOMALIES_SQL),
    "validate_quote_ticks": (quality.validate_quote_ticks, R.VALIDATE_QUOTE_TICKS_SQL),
    "headline_rejects": (quality.headline_rejects, R.HEADLINE_REJECTS_SQL),
    "headline_rescrape_stats": (news.headline_rescrape_stats, R.HEADLINE_RESCRAPE_STATS_SQL),
    "normalized_title_dedupe": (news.normalized_title_dedupe, R.NORMALIZED_TITLE_DEDUPE_SQL),
    "source_sentiment_daily": (news.source_sentiment_daily, R.SOURCE_SENTIMENT_DAILY_SQL),
    "sentiment_histogram": (news.sentiment_histogram, R.SENTIMENT_HISTOGRAM_SQL),
    "news_days_without_quotes": (news.news_days_without_quotes, R.NEWS_DAYS_WITHOUT_QUOTES_SQL),
    "top_terms_daily": (news.top_terms_daily, R.TOP_TERMS_DAILY_SQL),
    "sentiment_word_contributions": (news.sentiment_word_contributions, R.SENTIMENT_WORD_CONTRIBUTIONS_SQL),
    "asset_news_sentiment": (news.asset_news_sentiment, R.ASSET_NEWS_SENTIMENT_SQL),
    "per_asset_daily_metrics": (news.per_asset_daily_metrics, R.PER_ASSET_DAILY_METRICS_SQL),
    "hourly_sentiment_impulse": (news.hourly_sentiment_impulse, R.HOURLY_SENTIMENT_IMPULSE_SQL),
    "quarantine_bad_polls": (ingest.quarantine_bad_polls, R.QUARANTINE_BAD_POLLS_SQL),
    "decode_quote_payloads": (ingest.decode_quote_payloads, R.DECODE_QUOTE_PAYLOADS_SQL),
    "asset_entries": (ingest.asset_entries, R.ASSET_ENTRIES_SQL),
    "flatten_quotes": (ingest.flatten_quotes, R.FLATTEN_QUOTES_SQL),
    "currency_cross_rate": (ingest.currency_cross_rate, R.CURRENCY_CROSS_RATE_SQL),
    "poll_health_daily": (quality.poll_health_daily, R.POLL_HEALTH_DAILY_SQL),
    "late_arrivals": (quality.late_arrivals, R.LATE_ARRIVALS_SQL),
    "bronze_file_inventory": (quality.bronze_file_inventory, R.BRONZE_FILE_INVENTORY_SQL),
    "duplicate_bronze_files": (quality.duplicate_bronze_files, R.DUPLICATE_BRONZE_FILES_SQL),
    "scan_quote_snapshots": (ingest.scan_quote_snapshots, R.SCAN_QUOTE_SNAPSHOTS_SQL),
    "scan_headline_batches": (ingest.scan_headline_batches, R.SCAN_HEADLINE_BATCHES_SQL),
    "flatten_market_files": (ingest.flatten_market_files, R.FLATTEN_MARKET_FILES_SQL),
    "schema_drift_report": (quality.schema_drift_report, R.SCHEMA_DRIFT_REPORT_SQL),
    "local_day_metrics": (gold.local_day_metrics, R.LOCAL_DAY_METRICS_SQL),
    "feed_outages": (quality.feed_outages, R.FEED_OUTAGES_SQL),
    "reconcile_quote_layers": (quality.reconcile_quote_layers, R.RECONCILE_QUOTE_LAYERS_SQL),
    "explain_price_moves": (news.explain_price_moves, R.EXPLAIN_PRICE_MOVES_SQL),
    "news_event_study": (research.news_event_study, R.NEWS_EVENT_STUDY_SQL),
    "market_index": (market.market_index, R.MARKET_INDEX_SQL),
    "who_reports_first": (news.who_reports_first, R.WHO_REPORTS_FIRST_SQL),
    "sentiment_portfolio_backtest": (research.sentiment_portfolio_backtest, R.SENTIMENT_PORTFOLIO_BACKTEST_SQL),
    "hourly_market_panel": (research.hourly_market_panel, R.HOURLY_MARKET_PANEL_SQL),
    "quote_coverage_by_request": (quality.quote_coverage_by_request, R.QUOTE_COVERAGE_BY_REQUEST_SQL),
}

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(scale_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = scale_dir(scale)
    con = duck_for(folder)
    duck = con.execute(sql)
    cols = [d[0] for d in duck.description]
    expected = duck.fetchall()
    got = job(spark, folder).select(*cols).collect()
    problems = diff_rows(got, expected, len(cols))
    assert not problems, f"{name} at {scale}:\n" + "\n".join(problems)
