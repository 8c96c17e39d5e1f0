"""News analytics jobs over landed headlines, alone or beside quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import events as E
from quotelake.operators import headlines as H
from quotelake.operators import news as N
from quotelake.operators import quotes as Q
from quotelake.operators import topics
from quotelake.operators.polarity import Scorer
from quotelake.plans.silver import scored_headline_rows
from quotelake.sources import tables


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))


def _assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.quote_ticks(spark, data_dir).select("coin_id")


def news_days_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with headlines but no quote, which the gold join drops."""
    return N.news_days_without_quotes(_scored(spark, data_dir), _quotes(spark, data_dir))


def headline_rescrape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct title: how often and over what span it was scraped."""
    return H.rescrape_stats(tables.raw_headlines(spark, data_dir))


def normalized_title_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines deduplicated by normalised title per day."""
    return H.normalized_dedupe(tables.raw_headlines(spark, data_dir))


def approx_distinct_titles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based count of distinct normalised titles per day."""
    return H.approx_distinct_titles(tables.raw_headlines(spark, data_dir))


def approx_top_titles(spark: SparkSession, data_dir: str, support: float = 0.002) -> DataFrame:
    """Titles landed more often than ``support`` of all titled rows."""
    return H.approx_top_titles(tables.raw_headlines(spark, data_dir), support)


def source_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean polarity and counts per source and day."""
    return N.source_sentiment_daily(_scored(spark, data_dir))


def asset_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset and day, the polarity of headlines that mention the asset."""
    return N.asset_news_sentiment(_scored(spark, data_dir), _assets(spark, data_dir))


def per_asset_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold metrics with an asset-specific sentiment index."""
    return N.per_asset_gold(_quotes(spark, data_dir), _scored(spark, data_dir), _assets(spark, data_dir))


def sentiment_word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and total contribution per polarity word and day."""
    scored = N.timed(_scored(spark, data_dir)).where(F.col("title").isNotNull()).select("calc_date", "title")
    hits = Scorer(tables.lexicon(spark, data_dir)).token_hits(scored)
    return N.word_contributions(hits)


def top_terms_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent non-lexicon words in each day's headlines."""
    return N.top_terms(_scored(spark, data_dir), tables.lexicon(spark, data_dir), k)


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline score distribution per day in eight bins."""
    return N.sentiment_histogram(_scored(spark, data_dir))


def asof_price_at_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mentioned asset's latest quote at or before the headline, within 24 hours."""
    return N.asof_price(_scored(spark, data_dir), _quotes(spark, data_dir), _assets(spark, data_dir))


def price_reaction_after_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price move of each mentioned asset from the headline to about an hour later."""
    return N.price_reaction(_scored(spark, data_dir), _quotes(spark, data_dir), _assets(spark, data_dir))


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines grouped into threads of strongly overlapping word sets."""
    from quotelake.operators.threads import story_threads as threads

    return threads(tables.raw_headlines(spark, data_dir))


def hourly_sentiment_impulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset and hour: mention sentiment beside the return to the next hour's close."""
    return N.hourly_sentiment_impulse(_scored(spark, data_dir), _quotes(spark, data_dir), _assets(spark, data_dir))


def explain_price_moves(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each asset's sharpest hourly price moves with the headlines about it around that time."""
    return E.explain_moves(_quotes(spark, data_dir), _scored(spark, data_dir), _assets(spark, data_dir), k)


def headline_topics(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The recurring topics of the headlines, with each topic's share and tone by day."""
    scored, lexicon = _scored(spark, data_dir), tables.lexicon(spark, data_dir)
    return topics.topics_by_day(scored, topics.fit_topics(scored, lexicon, k))


def who_reports_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources report stories before which others, and by how long."""
    return H.first_reporters(tables.raw_headlines(spark, data_dir))
