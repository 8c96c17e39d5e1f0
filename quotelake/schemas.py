"""Declared schemas of the lake's tables (nothing is inferred at read time)."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("requested_ids", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

QUOTE_TICKS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("change_24h", T.DoubleType()),
    T.StructField("last_updated_at", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

BRONZE_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

RAW_HEADLINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])

NEWS_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SILVER_QUOTES = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])

SILVER_HEADLINES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("sentiment_score", T.FloatType()),
    T.StructField("processed_at", T.TimestampType()),
])

GOLD = T.StructType([
    T.StructField("calc_date", T.DateType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("peak_volume", T.DoubleType()),
    T.StructField("sentiment_index", T.DoubleType()),
    T.StructField("news_count", T.LongType()),
])

# Bronze headline record as landed (JSON Lines, partitioned by ingest_date).
HEADLINE_RECORD = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
])

# Bronze quote snapshot as landed (JSON Lines, partitioned by ingest_date).
LANDED_SNAPSHOT = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("batch_name", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
])
