"""Silver jobs: typed, deduplicated quotes and scored, deduplicated headlines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import files as bronze_files
from quotelake.operators import headlines as H
from quotelake.operators import quotes as Q
from quotelake.operators.polarity import Scorer, score_with
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import sinks, tables
from quotelake.sources.versions import VersionedTable


def silver_quote_rows(ticks: DataFrame) -> DataFrame:
    return Q.dedupe_quotes(ticks)


def scored_headline_rows(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicated (title, timestamp) headlines with their polarity score."""
    deduped = H.dedupe_headlines(H.with_timestamp(records))
    return Scorer(lexicon).score(deduped).select("source", "title", "timestamp", "sentiment_score")


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote per asset and quote time from the quote history, latest ingestion winning."""
    return Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))


def dedupe_headlines(spark: SparkSession, data_dir: str, key: str = "timestamp") -> DataFrame:
    """One headline per title and scrape time (or per title and UTC date with key='date')."""
    return H.dedupe_headlines(H.with_timestamp(tables.raw_headlines(spark, data_dir)), key)


def parse_scrape_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct scrape-time text with its parsed UTC timestamp (NULL when invalid)."""
    return H.parse_scrape_times(tables.raw_headlines(spark, data_dir))


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity of each distinct non-NULL title."""
    titles = tables.raw_headlines(spark, data_dir).where(F.col("title").isNotNull()).select("title").distinct()
    return Scorer(tables.lexicon(spark, data_dir)).score(titles)


def scored_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated landed headlines with polarity scores."""
    return scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))


def word_count_scorer(text: str) -> float:
    """A stand-in caller scorer: share of upper-case words, signed by '!' vs '?' endings.

    Raises on NULL text, which the guard turns into 0.0.
    """
    words = text.split()
    if not words:
        return 0.0
    share = sum(w.isupper() for w in words) / len(words)
    return -share if text.rstrip().endswith("?") else share


def score_with_custom_scorer(spark: SparkSession, data_dir: str, scorer=word_count_scorer) -> DataFrame:
    """Applies a caller-supplied scorer to every landed headline (0.0 where it fails)."""
    records = tables.raw_headlines(spark, data_dir).select("batch_id", "source", "title", "scraped_at")
    return score_with(records, scorer)


def silver_quotes_from_files(files: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Snapshot files to silver quotes: one row per (coin_id, timestamp), newest file winning."""
    rows = bronze_files.flatten_snapshots(files)
    latest = Q.latest_per_key(rows, ["coin_id", "timestamp"], ["modified_at", "file_path"], list(Q.QUOTE_VALUES))
    stamp = F.lit(processed_at).cast("timestamp") if processed_at else F.current_timestamp()
    return latest.select("coin_id", *Q.QUOTE_VALUES, "timestamp", stamp.alias("processed_at"))


def silver_headlines_from_files(files: DataFrame, lexicon: DataFrame,
                                processed_at: dt.datetime | None = None) -> DataFrame:
    """Headline batch files to scored silver headlines, one row per (title, timestamp)."""
    records = bronze_files.scan_batches(files)
    stamp = F.lit(processed_at).cast("timestamp") if processed_at else F.current_timestamp()
    return scored_headline_rows(records, lexicon).withColumn("processed_at", stamp)


def silver_quotes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Landed snapshot files to the silver quote table; replaces the table when any file counts."""
    ensure_utc(spark)
    files = tables.market_files(spark, data_dir)
    out_path = out_path or f"{run_dir(spark, 'silver')}/market"
    rows = silver_quotes_from_files(files, dt.datetime.now(dt.timezone.utc))
    counted = bronze_files.with_market_doc(files).where(F.col("snapshot").isNotNull()).limit(1)
    if counted.isEmpty():
        return rows
    sinks.replace_table(rows, out_path)
    return spark.read.parquet(out_path)


def silver_headlines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Landed headline files to the scored silver headline table."""
    ensure_utc(spark)
    files = tables.headline_files(spark, data_dir)
    out_path = out_path or f"{run_dir(spark, 'silver')}/news"
    rows = silver_headlines_from_files(files, tables.lexicon(spark, data_dir), dt.datetime.now(dt.timezone.utc))
    counted = bronze_files.with_headline_doc(files).where(F.col("batch").isNotNull()).limit(1)
    if counted.isEmpty():
        return rows
    sinks.replace_table(rows, out_path)
    return spark.read.parquet(out_path)


SILVER_KEY = ["coin_id", "timestamp"]
SILVER_ORDER = ["ingested_at", "poll_id"]
SILVER_COLUMNS = ["coin_id", *Q.QUOTE_VALUES, "timestamp", "poll_id", "ingested_at"]


def _with_quote_date(df: DataFrame) -> DataFrame:
    from quotelake.functions.times import utc_date

    return df.withColumn("quote_date", utc_date(F.col("timestamp")))


def silver_quote_table(spark: SparkSession, path: str) -> VersionedTable:
    """Deduplicated quotes, split by the UTC date of their quote time."""
    return VersionedTable(spark, path, "quote_date")


def _latest_quotes(rows: DataFrame) -> DataFrame:
    latest = Q.latest_per_key(rows.select(*SILVER_COLUMNS), SILVER_KEY, SILVER_ORDER, list(Q.QUOTE_VALUES))
    return _with_quote_date(latest.select(*SILVER_COLUMNS))


def upsert_quotes(table: VersionedTable, batch: DataFrame) -> None:
    """Merge a batch of quote rows into the stored table by (coin_id, timestamp).

    A batch row replaces the stored row when its (ingested_at, poll_id) is greater; unseen
    keys are inserted. Only the quote dates present in the batch are read and rewritten.
    Readers see the batch whole or not at all. Merging the same batch again changes nothing.
    """
    table.merge(_latest_quotes(batch), _latest_quotes)


def upsert_silver_quotes(spark: SparkSession, data_dir: str, cutoff: str = "2025-04-01 00:00:00",
                         table_dir: str | None = None) -> DataFrame:
    """Builds silver from quotes received before ``cutoff`` (UTC), then merges the rest in as one batch."""
    ensure_utc(spark)
    table = silver_quote_table(spark, f"{table_dir or run_dir(spark, 'silver')}/quotes")
    usd = Q.usd_ticks(tables.quote_ticks(spark, data_dir))
    before = F.col("ingested_at") < F.to_utc_timestamp(F.lit(cutoff), "UTC")
    table.replace_days(_latest_quotes(usd.where(before)), None)
    upsert_quotes(table, usd.where(~before))
    return table.read().select(*SILVER_COLUMNS)
