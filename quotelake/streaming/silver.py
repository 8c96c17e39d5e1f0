"""Streaming silver tables: quotes from arriving polls, scored headlines from landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.times import utc_date
from quotelake.operators import headlines as H
from quotelake.operators import polls as P
from quotelake.operators import quotes as Q
from quotelake.operators.polarity import Scorer
from quotelake.plans.ingest import land_polls
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import tables
from quotelake.sources.versions import VersionedTable
from quotelake.streaming.runner import drain, read_stream

QUOTE_COLUMNS = ["coin_id", *Q.QUOTE_VALUES, "timestamp", "ingested_at", "poll_id"]
HEADLINE_COLUMNS = ["source", "title", "timestamp"]


def poll_quotes(polls: DataFrame) -> DataFrame:
    """USD quote rows of usable polls, tagged with their receipt order (ingested_at, poll_id)."""
    entries = P.object_entries(P.quotes_currency(polls, "usd").select("poll_id", "ingested_at", "snapshot"))
    rows = entries.select("poll_id", "ingested_at", "coin_id", *P.quote_fields(F.col("entry"), "usd"))
    return rows.withColumnRenamed("price", "price_usd").select(*QUOTE_COLUMNS)


def latest_quotes(rows: DataFrame) -> DataFrame:
    """One row per (coin_id, timestamp), latest ingested_at then greatest poll_id; partitioned by quote date."""
    latest = Q.latest_per_key(rows.select(*QUOTE_COLUMNS), ["coin_id", "timestamp"], ["ingested_at", "poll_id"],
                              list(Q.QUOTE_VALUES))
    return latest.select(*QUOTE_COLUMNS).withColumn("quote_date", utc_date(F.col("timestamp")))


def first_source(rows: DataFrame) -> DataFrame:
    """One row per (title, timestamp) with the smallest source; partitioned by scrape date."""
    deduped = H.dedupe_headlines(rows.select(*HEADLINE_COLUMNS))
    return deduped.withColumn("scrape_date", utc_date(F.col("timestamp")))


def stream_quotes_to_silver(spark: SparkSession, data_dir: str, lake_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Arriving polls: land usable ones to bronze and merge their quotes into silver, per micro-batch."""
    ensure_utc(spark)
    lake = lake_dir or run_dir(spark, "stream")
    bronze_path, silver = f"{lake}/bronze/market", VersionedTable(spark, f"{lake}/silver/market", "quote_date")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        land_polls(batch, bronze_path)
        silver.merge(latest_quotes(poll_quotes(batch)), latest_quotes)
        batch.unpersist()

    stream = read_stream(spark, f"{data_dir}/price_polls.parquet", schemas.PRICE_POLLS, max_files)
    drain(stream, on_batch, f"{lake}/_checkpoints/quotes")
    return silver.read().select("coin_id", *Q.QUOTE_VALUES, "timestamp")


def stream_headline_scoring(spark: SparkSession, data_dir: str, lake_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Arriving headline records merged into the scored silver headline table, per micro-batch."""
    ensure_utc(spark)
    lake = lake_dir or run_dir(spark, "stream")
    silver = VersionedTable(spark, f"{lake}/silver/news", "scrape_date")
    scorer = Scorer(tables.lexicon(spark, data_dir))

    def scored(rows: DataFrame) -> DataFrame:
        return scorer.score(first_source(rows))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        silver.merge(scored(H.with_timestamp(batch)), scored)

    stream = read_stream(spark, f"{data_dir}/raw_headlines.parquet", schemas.RAW_HEADLINES, max_files)
    drain(stream, on_batch, f"{lake}/_checkpoints/news")
    return silver.read().select(*HEADLINE_COLUMNS, "sentiment_score")
