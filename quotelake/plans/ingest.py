"""Ingest jobs: raw responses and pages into bronze records, and bronze files read back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import files as bronze_files
from quotelake.operators import headlines as H
from quotelake.operators import polls as P
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import bronze, sinks, tables

LOG = logging.getLogger(__name__)


def land_polls(polls: DataFrame, bronze_path: str) -> DataFrame:
    """Append usable polls to the bronze quote folder by ingest date, each poll at most once."""
    return bronze.land_new(P.landing_rows(polls), bronze_path, ["poll_id"])


def land_headline_records(records: DataFrame, bronze_path: str) -> DataFrame:
    """Append harvested headline records to the bronze news folder, each (page, position) once."""
    cols = ["page_id", "position", "source", "title", "scraped_at", "ingest_date"]
    return bronze.land_new(records.select(*cols), bronze_path, ["page_id", "position"])


def land_price_polls(spark: SparkSession, data_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Land each usable price-API response under its ingestion date; returns the landed table."""
    ensure_utc(spark)
    bronze_path = bronze_path or f"{run_dir(spark, 'bronze')}/market"
    land_polls(tables.price_polls(spark, data_dir), bronze_path)
    if not sinks.path_exists(spark, bronze_path):
        return P.landing_rows(tables.price_polls(spark, data_dir)).limit(0)
    return bronze.read_landed_snapshots(spark, bronze_path).select(
        "poll_id", "ingested_at", "ingest_date", "batch_name", "payload"
    )


def harvest_headlines(spark: SparkSession, data_dir: str, tag: str = "h3", min_length: int = 15,
                      source: str = "news_page", bronze_path: str | None = None) -> DataFrame:
    """Extract titles from fetched pages and land them under their ingestion date."""
    ensure_utc(spark)
    bronze_path = bronze_path or f"{run_dir(spark, 'bronze')}/news"
    records = H.harvest(tables.news_pages(spark, data_dir), tag, min_length, source)
    land_headline_records(records, bronze_path)
    cols = ["page_id", "position", "source", "title", "scraped_at", "ingest_date"]
    if not sinks.path_exists(spark, bronze_path):
        return records.select(*cols).limit(0)
    return bronze.read_landed_headlines(spark, bronze_path).select(*cols)


def quarantine_bad_polls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every unusable poll with its reason, written to a quarantine table; usable polls are landed beside it."""
    ensure_utc(spark)
    out_dir = out_dir or run_dir(spark, "quarantine")
    polls = tables.price_polls(spark, data_dir)
    sinks.replace_table(P.quarantine(polls), f"{out_dir}/bad_polls")
    land_polls(polls, f"{out_dir}/market")
    return spark.read.parquet(f"{out_dir}/bad_polls")


def decode_quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable poll: key count, sorted asset keys and JSON-null entries."""
    return P.decode_payloads(tables.price_polls(spark, data_dir))


def asset_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per asset key of each usable poll, with the entry's JSON kind."""
    return P.asset_entries(tables.price_polls(spark, data_dir))


def flatten_quotes(spark: SparkSession, data_dir: str, currency: str = "usd") -> DataFrame:
    """Typed long-form quotes of one currency from usable polls, duplicates kept."""
    return P.flatten_quotes(tables.price_polls(spark, data_dir), currency)


def currency_cross_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily EUR/USD rate implied by polls that quote both currencies."""
    return P.cross_rates(tables.price_polls(spark, data_dir))


def extract_headings(spark: SparkSession, data_dir: str, tag: str = "h3") -> DataFrame:
    """Every heading of each usable fetched page in document order, before any length filter."""
    return H.extract_page_headings(tables.news_pages(spark, data_dir), tag)


def heading_extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched page: usable flag, heading candidates, kept and empty headings."""
    pages = tables.news_pages(spark, data_dir)
    return H.page_stats(pages).select(
        "page_id", "usable", *[F.col(c).cast("int").alias(c) for c in ("n_candidates", "n_kept", "n_empty")]
    )


def scan_quote_snapshots(spark: SparkSession, data_dir: str, side_dir: str | None = None) -> DataFrame:
    """One row per parseable snapshot file with path-derived ingest date and batch time.

    Side output: the files that fail to parse, written to ``<side_dir>/unparseable_snapshots``,
    with their count logged.
    """
    files = tables.market_files(spark, data_dir)
    side_path = f"{side_dir or run_dir(spark, 'scan')}/unparseable_snapshots"
    sinks.replace_table(bronze_files.unparseable_snapshots(files), side_path)
    LOG.info("%d snapshot files failed to parse; listed in %s", spark.read.parquet(side_path).count(), side_path)
    return bronze_files.scan_snapshots(files)


def scan_headline_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object element of each headline batch file, fields as landed."""
    return bronze_files.scan_batches(tables.headline_files(spark, data_dir))


def flatten_market_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Compact snapshot files into one typed quote table partitioned by ingest date.

    Dynamic partition overwrite makes a rerun replace each date's rows instead of adding them.
    """
    out_path = out_path or f"{run_dir(spark, 'compacted')}/market_quotes"
    rows = bronze_files.flatten_snapshots(tables.market_files(spark, data_dir))
    sinks.replace_partitions(rows, out_path, ["ingest_date"])
    cols = ["file_path", "ingest_date", "coin_id", "price_usd", "market_cap", "volume_24h", "change_24h",
            "timestamp", "modified_at"]
    return spark.read.parquet(out_path).select(*cols)
