"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import feed as E
from quotelake.operators import files as bronze_files
from quotelake.operators import headlines as H
from quotelake.operators import polls as P
from quotelake.operators import quality as D
from quotelake.session import run_dir
from quotelake.sources import sinks, tables


def validate_quote_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quote rows breaking validity rules, one row per failing row and rule, written to quarantine."""
    out_dir = out_dir or run_dir(spark, "quarantine")
    failing = D.validate_ticks(tables.quote_ticks(spark, data_dir))
    sinks.replace_table(failing, f"{out_dir}/bad_quote_rows")
    return spark.read.parquet(f"{out_dir}/bad_quote_rows")


def headline_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed headline records a harvest would reject, per ingest date, source and reason."""
    return H.rejects(tables.raw_headlines(spark, data_dir))


def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of the price feed."""
    return D.poll_health(tables.price_polls(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late quotes and headlines land, per arrival day and lateness bucket."""
    return D.late_arrivals(tables.quote_ticks(spark, data_dir), tables.raw_headlines(spark, data_dir))


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and unusable files per bronze kind and folder date."""
    return D.file_inventory(tables.market_files(spark, data_dir), tables.headline_files(spark, data_dir))


def duplicate_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze files whose content is identical to another file's."""
    return D.duplicate_files(tables.market_files(spark, data_dir), tables.headline_files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields appear in asset entries of quote snapshots, and when."""
    polls = P.usable_polls(tables.price_polls(spark, data_dir)).select(
        F.col("ingested_at").alias("time"), "snapshot"
    )
    files = bronze_files.with_market_doc(tables.market_files(spark, data_dir)).where(
        F.col("snapshot").isNotNull()
    ).select(F.col("modified_at").alias("time"), "snapshot")
    return D.schema_drift(polls, files)


def quote_coverage_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested asset: answered, null and missing counts across usable polls."""
    return P.request_coverage(tables.price_polls(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When polls stopped bringing usable data, for how long, and how many calls were wasted."""
    return E.outages(tables.price_polls(spark, data_dir))


def reconcile_quote_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of receipt, what became of every poll and quote on the way to the silver table."""
    return E.reconcile(tables.price_polls(spark, data_dir))
