"""Jobs on the past of the gold metrics: what was known when, and lasting versions of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.times import utc_date
from quotelake.operators import history
from quotelake.operators.polarity import Scorer
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import sinks, tables
from quotelake.sources.versions import VersionedTable


def point_in_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics as they were known when each day ended, beside today's values."""
    ensure_utc(spark)
    return history.known_when_day_ended(tables.quote_ticks(spark, data_dir), tables.raw_headlines(spark, data_dir),
                                        Scorer(tables.lexicon(spark, data_dir)))


def publish_metrics_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the gold table as it stood at the end of each month of arrivals; returns every value a row has had.

    The versions, named by the first day of their month, are in ``<out_dir>/daily_metrics`` (see
    ``sources.versions``). Each writes only the days that its month's arrivals changed.
    """
    ensure_utc(spark)
    out_dir = out_dir or run_dir(spark, "gold")
    ticks, records = tables.quote_ticks(spark, data_dir), tables.raw_headlines(spark, data_dir)
    arrived, landed = F.trunc(utc_date(F.col("ingested_at")), "month"), F.trunc("ingest_date", "month")
    states = history.metrics_by_period(history.quote_periods(ticks, arrived),
                                       history.headline_periods(records, Scorer(tables.lexicon(spark, data_dir)), landed))
    sinks.replace_table(states.withColumn("month", F.col("period")), f"{out_dir}/states", ["month"])
    states = spark.read.parquet(f"{out_dir}/states")
    versions = sorted(r[0] for r in ticks.select(arrived).union(records.select(landed)).distinct().collect())
    changed = {(r.month, r.calc_date) for r in states.select("month", "calc_date").distinct().collect()}  # one per day and month

    table = VersionedTable(spark, f"{out_dir}/daily_metrics", "calc_date")
    for version in versions:
        rows = states.where(F.col("month") == F.lit(version)).drop("month", "period")
        table.replace_days(rows, [day for month, day in changed if month == version], str(version))
    return history.value_runs(states, versions)
