"""Gold jobs: daily metrics per asset and the reports built on them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.labels import capitalized, price_label, sentiment_colour
from quotelake.functions.times import date_in_zone
from quotelake.operators import metrics as M
from quotelake.operators import quotes as Q
from quotelake.plans.silver import scored_headline_rows
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import sinks, tables

# The daily-metrics statement over the silver views, with two CTEs.
DAILY_METRICS_SQL = (Path(__file__).with_name("daily_metrics.sql")).read_text()


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpublished gold rows from the quote history and the landed headlines."""
    ensure_utc(spark)
    quotes = Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))
    scored = scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))
    return M.gold_metrics(quotes, scored)


def publish_gold(gold: DataFrame, out_dir: str) -> DataFrame:
    """Replace the gold Parquet table once, then export its CSV copy from the written table."""
    spark = gold.sparkSession
    parquet_path, csv_path = f"{out_dir}/daily_metrics", f"{out_dir}/daily_metrics_csv"
    sinks.replace_table(gold, parquet_path)
    published = spark.read.parquet(parquet_path)
    sinks.replace_csv(M.presentation_order(published), csv_path)
    return published


def daily_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship gold table: per asset and UTC day, mean price, peak volume, news tone and count.

    Publishes the table (Parquet and a CSV copy) and returns it in presentation order.
    """
    out_dir = out_dir or f"{run_dir(spark, 'gold')}"
    return M.presentation_order(publish_gold(gold_rows(spark, data_dir), out_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: mean headline polarity and headline count."""
    scored = scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))
    return M.daily_sentiment(scored)


def daily_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and asset: mean price, peak 24-hour volume and quote count."""
    return Q.daily_market(Q.dedupe_quotes(tables.quote_ticks(spark, data_dir)))


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and sorted list of assets in the deduplicated quote history."""
    return Q.distinct_assets(Q.dedupe_quotes(tables.quote_ticks(spark, data_dir)))


def latest_metrics(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows in presentation order, ranked."""
    return M.latest(gold_rows(spark, data_dir), n)


def asset_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per asset holding its gold rows as a date-ordered series."""
    return M.asset_series(gold_rows(spark, data_dir))


def asset_history(spark: SparkSession, data_dir: str, asset: str = "aurelcoin") -> DataFrame:
    """The gold rows of one asset."""
    return M.asset_history(gold_rows(spark, data_dir), asset)


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly, per-asset and overall summaries of gold in one result."""
    return M.weekly_rollup(gold_rows(spark, data_dir))


def monthly_asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price range, change and news tone per asset."""
    return M.monthly_summary(gold_rows(spark, data_dir))


def sentiment_ewma(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily news sentiment."""
    return M.ewma(daily_sentiment(spark, data_dir), alpha)


def dashboard_rows(gold: DataFrame) -> DataFrame:
    """Chart-ready rows: position in each asset's series, labels, colours and names."""
    from pyspark.sql import Window

    rows = gold.where(F.col("calc_date").isNotNull())
    w = Window.partitionBy("coin_id").orderBy("calc_date")
    return rows.select(
        "coin_id",
        "calc_date",
        F.row_number().over(w).cast("int").alias("position"),
        "price_usd",
        "sentiment_index",
        "news_count",
        price_label(F.col("price_usd")).alias("price_label"),
        sentiment_colour(F.col("sentiment_index")).alias("colour"),
        F.date_format("calc_date", "yyyy-MM-dd").alias("date_label"),
        F.upper("coin_id").alias("name_upper"),
        capitalized(F.col("coin_id")).alias("name_title"),
        F.concat(F.col("coin_id"), F.lit("_trend_dashboard.png")).alias("file_name"),
    )


def dashboard_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chart-ready per-asset series read back from every part of the gold CSV export."""
    out_dir = out_dir or run_dir(spark, "gold")
    publish_gold(gold_rows(spark, data_dir), out_dir)
    return dashboard_rows(sinks.read_gold_csv(spark, f"{out_dir}/daily_metrics_csv"))


def register_silver_views(quotes: DataFrame, scored: DataFrame) -> None:
    quotes.createOrReplaceTempView("silver_market")
    scored.createOrReplaceTempView("silver_news")


def sql_over_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers silver_market and silver_news and answers the daily-metrics question in SQL."""
    ensure_utc(spark)
    quotes = Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))
    scored = scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))
    register_silver_views(quotes, scored)
    return spark.sql(DAILY_METRICS_SQL)


def local_day_metrics(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Daily metrics by the calendar day of a time zone, for readers whose market day is not the UTC day."""
    ensure_utc(spark)
    quotes = Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))
    scored = scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))
    return M.gold_metrics(quotes, scored, date_in_zone(zone))
