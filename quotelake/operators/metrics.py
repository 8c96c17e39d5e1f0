"""Gold metrics: per UTC day and asset, price, peak volume and the day's news tone.

Plan shape: quotes and headlines are each aggregated to one row per day (per asset for
quotes) before they meet, so the join is between two small aggregates; adaptive
execution broadcasts the per-day sentiment side once its real size is known. Means that
are published rounded are computed in decimal, so a mean that lands exactly on a
rounding tie is rounded half away from zero instead of by floating-point accident.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import utc_date, week_start

EXACT = "decimal(38,20)"
GOLD_COLUMNS = ("calc_date", "coin_id", "price_usd", "peak_volume", "sentiment_index", "news_count")


def exact_mean_rounded(col: str, scale: int):
    """Mean of ``col`` computed in decimal, rounded half away from zero, as a double."""
    return F.round(F.avg(F.col(col).cast(EXACT)), scale).cast("double")


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Per UTC date (NULL-time rows form a NULL date): unrounded mean score and headline count."""
    return (
        scored.withColumn("calc_date", utc_date(F.col("timestamp")))
        .groupBy("calc_date")
        .agg(F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment"), F.count("*").alias("news_volume"))
    )


def _sentiment_by_day(scored: DataFrame, keys: list[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        exact_mean_rounded("sentiment_score", 4).alias("sentiment_index"), F.count("*").alias("news_count"))


def _market_by_day(quotes: DataFrame, keys: list[str]) -> DataFrame:
    return quotes.groupBy(*keys, "coin_id").agg(
        exact_mean_rounded("price_usd", 2).alias("price_usd"), F.max("volume_24h").alias("peak_volume"))


def gold_metrics(quotes: DataFrame, scored: DataFrame, day: Callable[[Column], Column] = utc_date,
                 also: tuple[str, ...] = ()) -> DataFrame:
    """Daily metrics per asset; every asset on a date shares that date's sentiment.

    Days without news get sentiment 0.0 and count 0; days without quotes give no row;
    quotes without a time form a NULL-date row per asset. ``day`` gives the date of a time.
    Columns ``also``, which both inputs have, keep several states of the same day apart.
    """
    keys, date = [*also, "calc_date"], day(F.col("timestamp"))
    market = _market_by_day(quotes.withColumn("calc_date", date), keys)
    news = _sentiment_by_day(scored.where(F.col("timestamp").isNotNull()).withColumn("calc_date", date), keys)
    joined = market.join(news, keys, "left")
    return joined.select(
        *keys,
        "coin_id",
        "price_usd",
        "peak_volume",
        F.coalesce(F.col("sentiment_index"), F.lit(0.0)).alias("sentiment_index"),
        F.coalesce(F.col("news_count"), F.lit(0).cast("bigint")).alias("news_count"),
    )


def presentation_order(gold: DataFrame) -> DataFrame:
    """Newest date first, NULL dates last, then coin_id ascending."""
    return gold.orderBy(F.col("calc_date").desc_nulls_last(), F.col("coin_id").asc_nulls_last())


def latest(gold: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows in presentation order with their 1-based rank.

    A top-k: each task keeps its own best ``n`` before one small final sort.
    """
    top = presentation_order(gold).limit(n)
    w = Window.orderBy(F.col("calc_date").desc_nulls_last(), F.col("coin_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *GOLD_COLUMNS)


def asset_series(gold: DataFrame) -> DataFrame:
    """One row per asset with its date-ordered series (bounded by the calendar span)."""
    point = F.struct("calc_date", "price_usd", "sentiment_index", "news_count")
    return (
        gold.where(F.col("calc_date").isNotNull())
        .groupBy("coin_id")
        .agg(F.array_sort(F.collect_list(point)).alias("series"))
        .select("coin_id", "series", F.size("series").cast("int").alias("n_points"))
    )


def asset_history(gold: DataFrame, asset: str) -> DataFrame:
    return gold.where(F.col("coin_id") == F.lit(asset))


def weekly_rollup(gold: DataFrame) -> DataFrame:
    """(asset, week), (asset) and grand-total summaries in one ROLLUP aggregate."""
    rows = gold.where(F.col("calc_date").isNotNull()).withColumn("week", week_start(F.col("calc_date")))
    agg = rows.rollup("coin_id", "week").agg(
        F.count("*").alias("n_rows"),
        F.avg("price_usd").alias("avg_price"),
        F.sum("news_count").cast("bigint").alias("total_news"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "week").when(F.col("_g") == 1, "asset").otherwise("all")
    return agg.select(level.alias("level"), "coin_id", "week", "n_rows", "avg_price", "total_news")


def monthly_summary(gold: DataFrame) -> DataFrame:
    """Per asset and month: first, last, min and max price, change and mean sentiment."""
    rows = gold.where(F.col("calc_date").isNotNull() & F.col("price_usd").isNotNull()).withColumn(
        "month", F.trunc("calc_date", "month")
    )
    agg = rows.groupBy("coin_id", "month").agg(
        F.min_by("price_usd", "calc_date").alias("first_price"),
        F.max_by("price_usd", "calc_date").alias("last_price"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.avg("sentiment_index").alias("avg_sentiment"),
    )
    change = F.when(F.col("first_price") != 0, F.col("last_price") / F.col("first_price") - 1)
    return agg.select("coin_id", "month", "first_price", "last_price", "min_price", "max_price",
                      change.alias("change"), "avg_sentiment")


def ewma(daily: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily sentiment: first day as is, then alpha*s + (1-alpha)*previous.

    The series has one row per calendar day with news (bounded by the time span, not the
    data volume), so it is ordered in one window and folded with the exact recurrence.
    """
    rows = daily.where(F.col("calc_date").isNotNull()).select("calc_date", "avg_sentiment")
    w = Window.orderBy("calc_date").rowsBetween(Window.unboundedPreceding, 0)
    history = F.collect_list("avg_sentiment").over(w)
    fold = F.aggregate(
        history,
        F.lit(None).cast("double"),
        lambda acc, s: F.when(acc.isNull(), s).otherwise(F.lit(alpha) * s + F.lit(1.0 - alpha) * acc),
    )
    return rows.select("calc_date", "avg_sentiment", fold.alias("ewma"))
