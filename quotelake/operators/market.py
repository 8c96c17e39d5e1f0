"""Market analytics over deduplicated quotes.

Windows are partitioned by (asset, day) or run over per-day aggregates, never over an
asset's whole history, so a hot asset spreads over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import epoch_utc_date, seconds_between, utc_date, utc_hour
from quotelake.operators.ranking import nearest_rank_percentiles

def priced(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("timestamp").isNotNull() & F.col("price_usd").isNotNull())


def hourly_ohlc(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close and count per asset and UTC hour."""
    return (
        priced(quotes)
        .withColumn("hour", utc_hour(F.col("timestamp")))
        .groupBy("coin_id", "hour")
        .agg(
            F.min_by("price_usd", "timestamp").alias("open"),
            F.max("price_usd").alias("high"),
            F.min("price_usd").alias("low"),
            F.max_by("price_usd", "timestamp").alias("close"),
            F.count("*").alias("n_quotes"),
        )
        .select("coin_id", "hour", "open", "high", "low", "close", "n_quotes")
    )


def daily_returns(daily: DataFrame) -> DataFrame:
    """Day-over-day return of each asset's mean daily price (missing days are not filled).

    The window runs over one row per asset and day, which the calendar bounds.
    """
    rows = daily.where(F.col("calc_date").isNotNull() & F.col("avg_price").isNotNull())
    w = Window.partitionBy("coin_id").orderBy("calc_date")
    rows = rows.select(
        "coin_id", "calc_date", "avg_price",
        F.lag("calc_date").over(w).alias("prev_date"),
        F.lag("avg_price").over(w).alias("prev_price"),
    )
    ret = F.when(F.col("prev_price") != 0, F.col("avg_price") / F.col("prev_price") - 1)
    return rows.withColumn("ret", ret)


def rolling_mean(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the asset's daily mean prices over the ``days`` calendar days ending on each date."""
    rows = daily.where(F.col("calc_date").isNotNull() & F.col("avg_price").isNotNull())
    w = Window.partitionBy("coin_id").orderBy(F.unix_date("calc_date")).rangeBetween(-(days - 1), 0)
    return rows.select(
        "coin_id", "calc_date", "avg_price",
        F.avg("avg_price").over(w).alias("ma_7d"),
        F.count("*").over(w).cast("int").alias("n_days"),
    )


def intraday_volatility(quotes: DataFrame) -> DataFrame:
    """Per asset and UTC day: count, min, max, sample stddev and relative range of prices."""
    agg = (
        priced(quotes)
        .withColumn("calc_date", utc_date(F.col("timestamp")))
        .groupBy("coin_id", "calc_date")
        .agg(
            F.count("*").alias("n_quotes"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.stddev_samp("price_usd").alias("stddev_price"),
        )
    )
    rng = F.when(F.col("min_price") > 0, (F.col("max_price") - F.col("min_price")) / F.col("min_price"))
    return agg.withColumn("stddev_price", F.when(F.col("n_quotes") >= 2, F.col("stddev_price"))).withColumn(
        "range_pct", rng
    )


def market_cap_dominance(quotes: DataFrame) -> DataFrame:
    """Each asset's share of the day's total market cap, from its last quote of the day."""
    rows = quotes.where(F.col("timestamp").isNotNull() & (F.col("market_cap") > 0))
    last = (
        rows.withColumn("calc_date", utc_date(F.col("timestamp")))
        .groupBy("calc_date", "coin_id")
        .agg(F.max_by("market_cap", "timestamp").alias("market_cap"))
    )
    day = Window.partitionBy("calc_date")
    ranked = Window.partitionBy("calc_date").orderBy(F.col("market_cap").desc(), F.col("coin_id").asc())
    return last.select(
        "calc_date", "coin_id", "market_cap",
        (F.col("market_cap") / F.sum("market_cap").over(day)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def top_movers(ticks: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` assets with the largest absolute 24-hour change (last quote of the day)."""
    rows = ticks.where(
        (F.col("vs_currency") == "usd") & F.col("last_updated_at").isNotNull() & F.col("change_24h").isNotNull()
    )
    last = (
        rows.withColumn("calc_date", epoch_utc_date(F.col("last_updated_at")))
        .groupBy("calc_date", "coin_id")
        .agg(F.max(F.struct("last_updated_at", "ingested_at", "poll_id", "change_24h")).alias("_l"))
        .select("calc_date", "coin_id", F.col("_l.change_24h").alias("change_24h"))
    )
    w = Window.partitionBy("calc_date").orderBy(F.abs("change_24h").desc(), F.col("coin_id").asc())
    return (
        last.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("calc_date", "rank", "coin_id", "change_24h")
    )


def _usd_timed(ticks: DataFrame) -> DataFrame:
    """USD rows with a quote time, exact repeated rows counted once."""
    return ticks.where((F.col("vs_currency") == "usd") & F.col("last_updated_at").isNotNull()).distinct()


def stale_poll_rate(ticks: DataFrame) -> DataFrame:
    """Per asset and receipt day: entries, entries with a new quote time, and the stale share.

    A row is new when it is the first (by ingested_at, then poll_id) of its asset's rows
    with that quote time; both counts are partial aggregates, joined per (asset, day).
    """
    rows = _usd_timed(ticks).select("coin_id", "last_updated_at", "ingested_at", "poll_id")
    entries = (
        rows.groupBy("coin_id", utc_date(F.col("ingested_at")).alias("calc_date"))
        .agg(F.count("*").alias("n_entries"))
    )
    firsts = (
        rows.groupBy("coin_id", "last_updated_at")
        .agg(F.min(F.struct("ingested_at", "poll_id")).alias("_f"))
        .groupBy("coin_id", utc_date(F.col("_f.ingested_at")).alias("calc_date"))
        .agg(F.count("*").alias("n_new"))
    )
    joined = entries.join(firsts, ["coin_id", "calc_date"], "left").fillna(0, ["n_new"])
    return joined.select(
        "coin_id", "calc_date", "n_entries", "n_new",
        (F.lit(1.0) - F.col("n_new") / F.col("n_entries")).alias("stale_share"),
    )


def feed_lags(ticks: DataFrame) -> DataFrame:
    """(coin_id, lag_s): receipt delay in seconds of each distinct timed USD row."""
    return _usd_timed(ticks).select(
        "coin_id", seconds_between(F.col("ingested_at"), F.col("last_updated_at")).alias("lag_s")
    )


def feed_lag_percentiles(ticks: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of receipt delay per asset.

    An asset's lags are ranked across many tasks (see ``operators.ranking``), so a hot
    asset is never gathered in one place.
    """
    lags = feed_lags(ticks)
    pct = nearest_rank_percentiles(lags, ["coin_id"], "lag_s", {"p50_lag_s": 0.5, "p95_lag_s": 0.95})
    top = lags.groupBy("coin_id").agg(F.max("lag_s").alias("max_lag_s"))
    return pct.join(top, "coin_id").select("coin_id", "n", "p50_lag_s", "p95_lag_s", "max_lag_s")


def approx_feed_lag_percentiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Receipt-delay percentiles per asset from a mergeable quantile sketch (rank error <= n/accuracy)."""
    return feed_lags(ticks).groupBy("coin_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("lag_s", [0.5, 0.95], accuracy).alias("_p"),
        F.max("lag_s").alias("max_lag_s"),
    ).select("coin_id", "n", F.col("_p")[0].alias("p50_lag_s"), F.col("_p")[1].alias("p95_lag_s"), "max_lag_s")


def approx_price_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile price per asset and UTC day."""
    return (
        priced(quotes)
        .withColumn("calc_date", utc_date(F.col("timestamp")))
        .groupBy("coin_id", "calc_date")
        .agg(F.count("*").alias("n_quotes"), F.percentile_approx("price_usd", [0.5, 0.95], accuracy).alias("_p"))
        .select("coin_id", "calc_date", "n_quotes", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))
    )


def quote_gaps(quotes: DataFrame, minutes: int = 30) -> DataFrame:
    """Consecutive quote times of an asset more than ``minutes`` apart.

    Pairs inside a day come from a window partitioned by (asset, day); pairs that cross
    midnight join each day's first time to the asset's previous quoted day's last time.
    """
    rows = quotes.where(F.col("timestamp").isNotNull()).select(
        "coin_id", "timestamp", utc_date(F.col("timestamp")).alias("calc_date")
    ).distinct()
    in_day = Window.partitionBy("coin_id", "calc_date").orderBy("timestamp")
    inner = rows.select(
        "coin_id", F.lag("timestamp").over(in_day).alias("gap_start"), F.col("timestamp").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    days = rows.groupBy("coin_id", "calc_date").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    by_day = Window.partitionBy("coin_id").orderBy("calc_date")
    across = days.select(
        "coin_id", F.lag("last").over(by_day).alias("gap_start"), F.col("first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    pairs = inner.unionByName(across)
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(60e6)
    return pairs.select("coin_id", "gap_start", "gap_end", gap.alias("gap_minutes")).where(
        F.col("gap_minutes") > minutes
    )


def missing_days(quotes: DataFrame) -> DataFrame:
    """Dates inside each asset's first-to-last quote range without any quote."""
    present = quotes.where(F.col("timestamp").isNotNull()).select(
        "coin_id", utc_date(F.col("timestamp")).alias("calc_date")
    ).distinct()
    spans = present.groupBy("coin_id").agg(F.min("calc_date").alias("lo"), F.max("calc_date").alias("hi"))
    calendar = spans.select("coin_id", F.explode(F.sequence("lo", "hi")).alias("calc_date"))
    return calendar.join(present, ["coin_id", "calc_date"], "left_anti")


def price_anomalies(quotes: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Quotes more than ``tolerance`` away from the asset's lower-median price that day.

    The lower median per (asset, day) is the exact nearest-rank value.
    """
    rows = priced(quotes).select("coin_id", "timestamp", "price_usd").withColumn(
        "calc_date", utc_date(F.col("timestamp"))
    )
    med = nearest_rank_percentiles(rows, ["coin_id", "calc_date"], "price_usd", {"day_median": 0.5}).drop("n")
    flagged = rows.join(med, ["coin_id", "calc_date"]).where(
        (F.col("price_usd") <= 0)
        | (F.abs(F.col("price_usd") - F.col("day_median")) > F.lit(tolerance) * F.abs(F.col("day_median")))
    )
    dev = F.when(F.col("day_median") != 0, F.col("price_usd") / F.col("day_median") - 1)
    return flagged.select("coin_id", "timestamp", "price_usd", "day_median", dev.alias("deviation"))
