"""Price moves and the news around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import utc_date, utc_hour
from quotelake.operators.news import asset_news_sentiment, mentions

HOUR = "INTERVAL 1 HOUR"


def _closes(quotes: DataFrame, span: str, start) -> DataFrame:
    """Each asset's last price above 0 in every span of time that has one."""
    rows = quotes.where((F.col("price_usd") > 0) & F.col("timestamp").isNotNull())
    return rows.groupBy("coin_id", start(F.col("timestamp")).alias(span)).agg(F.max_by("price_usd", "timestamp").alias("close"))


def sharpest_moves(quotes: DataFrame, k: int = 10) -> DataFrame:
    """Each asset's ``k`` greatest moves from one hour's close to the next hour's, ties by the earlier hour."""
    before = Window.partitionBy("coin_id").orderBy("hour")
    rows = _closes(quotes, "hour", utc_hour).withColumn("prev_close", F.when(
        F.lag("hour").over(before) == F.col("hour") - F.expr(HOUR), F.lag("close").over(before)))
    moves = rows.where("prev_close IS NOT NULL").withColumn("move", F.col("close") / F.col("prev_close") - 1)
    greatest = Window.partitionBy("coin_id").orderBy(F.desc(F.abs("move")), "hour")
    return moves.withColumn("rank", F.row_number().over(greatest)).where(F.col("rank") <= k)


def explain_moves(quotes: DataFrame, scored: DataFrame, asset_ids: DataFrame, k: int = 10, hours: int = 3) -> DataFrame:
    """The sharpest moves with the headlines on the asset from ``hours`` before the hour until its end.

    Whole hours match whole hours, so moves are spread over the hours before them and meet the
    headlines by an equal key. The few moves are spread, not the many headlines.
    """
    moves = sharpest_moves(quotes, k)
    heard = moves.select("coin_id", "rank", F.explode(F.sequence(F.col("hour") - F.expr(f"INTERVAL {hours} HOURS"), "hour", F.expr(HOUR))).alias("heard"))
    news = mentions(scored, asset_ids).select("coin_id", utc_hour(F.col("timestamp")).alias("heard"), "title", "sentiment_score")
    found = heard.join(news, ["coin_id", "heard"]).groupBy("coin_id", "rank").agg(
        F.count("*").alias("n_headlines"), F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment"),
        F.sort_array(F.collect_set("title")).alias("titles"))
    return moves.join(found, ["coin_id", "rank"], "left").select(
        "coin_id", "rank", "hour", "prev_close", "close", "move", F.coalesce("n_headlines", F.lit(0)).cast("long").alias("n_headlines"),
        "avg_sentiment", F.coalesce("titles", F.array().cast("array<string>")).alias("titles"))


def close_returns(quotes: DataFrame) -> DataFrame:
    """(coin_id, calc_date, ret): the return from the last price of the calendar day before, where both days have one."""
    closes = _closes(quotes, "calc_date", utc_date)
    before = closes.select("coin_id", F.date_add("calc_date", 1).alias("calc_date"), F.col("close").alias("prev_close"))
    return closes.join(before, ["coin_id", "calc_date"]).select(
        "coin_id", "calc_date", (F.col("close") / F.col("prev_close") - 1).alias("ret"))


def abnormal_returns(quotes: DataFrame) -> DataFrame:
    """(coin_id, calc_date, abnormal): the return from the day before's last price, less all assets' mean that day."""
    returns = close_returns(quotes)
    market = returns.groupBy("calc_date").agg(F.avg("ret").alias("market"))
    return returns.join(market, "calc_date").select("coin_id", "calc_date", (F.col("ret") - F.col("market")).alias("abnormal"))


def event_study(quotes: DataFrame, scored: DataFrame, asset_ids: DataFrame, days: int = 5) -> DataFrame:
    """Mean abnormal return on each day from ``days`` before to ``days`` after good and bad news on an asset.

    An event is a day on which the headlines about an asset are good or bad on average. Windows of
    neighbouring events overlap, and all of them count.
    """
    tone = asset_news_sentiment(scored, asset_ids).where("avg_sentiment <> 0")
    events = tone.select("coin_id", "calc_date", F.when(F.col("avg_sentiment") > 0, "positive").otherwise("negative").alias("direction"),
                         F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day_offset"))
    aligned = events.withColumn("calc_date", F.date_add("calc_date", F.col("day_offset"))).join(abnormal_returns(quotes), ["coin_id", "calc_date"])
    stats = aligned.groupBy("direction", "day_offset").agg(
        F.count("*").alias("n_events"), F.avg("abnormal").alias("mean_abnormal"), F.stddev_samp("abnormal").alias("deviation"))
    t = F.when((F.col("n_events") > 1) & (F.col("deviation") > 0), F.col("mean_abnormal") / (F.col("deviation") / F.sqrt("n_events")))
    so_far = Window.partitionBy("direction").orderBy("day_offset").rowsBetween(Window.unboundedPreceding, 0)
    return stats.select("direction", "day_offset", "n_events", "mean_abnormal", t.alias("t_stat"),
                        F.sum("mean_abnormal").over(so_far).alias("cum_abnormal"))


def market_index(quotes: DataFrame, daily_news: DataFrame) -> DataFrame:
    """A price index of the whole market, chained from day to day over the assets that both days have.

    Returns are weighted by the market value at the previous close. The level starts at 100. Windows
    run over one row per date.
    """
    priced = quotes.where((F.col("price_usd") > 0) & F.col("timestamp").isNotNull())
    closes = priced.groupBy("coin_id", utc_date(F.col("timestamp")).alias("calc_date")).agg(
        F.max_by("price_usd", "timestamp").alias("close"), F.max_by("market_cap", "timestamp").alias("cap"))
    by_date = Window.orderBy("calc_date")
    dates = closes.select("calc_date").distinct().withColumn("next_date", F.lead("calc_date").over(by_date))
    before = closes.where("cap > 0").join(dates, "calc_date").select(
        "coin_id", F.col("next_date").alias("calc_date"), F.col("close").alias("prev_close"), "cap")
    returns = closes.select("coin_id", "calc_date", "close").join(before, ["coin_id", "calc_date"]).groupBy("calc_date").agg(
        F.count("*").alias("n_assets"),
        (F.sum((F.col("close") / F.col("prev_close") - 1) * F.col("cap")) / F.sum("cap")).alias("ret"))
    level = 100 * F.product(1 + F.coalesce("ret", F.lit(0.0))).over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    return dates.select("calc_date").join(returns, "calc_date", "left").join(daily_news, "calc_date", "left").select(
        "calc_date", F.coalesce("n_assets", F.lit(0)).cast("long").alias("n_assets"), "ret", level.alias("level"),
        F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"), F.coalesce("news_volume", F.lit(0)).cast("long").alias("news_volume"))


def backtest(quotes: DataFrame, scored: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Day by day, holding assets with good news the day before and shorting those with bad, beside holding all.

    An asset is bought and sold at the first price of a day. Windows over one row per asset and day, or per day.
    """
    day = utc_date(F.col("timestamp"))
    opens = quotes.where((F.col("price_usd") > 0) & F.col("timestamp").isNotNull()).groupBy("coin_id", day.alias("calc_date")).agg(
        F.min_by("price_usd", "timestamp").alias("open"))
    following = F.lead("open").over(Window.partitionBy("coin_id").orderBy("calc_date"))
    returns = opens.withColumn("ret", following / F.col("open") - 1).where("ret IS NOT NULL")
    tone = asset_news_sentiment(scored, asset_ids).select(
        "coin_id", F.date_add("calc_date", 1).alias("calc_date"), F.signum("avg_sentiment").alias("position"))
    held, position = returns.join(tone, ["coin_id", "calc_date"], "left"), F.col("position")
    days = held.groupBy("calc_date").agg(
        F.count_if(position > 0).alias("n_long"), F.count_if(position < 0).alias("n_short"),
        F.coalesce(F.avg(F.when(position != 0, position * F.col("ret"))), F.lit(0.0)).alias("ret"), F.avg("ret").alias("hold_ret"))
    so_far = Window.orderBy("calc_date").rowsBetween(Window.unboundedPreceding, 0)
    grown = days.withColumn("equity", F.product(1 + F.col("ret")).over(so_far)).withColumn(
        "hold_equity", F.product(1 + F.col("hold_ret")).over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("equity").over(so_far))
    return grown.withColumn("drawdown", F.col("equity") / peak - 1)


def hourly_panel(quotes: DataFrame, scored: DataFrame, asset_ids: DataFrame, hours: int = 24) -> DataFrame:
    """One row per asset and hour from its first quote to its last, with prices carried forward and recent news.

    Quotes and headlines are reduced to one row per asset and hour first; windows then run over an
    asset's hours, which the calendar bounds.
    """
    valid = quotes.where((F.col("price_usd") > 0) & F.col("timestamp").isNotNull())
    last = valid.groupBy("coin_id", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.max_by(F.struct("timestamp", "price_usd"), "timestamp").alias("quote"))
    every = last.groupBy("coin_id").agg(F.explode(F.sequence(F.min("hour"), F.max("hour"), F.expr(HOUR))).alias("hour"))
    in_order = Window.partitionBy("coin_id").orderBy("hour")
    filled = every.join(last, ["coin_id", "hour"], "left").withColumn(
        "quote", F.last("quote", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    price = F.col("price_usd")
    age = (F.unix_micros(F.col("hour") + F.expr(HOUR)) - F.unix_micros("quote.timestamp")) / F.lit(60e6)
    prices = filled.select("coin_id", "hour", "quote.price_usd", age.alias("age_minutes")).withColumn("step", price / F.lag(price).over(in_order) - 1)
    recent = in_order.rowsBetween(1 - hours, 0)
    prices = prices.select(
        "coin_id", "hour", "price_usd", "age_minutes", (price / F.lag(price, hours).over(in_order) - 1).alias("ret_24h"),
        (F.lead(price, hours).over(in_order) / price - 1).alias("next_24h"),
        F.when(F.count("step").over(recent) == hours, F.stddev_samp("step").over(recent)).alias("volatility"))

    # Hours with news only, such as those before an asset's first quote, take part until the sums are made.
    news = mentions(scored, asset_ids).groupBy("coin_id", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("n"), F.sum(F.col("sentiment_score").cast("double")).alias("score"))
    day = Window.partitionBy("coin_id").orderBy(F.unix_seconds("hour")).rangeBetween(-3600 * (hours - 1), 0)
    n = F.coalesce(F.sum("n").over(day), F.lit(0))
    both = prices.join(news, ["coin_id", "hour"], "full").withColumn("n_news", n).withColumn(
        "avg_sentiment", F.when(n > 0, F.sum("score").over(day) / n).otherwise(0.0))
    return both.where("price_usd IS NOT NULL").drop("n", "score")
