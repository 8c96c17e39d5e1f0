"""News analytics over scored headlines, alone or beside quotes.

Asset mentions join headline tokens to the asset universe (bounded by the number of
listed assets, so adaptive execution broadcasts it). As-of lookups never pair a headline
with every quote of its window: headlines and quotes are interleaved in one sorted
stream per (asset, day) and the nearest quote is carried along with a window function;
only the previous or next day's boundary quote is joined in for lookups that cross
midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.text import mention_tokens, word_tokens
from quotelake.functions.times import utc_date
from quotelake.operators.metrics import exact_mean_rounded
from quotelake.session import cut_lineage

DAY_MICROS = 86_400_000_000


def timed(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("timestamp").isNotNull()).withColumn("calc_date", utc_date(F.col("timestamp")))


def source_sentiment_daily(scored: DataFrame) -> DataFrame:
    return timed(scored).groupBy("source", "calc_date").agg(
        F.count("*").alias("n_headlines"),
        F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment"),
        F.count_if(F.col("sentiment_score") > 0).alias("n_positive"),
        F.count_if(F.col("sentiment_score") < 0).alias("n_negative"),
    )


def news_days_without_quotes(scored: DataFrame, quotes: DataFrame) -> DataFrame:
    """Dates with headlines but no quote at all (the gold join drops them)."""
    quote_days = quotes.where(F.col("timestamp").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("calc_date")
    ).distinct()
    news = timed(scored).join(quote_days, "calc_date", "left_anti")
    return news.groupBy("calc_date").agg(
        F.count("*").alias("news_count"), F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment")
    )


def asset_names(asset_ids: DataFrame) -> DataFrame:
    """(coin_id, name): an asset's name is its id up to the first '-'."""
    return asset_ids.select("coin_id").where(F.col("coin_id").isNotNull()).distinct().withColumn(
        "name", F.substring_index(F.col("coin_id"), "-", 1)
    )


def mentions(scored: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """One row per timed headline and asset it mentions (a name equal to one of its tokens)."""
    heads = timed(scored).where(F.col("title").isNotNull())
    toks = heads.select("*", F.explode(F.array_distinct(mention_tokens(F.col("title")))).alias("name"))
    return toks.join(asset_names(asset_ids), "name").drop("name")


def asset_news_sentiment(scored: DataFrame, asset_ids: DataFrame) -> DataFrame:
    return mentions(scored, asset_ids).groupBy("coin_id", "calc_date").agg(
        F.count("*").alias("n_mentions"),
        F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment"),
    )


def per_asset_gold(quotes: DataFrame, scored: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Gold rows whose sentiment comes only from headlines that mention the asset."""
    market = (
        quotes.withColumn("calc_date", utc_date(F.col("timestamp")))
        .groupBy("calc_date", "coin_id")
        .agg(exact_mean_rounded("price_usd", 2).alias("price_usd"), F.max("volume_24h").alias("peak_volume"))
    )
    news = mentions(scored, asset_ids).groupBy("coin_id", "calc_date").agg(
        exact_mean_rounded("sentiment_score", 4).alias("sentiment_index"), F.count("*").alias("news_count")
    )
    joined = market.join(news, ["calc_date", "coin_id"], "left")
    return joined.select(
        "calc_date", "coin_id", "price_usd", "peak_volume",
        F.coalesce("sentiment_index", F.lit(0.0)).alias("sentiment_index"),
        F.coalesce("news_count", F.lit(0).cast("bigint")).alias("news_count"),
    )


def word_contributions(hits: DataFrame) -> DataFrame:
    """Per (calc_date, word): hit count, summed value and negated hits."""
    return hits.groupBy("calc_date", "word").agg(
        F.count("*").alias("n_hits"),
        F.sum("value").alias("total_value"),
        F.count_if("negated").alias("n_negated"),
    )


def top_terms(scored: DataFrame, lexicon: DataFrame, k: int = 10, min_len: int = 3) -> DataFrame:
    """The ``k`` most frequent non-lexicon tokens of each day's headlines."""
    heads = timed(scored).where(F.col("title").isNotNull())
    toks = heads.select("calc_date", F.explode(word_tokens(F.col("title"))).alias("token")).where(
        F.char_length("token") >= min_len
    )
    words = lexicon.select(F.col("word").alias("token")).distinct()
    counts = toks.join(words, "token", "left_anti").groupBy("calc_date", "token").agg(F.count("*").alias("n"))
    w = Window.partitionBy("calc_date").orderBy(F.col("n").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("calc_date", "rank", "token", "n")
    )


def sentiment_histogram(scored: DataFrame) -> DataFrame:
    """Headline counts per day in eight quarter-wide score bins (1.0 falls in the top bin)."""
    bin_low = F.least(F.floor(F.col("sentiment_score").cast("double") * 4), F.lit(3)) / F.lit(4.0)
    return timed(scored).groupBy("calc_date", bin_low.alias("bin_low")).agg(F.count("*").alias("n"))


def _as_of_before(events: DataFrame, quotes: DataFrame, max_micros: int) -> DataFrame:
    """For each event (coin_id, ts, ...) the latest quote at or before ts, at most ``max_micros`` older.

    ``max_micros`` must not exceed one day: the answer is either in the event's own UTC
    day (found by a window over the interleaved day stream) or the last quote of the
    previous day (joined per asset and day).
    """
    q = quotes.select("coin_id", F.col("timestamp").alias("q_ts"), F.col("price_usd").alias("q_price"))
    q = q.withColumn("calc_date", utc_date(F.col("q_ts")))
    ev = events.withColumn("calc_date", utc_date(F.col("ts")))
    ev_cols = [c for c in ev.columns if c not in ("coin_id", "calc_date")]
    stream = ev.select("coin_id", "calc_date", F.col("ts").alias("_t"), F.lit(1).alias("_kind"),
                       F.struct(*ev_cols).alias("_ev"), F.lit(None).cast("struct<q_ts:timestamp,q_price:double>").alias("_q"))
    stream = stream.unionByName(
        q.select("coin_id", "calc_date", F.col("q_ts").alias("_t"), F.lit(0).alias("_kind"),
                 F.lit(None).cast(stream.schema["_ev"].dataType).alias("_ev"), F.struct("q_ts", "q_price").alias("_q"))
    )
    w = Window.partitionBy("coin_id", "calc_date").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    same_day = stream.withColumn("_last", F.last("_q", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    prev_last = q.groupBy("coin_id", "calc_date").agg(F.max_by(F.struct("q_ts", "q_price"), "q_ts").alias("_prev"))
    prev_last = prev_last.select("coin_id", F.date_add("calc_date", 1).alias("calc_date"), "_prev")
    joined = same_day.join(prev_last, ["coin_id", "calc_date"], "left")
    best = F.coalesce(F.col("_last"), F.col("_prev"))
    within = (F.unix_micros(F.col("_ev.ts")) - F.unix_micros(best["q_ts"])) <= max_micros
    chosen = F.when(within, best)
    return joined.select("coin_id", "_ev.*", chosen["q_ts"].alias("quote_time"), chosen["q_price"].alias("price_usd"))


def _as_of_after(events: DataFrame, quotes: DataFrame, start_micros: int, end_micros: int) -> DataFrame:
    """For each event the earliest quote with time in [ts + start, ts + end] (end - start < one day)."""
    q = quotes.select("coin_id", F.col("timestamp").alias("q_ts"), F.col("price_usd").alias("q_price"))
    q = q.withColumn("calc_date", utc_date(F.col("q_ts")))
    ev = events.withColumn("_from", F.timestamp_micros(F.unix_micros("ts") + F.lit(start_micros)))
    ev = ev.withColumn("calc_date", utc_date(F.col("_from")))
    ev_cols = [c for c in ev.columns if c not in ("coin_id", "calc_date")]
    stream = ev.select("coin_id", "calc_date", F.col("_from").alias("_t"), F.lit(0).alias("_kind"),
                       F.struct(*ev_cols).alias("_ev"), F.lit(None).cast("struct<q_ts:timestamp,q_price:double>").alias("_q"))
    stream = stream.unionByName(
        q.select("coin_id", "calc_date", F.col("q_ts").alias("_t"), F.lit(1).alias("_kind"),
                 F.lit(None).cast(stream.schema["_ev"].dataType).alias("_ev"), F.struct("q_ts", "q_price").alias("_q"))
    )
    # Backwards in time, so that the nearest quote is carried along; looking ahead would read the rest of the day for every row.
    w = Window.partitionBy("coin_id", "calc_date").orderBy(F.desc("_t"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, 0)
    same_day = stream.withColumn("_next", F.last("_q", ignorenulls=True).over(w)).where(F.col("_kind") == 0)
    next_first = q.groupBy("coin_id", "calc_date").agg(F.min_by(F.struct("q_ts", "q_price"), "q_ts").alias("_nf"))
    next_first = next_first.select("coin_id", F.date_sub("calc_date", 1).alias("calc_date"), "_nf")
    joined = same_day.join(next_first, ["coin_id", "calc_date"], "left")
    best = F.coalesce(F.col("_next"), F.col("_nf"))
    within = (F.unix_micros(best["q_ts"]) - F.unix_micros(F.col("_ev.ts"))) <= end_micros
    chosen = F.when(within, best)
    return joined.select("coin_id", "_ev.*", chosen["q_ts"].alias("after_time"), chosen["q_price"].alias("after_price")).drop("_from")


def _priced(quotes: DataFrame) -> DataFrame:
    """The timed quotes with a price, stored because each lookup reads them twice."""
    priced = quotes.where(F.col("timestamp").isNotNull() & F.col("price_usd").isNotNull())
    return cut_lineage(priced.select("coin_id", "timestamp", "price_usd"))


def _asof_price(scored: DataFrame, priced: DataFrame, asset_ids: DataFrame) -> DataFrame:
    events = mentions(scored, asset_ids).select(
        "title", F.col("timestamp").alias("ts"), "coin_id", "sentiment_score"
    )
    res = _as_of_before(events, priced, DAY_MICROS)
    return res.select("title", "ts", "coin_id", "quote_time", "price_usd", "sentiment_score")


def asof_price(scored: DataFrame, quotes: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Each (headline, mentioned asset) with the asset's latest priced quote within 24 hours before it."""
    return _asof_price(scored, _priced(quotes), asset_ids)


def price_reaction(scored: DataFrame, quotes: DataFrame, asset_ids: DataFrame,
                   after_minutes: int = 60, until_minutes: int = 180) -> DataFrame:
    """As-of price at each mentioned headline and the first price 1 to 3 hours later."""
    priced = _priced(quotes)
    before = _asof_price(scored, priced, asset_ids)
    after = _as_of_after(before, priced, after_minutes * 60_000_000, until_minutes * 60_000_000)
    reaction = F.when(
        F.col("after_price").isNotNull() & (F.col("price_usd") > 0), F.col("after_price") / F.col("price_usd") - 1
    )
    return after.select("title", "ts", "coin_id", "price_usd", "after_time", "after_price",
                        reaction.alias("reaction"), "sentiment_score")


def hourly_sentiment_impulse(scored: DataFrame, quotes: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Per asset and UTC hour with a mention: mention count and mean sentiment beside the
    hour's closing price and the return to the next hour's close (NULL without a next-hour
    quote or with a non-positive close)."""
    from quotelake.functions.times import utc_hour
    from quotelake.operators.market import hourly_ohlc

    heard = mentions(scored, asset_ids).withColumn("hour", utc_hour(F.col("timestamp")))
    tone = heard.groupBy("coin_id", "hour").agg(
        F.count("*").alias("n_mentions"), F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment")
    )
    closes = hourly_ohlc(quotes).select("coin_id", "hour", "close")
    following = closes.select(
        "coin_id", (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("close").alias("next_close")
    )
    rows = tone.join(closes, ["coin_id", "hour"], "left").join(following, ["coin_id", "hour"], "left")
    ret = F.when(F.col("close") > 0, F.col("next_close") / F.col("close") - 1)
    return rows.select("coin_id", "hour", "n_mentions", "avg_sentiment", "close", "next_close",
                       ret.alias("ret_next_hour"))
