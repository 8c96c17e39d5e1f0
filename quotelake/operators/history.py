"""What the gold metrics were at earlier times, from the arrival times of the rows behind them.

A quote's value counts from the period in which it arrived until the one in which a later arrival
replaced it. A day's metrics can therefore only change in periods in which a row for that day
arrived, which are few. Each row is spread over these periods of its own day alone, and all
states of all days come out of one aggregation instead of one run of the metrics per period.

A period is anything orderable that grows with the arrival time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.times import utc_date
from quotelake.operators import headlines as H
from quotelake.operators import metrics as M
from quotelake.operators import quotes as Q
from quotelake.operators.polarity import Scorer

GOLD_VALUES = M.GOLD_COLUMNS[2:]


def quote_periods(ticks: DataFrame, period: Column) -> DataFrame:
    """Quotes with ``since`` and ``until``: a value counts from one period up to, but not in, the other (NULL: to date)."""
    rows = Q.usd_ticks(ticks).withColumn("since", period)
    latest = Q.latest_per_key(rows, ["coin_id", "timestamp", "since"], ["ingested_at", "poll_id"], list(Q.QUOTE_VALUES))
    following = F.lead("since").over(Window.partitionBy("coin_id", "timestamp").orderBy("since"))
    return latest.withColumn("until", following)


def headline_periods(records: DataFrame, scorer: Scorer, period: Column) -> DataFrame:
    """Scored headlines of known time with ``since``, the period in which each (title, timestamp) first arrived."""
    rows = H.with_timestamp(records).where(F.col("timestamp").isNotNull()).withColumn("since", period)
    first = rows.groupBy("title", "timestamp").agg(F.min("since").alias("since"))
    return scorer.score(first).withColumn("until", F.lit(None).cast(first.schema["since"].dataType))


def metrics_by_period(quotes: DataFrame, headlines: DataFrame) -> DataFrame:
    """Gold rows with ``period``: the state of every day after each period in which a row for it arrived."""
    def dated(df: DataFrame) -> DataFrame:
        return df.withColumn("_day", utc_date(F.col("timestamp")))

    quotes, headlines = dated(quotes), dated(headlines)
    arrivals = quotes.select("_day", "since").unionByName(headlines.select("_day", "since"))
    changes = arrivals.groupBy("_day").agg(F.collect_set("since").alias("_periods"))

    def spread(df: DataFrame) -> DataFrame:
        beside = df.join(changes.withColumnRenamed("_day", "_other"), F.col("_day").eqNullSafe(F.col("_other")))
        valid = F.filter("_periods", lambda p: (p >= F.col("since")) & F.coalesce(p < F.col("until"), F.lit(True)))
        return beside.withColumn("period", F.explode(valid))

    return M.gold_metrics(spread(quotes), spread(headlines), also=("period",))


def known_when_day_ended(ticks: DataFrame, records: DataFrame, scorer: Scorer) -> DataFrame:
    """Gold rows of known date beside the values that could be known at the midnight that ended the date.

    Columns known_price, known_volume, known_sentiment and known_news are NULL for an asset without
    a quote by then; ``revised`` tells whether any of them differs from today's value.
    """
    day = utc_date(F.col("timestamp"))
    midnight = (F.unix_date(day).cast("long") + 1) * F.lit(86_400_000_000)
    late_quote = F.unix_micros("ingested_at") >= midnight
    late_record = F.coalesce(F.col("ingest_date") > day, F.lit(True))
    quotes = quote_periods(ticks.where("last_updated_at IS NOT NULL"), late_quote)
    rows = metrics_by_period(quotes, headline_periods(records, scorer, late_record))
    values = F.struct(*GOLD_VALUES)
    both = rows.groupBy("calc_date", "coin_id").agg(
        F.max_by(values, "period").alias("now"), F.max_by(values, F.when(~F.col("period"), 0)).alias("known"))
    names = ("known_price", "known_volume", "known_sentiment", "known_news")
    return both.select("calc_date", "coin_id", "now.*", *[F.col(f"known.{v}").alias(k) for v, k in zip(GOLD_VALUES, names)],
                       (~F.col("now").eqNullSafe(F.col("known"))).alias("revised"))


def value_runs(states: DataFrame, versions: list[date]) -> DataFrame:
    """Longest runs of versions in which a gold row keeps all its values.

    ``states`` are gold rows by ``period``; ``versions`` lists all periods that were published.
    """
    order = Window.partitionBy("calc_date", "coin_id").orderBy("period")
    values = F.struct(*GOLD_VALUES)
    same = values.eqNullSafe(F.lag(values).over(order)) & F.lag("period").over(order).isNotNull()
    runs = states.withColumn("same", same).where("NOT same").withColumn("next", F.lead("period").over(order))
    # The version before each one, by name; a row that never changes again counts to the newest.
    before = F.create_map(*[F.lit(v) for pair in zip(versions[1:], versions) for v in pair]) if versions[1:] else F.lit(None)
    last = F.when(F.col("next").isNull(), F.lit(versions[-1])).otherwise(F.try_element_at(before, "next")) if versions[1:] else F.lit(versions[0])
    return runs.select(*M.GOLD_COLUMNS, F.col("period").alias("first_version"), last.alias("last_version"))
