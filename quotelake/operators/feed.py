"""Accounts of the price feed: outages, and what became of every polled quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import json as J
from quotelake.functions.times import epoch_seconds_to_ts, utc_date, utc_hour
from quotelake.operators import polls as P
from quotelake.session import cut_lineage


def outages(polls: DataFrame) -> DataFrame:
    """Longest runs of polls without usable data, in order of ``ingested_at`` and ``poll_id``.

    Polls between two usable ones have the same usable poll next, which names their outage. It is
    looked for inside each hour; only one row per hour is then put in order to find it in later
    hours. An outage may last over any number of hours, and is added up in parts.
    """
    rows = cut_lineage(P.with_snapshot(polls).select(
        F.struct("ingested_at", "poll_id").alias("poll"), F.col("snapshot").isNotNull().alias("usable"),
        (F.col("status") >= 400).alias("http_error"), utc_hour(F.col("ingested_at")).alias("hour")))
    recovery = F.when(F.col("usable"), F.col("poll"))
    backwards = Window.partitionBy("hour").orderBy(F.desc("poll")).rowsBetween(Window.unboundedPreceding, 0)
    later_hours = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("hour").agg(F.min(recovery).alias("first")).select(
        "hour", F.last("first", ignorenulls=True).over(later_hours).alias("later"))
    runs = (
        rows.withColumn("next", F.last(recovery, ignorenulls=True).over(backwards)).where("NOT usable").join(hours, "hour")
        .groupBy(F.coalesce("next", "later").alias("next"))
        .agg(F.min("poll").alias("first"), F.count("*").alias("n_polls"), F.count_if("http_error").alias("n_http_error"))
    )
    minutes = (F.unix_micros("next.ingested_at") - F.unix_micros("first.ingested_at")) / F.lit(60e6)
    return runs.select(F.col("first.poll_id").alias("first_poll_id"), F.col("first.ingested_at").alias("started_at"),
                       F.col("next.ingested_at").alias("recovered_at"), minutes.alias("minutes"), "n_polls", "n_http_error")


def reconcile(polls: DataFrame) -> DataFrame:
    """Per UTC day of receipt: polls, entries and what became of them on the way to the silver quotes.

    Superseded and surviving quotes are counted from the quotes themselves, not as a remainder, so
    the counts of a day add up only if nothing was lost or counted twice.
    """
    day, snapshot = utc_date(F.col("ingested_at")), F.col("snapshot")
    in_usd = F.array_contains(F.split("vs_currency", ","), "usd")
    assets = F.when(in_usd, F.map_filter(snapshot, lambda k, v: ~k.startswith("_")))
    received = P.with_snapshot(polls).select(day.alias("day"), "snapshot", in_usd.alias("usd"), assets.alias("assets")).groupBy("day").agg(
        F.count("*").alias("n_polls"), F.count_if(snapshot.isNull()).alias("n_unusable"),
        F.count_if(snapshot.isNotNull() & ~F.col("usd")).alias("n_no_usd"), F.sum(F.size("assets")).alias("n_entries"),
        F.sum(F.size(F.map_filter("assets", lambda k, v: J.json_kind(v) != "object"))).alias("n_no_quote"))

    entries = P.object_entries(P.quotes_currency(polls, "usd").select("poll_id", "ingested_at", "snapshot"))
    quotes = entries.select("coin_id", epoch_seconds_to_ts(J.number_field(F.col("entry"), "last_updated_at", "bigint")).alias("timestamp"),
                            day.alias("day"), F.struct("ingested_at", "poll_id").alias("arrival"))
    # All quotes of an asset and time that came on one day are one row before their winner is found.
    key = Window.partitionBy("coin_id", "timestamp")
    by_day = quotes.groupBy("coin_id", "timestamp", "day").agg(F.count("*").alias("n"), F.max("arrival").alias("arrival"))
    survives = (F.col("arrival") == F.max("arrival").over(key)).cast("long")
    fate = by_day.withColumn("survives", survives).groupBy("day").agg(
        F.sum(F.col("n") - F.col("survives")).alias("n_superseded"), F.sum("survives").alias("n_silver"))
    counts = ("n_entries", "n_no_quote", "n_superseded", "n_silver")
    return received.join(fate, "day", "left").select(
        "day", "n_polls", "n_unusable", "n_no_usd", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def trace_metrics(polls: DataFrame, harvested: DataFrame) -> DataFrame:
    """For each gold row the polls behind its quotes, the polls whose quotes were replaced, and the pages behind its news."""
    entries = P.object_entries(P.quotes_currency(polls, "usd").select("poll_id", "ingested_at", "snapshot"))
    quotes = entries.select("coin_id", "poll_id", epoch_seconds_to_ts(J.number_field(F.col("entry"), "last_updated_at", "bigint")).alias("timestamp"),
                            F.struct("ingested_at", "poll_id").alias("arrival"))
    survives = F.col("arrival") == F.max("arrival").over(Window.partitionBy("coin_id", "timestamp"))

    def ids(of) -> F.Column:
        return F.sort_array(F.collect_set(of))

    rows = quotes.withColumn("survives", survives).groupBy(utc_date(F.col("timestamp")).alias("calc_date"), "coin_id").agg(
        ids(F.when(F.col("survives"), F.col("poll_id"))).alias("poll_ids"),
        ids(F.when(~F.col("survives"), F.col("poll_id"))).alias("superseded_poll_ids"))
    pages = harvested.groupBy(F.col("ingest_date").alias("calc_date")).agg(ids("page_id").alias("page_ids"))
    return rows.join(pages, "calc_date", "left").withColumn("page_ids", F.coalesce("page_ids", F.array().cast("array<long>")))
