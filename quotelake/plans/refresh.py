"""End-to-end refresh: raw polls and pages through bronze and silver to gold, resumable.

Stages run in order and hand over through files, as a lake does:

1. ``land_quotes``: usable polls appended to bronze quotes by ingest date;
2. ``land_news``: harvested headline records appended to bronze news by ingest date;
3. ``silver_quotes``: bronze quotes of USD polls to the deduplicated quote table;
4. ``silver_news``: bronze news to the scored, deduplicated headline table;
5. ``gold``: the daily metrics, as Parquet and a CSV copy.

After a stage's output is committed, a marker is written under ``_progress/<run number>``.
A run that was stopped resumes after its last marked stage; once a run has finished, the next
one starts afresh and takes in what has arrived since.
Landing is idempotent by key (poll_id; page_id and position), so a run stopped in the
middle of a landing write lands nothing twice when restarted. Silver and gold are
replaced whole by Spark's committer and only count as final once their marker exists.
A failing stage raises, which stops every later stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas
from quotelake.functions import json as J
from quotelake.operators import headlines as H
from quotelake.operators import metrics as M
from quotelake.operators import polls as P
from quotelake.operators import quotes as Q
from quotelake.operators.feed import trace_metrics
from quotelake.operators.polarity import Scorer
from quotelake.plans.gold import publish_gold
from quotelake.plans.ingest import land_headline_records, land_polls
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import bronze, sinks, tables

STAGES = ("land_quotes", "land_news", "silver_quotes", "silver_news", "gold")


class StopRequested(RuntimeError):
    """Raised to stop a refresh at a chosen point (used to exercise restarts)."""


class LakeRefresh:
    """One lake folder and the stages that refresh it."""

    def __init__(self, spark: SparkSession, lake_dir: str, tag: str = "h3", min_length: int = 15,
                 source: str = "news_page"):
        self.spark = spark
        self.lake = lake_dir.rstrip("/")
        self.tag, self.min_length, self.source = tag, min_length, source
        self.number = 0

    # Folder layout of the lake.
    @property
    def bronze_quotes(self) -> str:
        return f"{self.lake}/bronze/market"

    @property
    def bronze_news(self) -> str:
        return f"{self.lake}/bronze/news"

    @property
    def silver_quotes(self) -> str:
        return f"{self.lake}/silver/market"

    @property
    def silver_news(self) -> str:
        return f"{self.lake}/silver/news"

    @property
    def gold(self) -> str:
        return f"{self.lake}/gold"

    def _marker(self, stage: str, number: int | None = None) -> str:
        return f"{self.lake}/_progress/{self.number if number is None else number}/{stage}.done"

    def done(self, stage: str, number: int | None = None) -> bool:
        return sinks.path_exists(self.spark, self._marker(stage, number))

    def _open_run(self) -> int:
        """The number of the run that isn't finished: stopped partway, or new."""
        number = self.number
        while self.done(STAGES[-1], number):
            number += 1
        return number

    def _finish(self, stage: str) -> None:
        sinks.write_marker(self.spark, self._marker(stage), dt.datetime.now(dt.timezone.utc).isoformat())

    # Stages.
    def land_quotes(self, polls: DataFrame) -> None:
        land_polls(polls, self.bronze_quotes)

    def land_news(self, pages: DataFrame) -> None:
        land_headline_records(H.harvest(pages, self.tag, self.min_length, self.source), self.bronze_news)

    def build_silver_quotes(self, processed_at: dt.datetime) -> None:
        landed = bronze.read_landed_snapshots(self.spark, self.bronze_quotes) if sinks.path_exists(
            self.spark, self.bronze_quotes) else None
        if landed is None:
            return
        usd = landed.where(F.array_contains(F.split("vs_currency", ","), "usd")).withColumn(
            "snapshot", J.as_object(J.parse(F.col("payload")))
        )
        entries = P.object_entries(usd.select("poll_id", "ingested_at", "snapshot"))
        rows = entries.select("poll_id", "ingested_at", "coin_id", *P.quote_fields(F.col("entry"), "usd")).withColumnRenamed(
            "price", "price_usd")
        latest = Q.latest_per_key(rows, ["coin_id", "timestamp"], ["ingested_at", "poll_id"], list(Q.QUOTE_VALUES))
        out = latest.select("coin_id", *Q.QUOTE_VALUES, "timestamp", F.lit(processed_at).cast("timestamp").alias("processed_at"))
        sinks.replace_table(out, self.silver_quotes)

    def build_silver_news(self, lexicon: DataFrame, processed_at: dt.datetime) -> None:
        if not sinks.path_exists(self.spark, self.bronze_news):
            return
        records = H.with_timestamp(bronze.read_landed_headlines(self.spark, self.bronze_news))
        scored = Scorer(lexicon).score(H.dedupe_headlines(records))
        out = scored.select("source", "title", "timestamp", "sentiment_score",
                            F.lit(processed_at).cast("timestamp").alias("processed_at"))
        sinks.replace_table(out, self.silver_news)

    def _silver(self, path: str, schema: T.StructType) -> DataFrame:
        """A silver table; empty if nothing has ever been landed for it."""
        return self.spark.read.parquet(path) if sinks.path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def build_gold(self) -> None:
        quotes, news = self._silver(self.silver_quotes, schemas.SILVER_QUOTES), self._silver(self.silver_news, schemas.SILVER_HEADLINES)
        publish_gold(M.gold_metrics(quotes, news), self.gold)

    def run(self, polls: DataFrame, pages: DataFrame, lexicon: DataFrame,
            stop_after: str | None = None, crash_before_marker: str | None = None) -> DataFrame:
        """Finish the stopped run, or do a new one; returns the gold table.

        ``stop_after`` stops once that stage is recorded; ``crash_before_marker`` stops after
        that stage wrote its output but before recording it, as a crash would.
        """
        ensure_utc(self.spark)
        processed_at = dt.datetime.now(dt.timezone.utc)
        self.number = self._open_run()
        actions = {
            "land_quotes": lambda: self.land_quotes(polls),
            "land_news": lambda: self.land_news(pages),
            "silver_quotes": lambda: self.build_silver_quotes(processed_at),
            "silver_news": lambda: self.build_silver_news(lexicon, processed_at),
            "gold": self.build_gold,
        }
        for stage in STAGES:
            if self.done(stage):
                continue
            actions[stage]()
            if stage == crash_before_marker:
                raise StopRequested(f"stopped inside {stage}")
            self._finish(stage)
            if stage == stop_after:
                raise StopRequested(f"stopped after {stage}")
        return self.final_gold()

    def final_gold(self) -> DataFrame:
        if not self.done("gold"):
            raise RuntimeError("the gold table is not final yet")
        return self.spark.read.parquet(f"{self.gold}/daily_metrics")


def _inputs(spark: SparkSession, data_dir: str):
    return tables.price_polls(spark, data_dir), tables.news_pages(spark, data_dir), tables.lexicon(spark, data_dir)


def refresh_all(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Raw polls and pages through bronze and silver to the gold daily metrics in one run."""
    lake = LakeRefresh(spark, lake_dir or run_dir(spark, "lake"))
    return M.presentation_order(lake.run(*_inputs(spark, data_dir)))


def restart_refresh_after_stop(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stops the refresh partway twice, resumes it, then reruns it after completion.

    The first run dies inside the news landing (records written, progress not recorded);
    the second stops after silver quotes; the third finishes; the fourth is a new run over the same input.
    """
    lake = LakeRefresh(spark, lake_dir or run_dir(spark, "lake"))
    inputs = _inputs(spark, data_dir)
    for stop in ({"crash_before_marker": "land_news"}, {"stop_after": "silver_quotes"}):
        try:
            lake.run(*inputs, **stop)
        except StopRequested:
            pass
    lake.run(*inputs)
    return M.presentation_order(lake.run(*inputs))


def refresh_after_new_arrivals(spark: SparkSession, data_dir: str, cut: str = "2025-04-01 00:00:00", lake_dir: str | None = None) -> DataFrame:
    """Refreshes a lake with what arrived before ``cut`` (UTC), then again with all; tells which gold rows that added or revised."""
    ensure_utc(spark)
    lake = LakeRefresh(spark, lake_dir or run_dir(spark, "lake"))
    polls, pages, lexicon = _inputs(spark, data_dir)
    until = F.to_utc_timestamp(F.lit(cut), "UTC")
    first = lake.run(polls.where(F.col("ingested_at") < until), pages.where(F.col("fetched_at") < until), lexicon)
    # The second run replaces the gold table, so the first one's rows are kept beside it.
    sinks.replace_table(first, f"{lake.lake}/gold_before")
    key, values = F.struct("calc_date", "coin_id"), F.struct(*M.GOLD_COLUMNS[2:])
    before = spark.read.parquet(f"{lake.lake}/gold_before").select(key.alias("key"), values.alias("before"))
    after = lake.run(polls, pages, lexicon).withColumn("key", key)
    change = F.when(F.col("before").isNull(), "added").when(values.eqNullSafe(F.col("before")), "unchanged").otherwise("revised")
    return after.join(before, after["key"].eqNullSafe(before["key"]), "left").select(*M.GOLD_COLUMNS, change.alias("change"))


def trace_metrics_to_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price polls and news pages behind every gold row of a refresh."""
    polls, pages, _ = _inputs(spark, data_dir)
    return trace_metrics(polls, H.harvest(pages))
