"""Streaming gold: daily metrics kept current while quotes and headlines arrive.

Quote rows and headline records arrive as one unioned stream. Each micro-batch merges
its quotes and headlines into the silver tables, then recomputes the gold rows of only
the dates it touched (a late row updates its own date) and publishes them as a new version
of the gold table. Readers see the old version or the new one, never a part or a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.times import epoch_seconds_to_ts
from quotelake.operators import headlines as H
from quotelake.operators import metrics as M
from quotelake.operators.polarity import Scorer
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import tables
from quotelake.sources.versions import VersionedTable
from quotelake.streaming.runner import drain, read_stream
from quotelake.streaming.silver import QUOTE_COLUMNS, first_source, latest_quotes

EVENT_COLUMNS = [
    ("kind", "string"), ("coin_id", "string"), ("price_usd", "double"), ("market_cap", "double"),
    ("volume_24h", "double"), ("last_updated_at", "bigint"), ("ingested_at", "timestamp"), ("poll_id", "bigint"),
    ("source", "string"), ("title", "string"), ("scraped_at", "string"),
]


def _as_events(df: DataFrame, kind: str, mapping: dict[str, str]) -> DataFrame:
    cols = []
    for name, dtype in EVENT_COLUMNS:
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name in mapping:
            cols.append(F.col(mapping[name]).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def quote_events(ticks: DataFrame) -> DataFrame:
    usd = ticks.where(F.col("vs_currency") == "usd")
    return _as_events(usd, "quote", {c: c for c in ("coin_id", "market_cap", "volume_24h", "last_updated_at",
                                                     "ingested_at", "poll_id")} | {"price_usd": "price"})


def headline_events(records: DataFrame) -> DataFrame:
    return _as_events(records, "headline", {"source": "source", "title": "title", "scraped_at": "scraped_at"})


def stream_daily_metrics(spark: SparkSession, data_dir: str, lake_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    ensure_utc(spark)
    lake = lake_dir or run_dir(spark, "stream")
    quotes = VersionedTable(spark, f"{lake}/silver/market", "quote_date")
    news = VersionedTable(spark, f"{lake}/silver/news", "scrape_date")
    gold = VersionedTable(spark, f"{lake}/gold/daily_metrics", "calc_date")
    scorer = Scorer(tables.lexicon(spark, data_dir))

    def scored(rows: DataFrame) -> DataFrame:
        return scorer.score(first_source(rows))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        q_rows = batch.where(F.col("kind") == "quote").select(
            "coin_id", "price_usd", "market_cap", "volume_24h",
            epoch_seconds_to_ts(F.col("last_updated_at")).alias("timestamp"), "ingested_at", "poll_id",
        ).select(*QUOTE_COLUMNS)
        h_rows = H.with_timestamp(batch.where(F.col("kind") == "headline").select("source", "title", "scraped_at"))
        touched = {*quotes.merge(latest_quotes(q_rows), latest_quotes), *news.merge(scored(h_rows), scored)}
        if touched and quotes.exists():
            headlines = news.read(days=touched) if news.exists() else scored(h_rows)
            gold.replace_days(M.gold_metrics(quotes.read(days=touched), headlines), touched)
        batch.unpersist()

    ticks = read_stream(spark, f"{data_dir}/quote_ticks.parquet", schemas.QUOTE_TICKS, max_files)
    heads = read_stream(spark, f"{data_dir}/raw_headlines.parquet", schemas.RAW_HEADLINES, max_files)
    stream = quote_events(ticks).unionByName(headline_events(heads))
    drain(stream, on_batch, f"{lake}/_checkpoints/gold")
    return gold.read().select(*M.GOLD_COLUMNS)
