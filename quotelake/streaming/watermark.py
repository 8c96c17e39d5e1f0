"""Daily sentiment over streaming headlines with bounded state.

A watermark trails the latest scrape time seen by ``lateness``; a day's state is kept
only until the watermark passes the day's end, after which the day is closed and
records for it are dropped as too late. Re-landed copies are deduplicated within the
watermark. Each micro-batch's updated days are merged into a day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators import headlines as H
from quotelake.operators.polarity import Scorer
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import tables
from quotelake.sources.versions import VersionedTable
from quotelake.streaming.runner import read_stream


def windowed_sentiment(records: DataFrame, scorer: Scorer, lateness: str = "2 days") -> DataFrame:
    rows = H.with_timestamp(records).where(F.col("timestamp").isNotNull())
    rows = rows.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["title", "timestamp"])
    scored = scorer.score(rows)
    return scored.groupBy(F.window("timestamp", "1 day")).agg(
        F.sum(F.col("sentiment_score").cast("double")).alias("score_sum"), F.count("*").alias("news_volume")
    ).select(F.to_date(F.col("window.start")).alias("calc_date"), "score_sum", "news_volume")


def stream_sentiment_with_watermark(spark: SparkSession, data_dir: str, lake_dir: str | None = None,
                                    lateness: str = "2 days", max_files: int | None = None) -> DataFrame:
    ensure_utc(spark)
    lake = lake_dir or run_dir(spark, "stream")
    table = VersionedTable(spark, f"{lake}/gold/daily_sentiment_closed", "day")
    scorer = Scorer(tables.lexicon(spark, data_dir))

    def keep_latest(rows: DataFrame) -> DataFrame:
        # Update mode re-emits a day with its running totals, so the largest count is the newest.
        return rows.groupBy("calc_date").agg(F.max(F.struct("news_volume", "score_sum")).alias("_l")).select(
            "calc_date", "_l.score_sum", "_l.news_volume", F.col("calc_date").alias("day")
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(keep_latest(batch), keep_latest)

    stream = windowed_sentiment(read_stream(spark, f"{data_dir}/raw_headlines.parquet", schemas.RAW_HEADLINES,
                                            max_files), scorer, lateness)
    query = (stream.writeStream.outputMode("update").foreachBatch(on_batch)
             .option("checkpointLocation", f"{lake}/_checkpoints/watermark").trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read().select("calc_date", (F.col("score_sum") / F.col("news_volume")).alias("avg_sentiment"), "news_volume")
