"""Price alarms kept current while polls arrive.

An asset's first quote is its first base. The next quote that strays from the base by the
threshold raises an alarm and becomes the new base. Every base is stored, so a late poll only
needs the last base before its day: what follows is worked out again from there, for the assets
it quotes, and published as one new version of the list.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.times import utc_date
from quotelake.session import ensure_utc, run_dir
from quotelake.sources.versions import VersionedTable
from quotelake.streaming.runner import drain, read_stream
from quotelake.streaming.silver import latest_quotes, poll_quotes

BASES = "coin_id string, at long, price_usd double, base_at long, base_price double, change double"


def follow_bases(quotes: DataFrame, threshold: float) -> DataFrame:
    """The bases among (coin_id, at, price_usd, known), one asset's quotes in the order of ``at``.

    An asset's first row is a base without predecessor; if it is ``known``, it only starts the
    search and isn't returned. An asset has one quote per time at most, so the clock bounds what a
    task reads for it, and the task holds one batch of rows at a time.
    """
    import pyarrow as pa

    def scan(batches):
        asset = base_at = base = None
        for b in batches:
            found = []
            for coin, at, price, known in zip(*(b.column(c).to_pylist() for c in ("coin_id", "at", "price_usd", "known"))):
                if coin != asset:
                    if not known:
                        found.append((coin, at, price, None, None, None))
                elif abs(price / base - 1) >= threshold:
                    found.append((coin, at, price, base_at, base, price / base - 1))
                else:
                    continue
                asset, base_at, base = coin, at, price
            types = (pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.float64())
            columns = zip(*found) if found else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["coin_id", "at", "price_usd", "base_at", "base_price", "change"])

    ordered = quotes.select("coin_id", "at", "price_usd", "known").repartition("coin_id").sortWithinPartitions("coin_id", "at")
    return ordered.mapInArrow(scan, BASES)


def stream_price_alarms(spark: SparkSession, data_dir: str, lake_dir: str | None = None,
                        max_files: int | None = None, threshold: float = 0.05) -> DataFrame:
    """One row per alarm: an asset has moved by ``threshold`` since its last alarm, or since its first quote."""
    ensure_utc(spark)
    lake = lake_dir or run_dir(spark, "stream")
    silver = VersionedTable(spark, f"{lake}/silver/market", "quote_date")
    bases = VersionedTable(spark, f"{lake}/gold/price_bases", "day")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = latest_quotes(poll_quotes(batch).where("timestamp IS NOT NULL")).persist()
        days = silver.merge(arrived, latest_quotes)
        if days:
            since, until = min(days), silver.read().agg(F.max("quote_date")).first()[0]
            touched = arrived.groupBy("coin_id").agg(F.min("quote_date").alias("since"))
            quotes = silver.read().where((F.col("quote_date") >= F.lit(since)) & (F.col("price_usd") > 0)).join(touched, "coin_id").where(
                "quote_date >= since").select("coin_id", F.unix_micros("timestamp").alias("at"), "price_usd", F.lit(False).alias("known"))
            if bases.exists():
                stored = bases.read().join(touched, "coin_id", "left")
                last = stored.where("day < since").groupBy("coin_id").agg(F.max(F.struct("at", "price_usd")).alias("base"))
                quotes = quotes.unionByName(last.select("coin_id", "base.*", F.lit(True).alias("known")))
            new = follow_bases(quotes, threshold).withColumn("day", utc_date(F.timestamp_micros("at")))
            if bases.exists():
                stays = stored.where((F.col("day") >= F.lit(since)) & (F.col("since").isNull() | (F.col("day") < F.col("since"))))
                new = new.unionByName(stays.drop("since"))
            bases.replace_days(new, [since + timedelta(i) for i in range((until - since).days + 1)])
        arrived.unpersist()

    drain(read_stream(spark, f"{data_dir}/price_polls.parquet", schemas.PRICE_POLLS, max_files), on_batch, f"{lake}/_checkpoints/alarms")
    found = bases.read() if bases.exists() else spark.createDataFrame([], BASES)
    return found.where("base_at IS NOT NULL").select(
        "coin_id", F.timestamp_micros("at").alias("raised_at"), "price_usd",
        F.timestamp_micros("base_at").alias("base_at"), "base_price", "change")
