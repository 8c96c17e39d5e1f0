"""Quote history: deduplication and per-day market aggregates.

Deduplication keeps, per (coin_id, timestamp), the row with the latest ingestion. It is a
``max`` over a struct whose leading fields are the ordering keys, which Spark aggregates
partially on the map side: re-delivered polls and stale retries collapse before the
shuffle, and a hot asset only adds rows to its own keys' partial states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import epoch_seconds_to_ts, utc_date

QUOTE_VALUES = ("price_usd", "market_cap", "volume_24h")


def _packed_order(df: DataFrame, order: list[str]):
    """A single DECIMAL(38,0) that orders like (timestamp, bigint), or None for other orderings.

    Microseconds (16 digits) times 10^20 plus the bigint shifted to be non-negative
    (at most 20 digits) fits in 38 digits. A fixed-width key lets Spark use hash-based
    partial aggregation instead of sorting every row.
    """
    types = dict(df.dtypes)
    if len(order) != 2 or types.get(order[0]) != "timestamp" or types.get(order[1]) != "bigint":
        return None
    scale = F.expr("CAST(100000000000000000000 AS DECIMAL(38,0))")
    shift = F.expr("CAST(9223372036854775808 AS DECIMAL(38,0))")
    return (F.unix_micros(order[0]).cast("decimal(38,0)") * scale
            + (F.col(order[1]).cast("decimal(38,0)") + shift))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    NULL keys form their own group. Rows that tie on the whole order tuple are copies,
    so any of them is the survivor. The aggregate is associative and computed partially
    before the shuffle: with a (timestamp, bigint) ordering as a hash aggregate over a
    packed key, otherwise as a max over a struct led by the ordering columns.
    """
    packed = _packed_order(df, order)
    if packed is not None:
        keyed = df.withColumn("_order", packed)
        agg = keyed.groupBy(*keys).agg(*[F.max_by(c, "_order").alias(c) for c in order + values])
        return agg.select(*keys, *order, *values)
    winner = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + values])


def usd_ticks(ticks: DataFrame) -> DataFrame:
    """USD rows of the flattened quote history in silver column names."""
    return ticks.where(F.col("vs_currency") == "usd").select(
        "coin_id",
        F.col("price").alias("price_usd"),
        "market_cap",
        "volume_24h",
        epoch_seconds_to_ts(F.col("last_updated_at")).alias("timestamp"),
        "poll_id",
        "ingested_at",
    )


def dedupe_quotes(ticks: DataFrame) -> DataFrame:
    """One quote per (coin_id, timestamp), the latest ingested_at then greatest poll_id winning."""
    rows = latest_per_key(usd_ticks(ticks), ["coin_id", "timestamp"], ["ingested_at", "poll_id"], list(QUOTE_VALUES))
    return rows.select("coin_id", *QUOTE_VALUES, "timestamp", "poll_id", "ingested_at")


def daily_market(quotes: DataFrame) -> DataFrame:
    """Per UTC date and asset: unrounded mean price, peak 24-hour volume and quote count."""
    return (
        quotes.withColumn("calc_date", utc_date(F.col("timestamp")))
        .groupBy("calc_date", "coin_id")
        .agg(
            F.avg("price_usd").alias("avg_price"),
            F.max("volume_24h").alias("peak_volume"),
            F.count("*").alias("n_quotes"),
        )
    )


def distinct_assets(quotes: DataFrame) -> DataFrame:
    """One row: the number of distinct assets and their sorted, comma-joined list.

    The distinct asset ids are bounded by the asset universe, not by the data volume.
    """
    ids = quotes.select("coin_id").where(F.col("coin_id").isNotNull()).distinct()
    return ids.agg(
        F.count("*").alias("n_assets"),
        F.array_join(F.array_sort(F.collect_list("coin_id")), ", ").alias("asset_list"),
    )


def merge_latest(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Upsert semantics: a batch row replaces a stored row when its order tuple is greater."""
    cols = keys + order + values
    return latest_per_key(stored.select(*cols).unionByName(batch.select(*cols)), keys, order, values).select(*cols)
