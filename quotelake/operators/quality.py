"""Data-quality reports over raw polls, quote rows, headline records and bronze files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import json as J
from quotelake.functions.times import seconds_between, utc_date
from quotelake.operators.headlines import with_timestamp
from quotelake.operators.polls import rejection_reason
from quotelake.sources.bronze import folder_date

# Validity rules for flattened quote rows, in report order.
FUTURE_TOLERANCE_SECONDS = 300


def quote_rules() -> list[tuple[str, F.Column]]:
    """(rule name, failing condition) pairs; future_time compares exact microseconds."""
    future = (F.col("last_updated_at") * F.lit(1_000_000) - F.unix_micros("ingested_at")
              > F.lit(FUTURE_TOLERANCE_SECONDS * 1_000_000))
    return [
        ("null_price", F.col("price").isNull()),
        ("non_positive_price", F.col("price") <= 0),
        ("null_time", F.col("last_updated_at").isNull()),
        ("future_time", future),
        ("zero_market_cap", F.col("market_cap") == 0),
        ("null_volume", F.col("volume_24h").isNull()),
    ]


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """One row per distinct failing (poll_id, coin_id, rule)."""
    failing = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in quote_rules()]),
        lambda r: r.isNotNull(),
    )
    return ticks.select("poll_id", "coin_id", F.explode(failing).alias("rule")).distinct()


def poll_health(polls: DataFrame) -> DataFrame:
    """Per UTC day of receipt: polls, HTTP errors, bad bodies, usable polls and mean snapshot width."""
    polls = J.once(polls, "_doc", J.parse(F.col("body")))
    reason = rejection_reason(F.col("status"), F.col("body"), F.col("_doc"))
    obj = J.as_object(F.col("_doc"))
    width = F.when(reason.isNull(), F.size(F.map_filter(obj, lambda k, v: ~k.startswith("_"))))
    rows = polls.select(utc_date(F.col("ingested_at")).alias("day"), reason.alias("reason"), width.alias("width"))
    return rows.groupBy("day").agg(
        F.count("*").alias("n_polls"),
        F.count_if(F.col("reason") == "http_error").alias("n_http_error"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "http_error")).alias("n_bad_body"),
        F.count_if(F.col("reason").isNull()).alias("n_usable"),
        F.avg("width").alias("mean_assets"),
    )


def late_arrivals(ticks: DataFrame, records: DataFrame) -> DataFrame:
    """Rows per (kind, arrival day, lateness bucket) for quotes and headlines, repeats included."""
    lag = seconds_between(F.col("ingested_at"), F.col("last_updated_at"))
    q_bucket = (
        F.when(lag < 0, "early").when(lag <= 300, "le_5m").when(lag <= 3600, "le_1h")
        .when(lag <= 86400, "le_1d").otherwise("gt_1d")
    )
    quotes = ticks.where(F.col("last_updated_at").isNotNull()).select(
        F.lit("quote").alias("kind"), utc_date(F.col("ingested_at")).alias("arrival_date"), q_bucket.alias("bucket")
    )
    days = F.datediff(F.col("ingest_date"), utc_date(F.col("timestamp")))
    h_bucket = F.when(days < 0, "early").when(days == 0, "same_day").when(days == 1, "next_day").otherwise("later")
    heads = with_timestamp(records).where(F.col("timestamp").isNotNull()).select(
        F.lit("headline").alias("kind"), F.col("ingest_date").alias("arrival_date"), h_bucket.alias("bucket")
    )
    return quotes.unionByName(heads).groupBy("kind", "arrival_date", "bucket").agg(F.count("*").alias("n_rows"))


def _file_kinds(market_files: DataFrame, headline_files: DataFrame) -> DataFrame:
    m = market_files.select(F.lit("market").alias("kind"), "file_path", "content", "modified_at")
    n = headline_files.select(F.lit("news").alias("kind"), "file_path", "content", "modified_at")
    return m.unionByName(n)


def file_inventory(market_files: DataFrame, headline_files: DataFrame) -> DataFrame:
    """Per kind and folder date: files, bytes, empty and unparseable files, first and last write."""
    files = _file_kinds(market_files, headline_files)
    files = J.once(files, "_doc", J.parse(F.col("content")))
    doc = F.col("_doc")
    shaped = F.when(F.col("kind") == "market", J.as_object(doc).isNotNull()).otherwise(J.as_array(doc).isNotNull())
    empty = F.coalesce(F.length("content") == 0, F.lit(True))
    rows = files.select(
        "kind", folder_date(F.col("file_path")).alias("ingest_date"),
        F.coalesce(F.octet_length("content"), F.lit(0)).alias("bytes"),
        empty.alias("empty"), (~empty & ~F.coalesce(shaped, F.lit(False))).alias("bad"), "modified_at",
    )
    return rows.groupBy("kind", "ingest_date").agg(
        F.count("*").alias("n_files"),
        F.sum("bytes").cast("bigint").alias("n_bytes"),
        F.count_if("empty").alias("n_empty"),
        F.count_if("bad").alias("n_unparseable"),
        F.min("modified_at").alias("first_write"),
        F.max("modified_at").alias("last_write"),
    )


def duplicate_files(market_files: DataFrame, headline_files: DataFrame) -> DataFrame:
    """Sets of two or more same-kind files with identical non-empty content.

    Files are grouped by their SHA-256 digest and length, so the shuffle moves digests,
    not contents.
    """
    files = _file_kinds(market_files, headline_files).where(F.length("content") > 0)
    digest = F.struct(F.sha2("content", 256), F.octet_length("content"))
    groups = files.groupBy("kind", digest.alias("_d")).agg(
        F.count("*").alias("n_files"), F.array_sort(F.collect_list("file_path")).alias("paths")
    )
    return groups.where(F.col("n_files") >= 2).select(
        "kind", F.col("paths")[0].alias("first_path"), "n_files", "paths"
    )


def schema_drift(poll_snapshots: DataFrame, file_snapshots: DataFrame) -> DataFrame:
    """Per origin and field name: asset entries containing it, first and last seen."""
    def fields(df: DataFrame, origin: str) -> DataFrame:
        entries = df.select("time", F.explode("snapshot").alias("coin_id", "entry")).where(
            ~F.col("coin_id").startswith("_")
        )
        obj = J.as_object(F.col("entry"))
        return entries.where(obj.isNotNull()).select(
            F.lit(origin).alias("origin"), "time", F.explode(F.map_keys(obj)).alias("field")
        )

    both = fields(poll_snapshots, "poll").unionByName(fields(file_snapshots, "file"))
    return both.groupBy("origin", "field").agg(
        F.count("*").alias("n_entries"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    )
