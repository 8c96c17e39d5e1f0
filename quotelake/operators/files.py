"""Bronze files: parsing whole-file snapshots and headline batches.

Input is a table of files (file_path, content, modified_at); each file is parsed once
into a VARIANT. Unparseable files are kept visible (NULL document) for inventory and
side-output counts instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import json as J
from quotelake.operators.polls import object_entries, quote_fields
from quotelake.sources.bronze import folder_date, market_batch_time

HEADLINE_FIELDS = ("source", "title", "scraped_at")


def with_market_doc(files: DataFrame) -> DataFrame:
    """Adds ``snapshot``: the file's JSON object as ``map<string, variant>``, NULL otherwise."""
    return J.once(files, "snapshot", J.as_object(J.parse(F.col("content"))))


def scan_snapshots(files: DataFrame) -> DataFrame:
    """One row per file whose content is a JSON object, with folder date and batch time."""
    snap = F.col("snapshot")
    return with_market_doc(files).where(snap.isNotNull()).select(
        "file_path",
        folder_date(F.col("file_path")).alias("ingest_date"),
        market_batch_time(F.col("file_path")).alias("batch_time"),
        F.size(snap).alias("n_keys"),
        F.array_sort(F.map_keys(F.map_filter(snap, lambda k, v: ~k.startswith("_")))).alias("asset_keys"),
        "modified_at",
    )


def unparseable_snapshots(files: DataFrame) -> DataFrame:
    """Side output of a snapshot scan: files whose content is not a JSON object."""
    return with_market_doc(files).where(F.col("snapshot").isNull()).select("file_path", "modified_at")


def flatten_snapshots(files: DataFrame, currency: str = "usd") -> DataFrame:
    """One typed quote row per counted file and asset key with an object value."""
    entries = object_entries(with_market_doc(files).where(F.col("snapshot").isNotNull())
                             .select("file_path", "modified_at", "snapshot"))
    fields = quote_fields(F.col("entry"), currency)
    return entries.select(
        "file_path",
        folder_date(F.col("file_path")).alias("ingest_date"),
        "coin_id",
        fields[0].alias("price_usd"),
        fields[1].alias("market_cap"),
        fields[2].alias("volume_24h"),
        fields[3].alias("change_24h"),
        fields[4].alias("timestamp"),
        "modified_at",
    )


def with_headline_doc(files: DataFrame) -> DataFrame:
    """Adds ``batch``: the file's JSON array as ``array<variant>``, NULL otherwise."""
    return J.once(files, "batch", J.as_array(J.parse(F.col("content"))))


def scan_batches(files: DataFrame) -> DataFrame:
    """One row per object element of each file that is a JSON array."""
    rows = with_headline_doc(files).where(F.col("batch").isNotNull()).select(
        "file_path", F.posexplode("batch").alias("position", "element")
    )
    rows = rows.withColumn("_obj", J.as_object(F.col("element"))).where(F.col("_obj").isNotNull())
    extra = F.size(F.map_filter("_obj", lambda k, v: ~k.isin(*HEADLINE_FIELDS))) > 0
    return rows.select(
        "file_path",
        F.col("position").cast("int").alias("position"),
        *[J.string_field(F.col("element"), f).alias(f) for f in HEADLINE_FIELDS],
        extra.alias("has_extra"),
    )
