"""Bronze layer: landing raw records and reading landed files back.

Landing appends JSON Lines partitioned by ``ingest_date`` (splittable, prunable by date)
and is idempotent: records whose key is already landed are skipped by a left anti join
against the landed keys, so a rerun after a failure lands each record at most once.

Reading accepts either a table of files (file_path, content, modified_at) or a folder
of whole-file JSON documents read with ``wholetext`` plus the file metadata column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas
from quotelake.sources.sinks import path_exists

# Folder date and batch time embedded in bronze file paths.
FOLDER_DATE = r"(\d{4}-\d{2}-\d{2})/[^/]*$"
MARKET_BATCH = r"market_data_(\d{2})(\d{2})(\d{2})"

# Landed times keep their microseconds; readers accept this form by default.
MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_new(df: DataFrame, path: str, keys: list[str], partition_by: str = "ingest_date") -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not yet landed under ``path``.

    A record's landing date follows from the record itself, so only the landed
    partitions of the dates in ``df`` are read to find keys already landed.
    Returns the rows that were appended (lazily re-derivable from ``df``).
    """
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, path):
        cols = [partition_by, *[k for k in keys if k != partition_by]]
        landed = spark.read.schema(df.select(*cols).schema).json(path).select(*cols)
        dates = df.select(partition_by).distinct()
        landed = landed.join(dates, partition_by, "left_semi").distinct()
        fresh = df.join(landed, cols, "left_anti")
    if not fresh.isEmpty():
        fresh.write.mode("append").partitionBy(partition_by).option("timestampFormat", MICROS).json(path)
    return fresh


def read_landed_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Landed quote snapshots (poll_id, ingested_at, batch_name, payload, ingest_date)."""
    schema = T.StructType([*schemas.LANDED_SNAPSHOT.fields, T.StructField("ingest_date", T.DateType())])
    return spark.read.schema(schema).json(path)


def read_landed_headlines(spark: SparkSession, path: str) -> DataFrame:
    """Landed headline records (JSON Lines), one row per record."""
    schema = T.StructType([
        *schemas.HEADLINE_RECORD.fields,
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("ingest_date", T.DateType()),
    ])
    return spark.read.schema(schema).json(path)


def read_file_folder(spark: SparkSession, pattern: str) -> DataFrame:
    """Whole files under a glob as (file_path, content, modified_at)."""
    df = spark.read.text(pattern, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def folder_date(file_path) -> F.Column:
    """The YYYY-MM-DD folder name right before the file name, as a date."""
    return F.try_to_date(F.regexp_extract(file_path, FOLDER_DATE, 1), "yyyy-MM-dd")


def market_batch_time(file_path) -> F.Column:
    """The six digits after 'market_data_' written as HH:mm:ss."""
    return F.when(
        file_path.rlike(MARKET_BATCH),
        F.concat_ws(":", *[F.regexp_extract(file_path, MARKET_BATCH, i) for i in (1, 2, 3)]),
    )
