"""Table sinks. Writes go through Spark's file committer, so a failed job leaves only
uncommitted task output that readers ignore; ``_SUCCESS`` marks a committed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows grouped by partition value before a partitioned write (the REBALANCE hint).

    Adaptive execution coalesces small groups, so a small partition value gets one file
    instead of one per task, and splits a skewed group, so a hot value is still written
    by several tasks.
    """
    return df.hint("rebalance", *partition_by)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table (reruns add no rows)."""
    if partition_by:
        clustered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (a rerun replaces a date, never duplicates it)."""
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV copy with a header row; white space around values is kept."""
    (df.write.mode("overwrite").option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_gold_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file of a gold CSV export with the declared gold schema."""
    return spark.read.schema(schemas.GOLD).option("header", "true").csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was fully written by a committed job."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record durable progress)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
