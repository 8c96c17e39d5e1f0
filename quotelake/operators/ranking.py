"""Exact nearest-rank percentiles without gathering a group in one task.

The value at position ceil(p * n) of a group's ascending order is found in three steps:

1. rows are range-partitioned by (group, value), so even a group holding a third of all
   rows is spread over many tasks, each holding one contiguous slice of its order;
2. rows are counted per (partition, group); a running sum over the partitions of each
   group (a small table) gives every slice its first global rank;
3. only the slice holding the wanted rank is ranked locally, by a window partitioned
   by (partition, group), and the row at the wanted local position is kept.

Equal values share a slice, so the answer is the exact nearest-rank value.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import cut_lineage


def nearest_rank_percentiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                             partitions: int | None = None) -> DataFrame:
    """One row per group: ``n`` and, for each name in ``probs``, the value at rank ceil(p * n).

    NULL values are ignored.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    ranged = rows.repartitionByRange(parts, *[F.col(g) for g in groups], F.col("_v"))
    ranged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))
    slices = ranged.groupBy("_pid", *groups).agg(F.count("*").alias("_c"))
    by_group = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_c").over(by_group), F.lit(0)))
    totals = slices.groupBy(*groups).agg(F.sum("_c").alias("n"))
    wanted = []
    for name, p in probs.items():
        ratio = Fraction(p).limit_denominator(1_000_000)
        # ceil(n * a / b) in integers: (n * a + b - 1) div b.
        exact_ceil = F.expr(f"(n * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}")
        target = F.greatest(exact_ceil, F.lit(1)).cast("bigint")
        wanted.append(totals.select(*groups, F.lit(name).alias("_name"), target.alias("_rank")))
    targets = wanted[0]
    for more in wanted[1:]:
        targets = targets.unionByName(more)
    located = targets.join(slices, groups).where(
        (F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_c"))
    ).select(*groups, "_name", "_pid", (F.col("_rank") - F.col("_before")).alias("_local"))
    picked = ranged.join(located.select("_pid", *groups).distinct(), ["_pid", *groups], "left_semi")
    local = Window.partitionBy("_pid", *groups).orderBy("_v")
    ranked = picked.withColumn("_k", F.row_number().over(local))
    values = ranked.join(located, ["_pid", *groups]).where(F.col("_k") == F.col("_local")).select(
        *groups, "_name", "_v"
    )
    wide = values.groupBy(*groups).pivot("_name", list(probs)).agg(F.first("_v"))
    return totals.join(wide, groups, "left").select(*groups, "n", *list(probs))

