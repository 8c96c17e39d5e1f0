"""Exact nearest-rank percentiles over skewed groups, ties and NULLs."""

from __future__ import annotations

import math
import random

from quotelake.operators.ranking import nearest_rank_percentiles


def test_matches_sorting_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(5000)]
    rows += [("small", v) for v in (5.0, 1.0, 1.0, 3.0)]
    rows += [("single", 7.0), ("nulls", None), ("nulls", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, partitions=16).collect()}
    for g in ("hot", "small", "single", "nulls"):
        values = sorted(v for k, v in rows if k == g and v is not None)
        n = len(values)
        assert got[g].n == n
        assert got[g].p50 == values[math.ceil(0.5 * n) - 1]
        assert got[g].p95 == values[math.ceil(0.95 * n) - 1]
