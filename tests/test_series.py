"""Series and chart rows of made-up gold rows: an absent day, rows without a date, and names in mixed case."""

from __future__ import annotations

import datetime as dt
import tempfile

from quotelake.operators import metrics as M
from quotelake.plans import gold
from quotelake.sources import sinks

D = [dt.date(2025, 1, d) for d in (1, 2, 4)]  # the 3rd is absent
ROWS = [
    (D[2], "mixedCoin-x", 1234.5, 9.0, -0.25, 2), (D[0], "mixedCoin-x", 999.999, 7.0, 0.5, 1), (D[1], "mixedCoin-x", None, None, 0.0, 0),
    (None, "mixedCoin-x", 5.0, 1.0, 0.0, 0), (D[1], "other", 0.004, 1.0, 0.0001, 3), (None, "undated", 1.0, 1.0, 0.0, 0),
]
SCHEMA = "calc_date date, coin_id string, price_usd double, peak_volume double, sentiment_index double, news_count long"


def test_asset_series_are_in_date_order(spark):
    got = {r.coin_id: r for r in M.asset_series(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got.keys() == {"mixedCoin-x", "other"}
    assert [tuple(p) for p in got["mixedCoin-x"].series] == [(D[0], 999.999, 0.5, 1), (D[1], None, 0.0, 0), (D[2], 1234.5, -0.25, 2)]
    assert got["mixedCoin-x"].n_points == 3 and got["other"].n_points == 1


def test_dashboard_rows_survive_the_csv_export(spark):
    out = tempfile.mkdtemp(prefix="quotelake-gold-")
    gold.publish_gold(spark.createDataFrame(ROWS, SCHEMA).repartition(3), out)
    rows = gold.dashboard_rows(sinks.read_gold_csv(spark, f"{out}/daily_metrics_csv")).orderBy("coin_id", "position").collect()
    assert [(r.coin_id, r.position, r.date_label, r.price_label, r.colour) for r in rows] == [
        ("mixedCoin-x", 1, "2025-01-01", "$1,000.00", "#2ca02c"), ("mixedCoin-x", 2, "2025-01-02", None, "#7f7f7f"),
        ("mixedCoin-x", 3, "2025-01-04", "$1,234", "#d62728"), ("other", 1, "2025-01-02", "$0.00", "#2ca02c")]
    assert {(r.name_upper, r.name_title, r.file_name) for r in rows} == {
        ("MIXEDCOIN-X", "Mixedcoin-x", "mixedCoin-x_trend_dashboard.png"), ("OTHER", "Other", "other_trend_dashboard.png")}
