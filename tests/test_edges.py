"""Edge cases of the documented semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from quotelake.functions.labels import price_label
from quotelake.functions.times import parse_iso_utc
from quotelake.operators import metrics as M
from quotelake.operators import polls as P
from quotelake.operators import quotes as Q
from quotelake.plans import silver
from quotelake.sources import sinks

UTC = dt.timezone.utc


def _polls(spark, rows):
    return spark.createDataFrame(
        [(i, "usd", s, b, dt.datetime(2025, 1, 1, 12, tzinfo=UTC)) for i, (s, b) in enumerate(rows)],
        "poll_id bigint, vs_currency string, status int, body string, ingested_at timestamp",
    )


def test_unusable_bodies_give_no_rows(spark):
    polls = _polls(spark, [(200, "{}"), (200, ""), (200, '{"a": {"usd": 1'), (200, "[1]"), (429, '{"a": {}}'),
                           (200, "<html>busy</html>"), (200, '{"b.c": {"usd": 2, "last_updated_at": 1}}')])
    assert [r.coin_id for r in P.flatten_quotes(polls).collect()] == ["b.c"]
    reasons = {r.poll_id: r.reason for r in P.quarantine(polls).collect()}
    assert reasons == {0: "no_keys", 1: "empty_body", 2: "not_json", 3: "not_object", 4: "http_error", 5: "not_json"}


def test_later_ingestion_wins(spark):
    t = int(dt.datetime(2025, 1, 1, tzinfo=UTC).timestamp())
    ticks = spark.createDataFrame(
        [(1, "a", "usd", 10.0, 1.0, 1.0, 0.0, t, dt.datetime(2025, 1, 1, 1, tzinfo=UTC)),
         (2, "a", "usd", 11.0, 1.0, 1.0, 0.0, t, dt.datetime(2025, 1, 1, 2, tzinfo=UTC)),
         (3, "a", "usd", 12.0, 1.0, 1.0, 0.0, None, dt.datetime(2025, 1, 1, 2, tzinfo=UTC)),
         (4, "a", "usd", 13.0, 1.0, 1.0, 0.0, None, dt.datetime(2025, 1, 1, 2, tzinfo=UTC))],
        "poll_id bigint, coin_id string, vs_currency string, price double, market_cap double, volume_24h double, "
        "change_24h double, last_updated_at bigint, ingested_at timestamp",
    )
    got = {(r.timestamp is None): (r.price_usd, r.poll_id) for r in Q.dedupe_quotes(ticks).collect()}
    assert got == {False: (11.0, 2), True: (13.0, 4)}


def test_day_boundary_and_tiny_prices(spark):
    quotes = spark.createDataFrame(
        [("a", 0.004, 1.0, dt.datetime(2025, 1, 1, 23, 59, 59, tzinfo=UTC)),
         ("a", 2.0, 1.0, dt.datetime(2025, 1, 2, 0, 0, 0, tzinfo=UTC))],
        "coin_id string, price_usd double, volume_24h double, timestamp timestamp",
    )
    news = spark.createDataFrame([], "source string, title string, timestamp timestamp, sentiment_score float")
    rows = {r.calc_date: r.price_usd for r in M.gold_metrics(quotes, news).collect()}
    assert rows == {dt.date(2025, 1, 1): 0.0, dt.date(2025, 1, 2): 2.0}


@pytest.mark.parametrize("text,want", [
    ("2025-01-01T10:00:00", dt.datetime(2025, 1, 1, 10)),
    ("2025-01-01 10:00:00.5", dt.datetime(2025, 1, 1, 10, 0, 0, 500000)),
    ("2025-01-01T10:00:00Z", dt.datetime(2025, 1, 1, 10)),
    ("2025-01-01T10:00:00+02:00", dt.datetime(2025, 1, 1, 8)),
    ("2025-02-30T10:00:00", None), ("2025-13-01T10:00:00", None), ("2025-01-01T24:00:00", None),
    ("N/A", None), ("junk", None), ("2025-01-01", None), (" 2025-01-01T10:00:00", None),
    ("1735689600", None), ("", None), ("2025-01-01T10:00:00.1234567", None),
])
def test_scrape_time_parsing(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_iso_utc(F.col("s")).alias("t")).first().t
    assert got == want


def test_price_labels(spark):
    df = spark.createDataFrame([(999.999,), (1000.5,), (1001.5,), (1234.5,), (101.5,), (-5.5,), (None,)], "p double")
    got = [r.l for r in df.select(price_label(F.col("p")).alias("l")).collect()]
    assert got == ["$1,000.00", "$1,000", "$1,002", "$1,234", "$101.50", "$-5.50", None]


def test_gold_csv_reads_every_part(spark):
    path = tempfile.mkdtemp(prefix="quotelake-csv-") + "/gold_csv"
    rows = [(dt.date(2025, 1, d), "a", 1.0 * d, 2.0, 0.0, 0) for d in range(1, 11)]
    df = spark.createDataFrame(rows, "calc_date date, coin_id string, price_usd double, peak_volume double, "
                                     "sentiment_index double, news_count bigint").repartition(5)
    sinks.replace_csv(df, path)
    assert sinks.read_gold_csv(spark, path).count() == 10


def test_no_counted_files_keeps_the_old_table(spark, tmp_path):
    data = tempfile.mkdtemp(prefix="quotelake-raw-")
    spark.createDataFrame([("lake/x/2025-01-01/market_data_000000.json", "", dt.datetime(2025, 1, 1, tzinfo=UTC))],
                          "file_path string, content string, modified_at timestamp").write.parquet(f"{data}/market_files.parquet")
    out = f"{tmp_path}/silver_market"
    spark.createDataFrame([("old", 1.0, 1.0, 1.0, None, None)],
                          "coin_id string, price_usd double, market_cap double, volume_24h double, "
                          "timestamp timestamp, processed_at timestamp").write.parquet(out)
    result = silver.silver_quotes(spark, data, out_path=out)
    assert result.count() == 0
    assert [r.coin_id for r in spark.read.parquet(out).collect()] == ["old"]


def test_snapshot_scan_writes_unparseable_files(spark, tmp_path):
    from quotelake.plans import ingest

    data = tempfile.mkdtemp(prefix="quotelake-raw-")
    rows = [("lake/n/2025-01-01/market_data_101500.json", '{"a": {"usd": 1}, "_meta": "x"}'),
            ("lake/n/2025-01-01/market_data_101600.json", '{"a": '),
            ("lake/n/2025-01-02/market_data_000000.json", "{}"),
            ("lake/n/2025-01-02/market_data_000100.json", "")]
    spark.createDataFrame([(p, c, dt.datetime(2025, 1, 1, tzinfo=UTC)) for p, c in rows],
                          "file_path string, content string, modified_at timestamp").write.parquet(
        f"{data}/market_files.parquet")
    got = {r.file_path: (str(r.ingest_date), r.batch_time, r.n_keys, r.asset_keys)
           for r in ingest.scan_quote_snapshots(spark, data, side_dir=str(tmp_path)).collect()}
    assert got == {rows[0][0]: ("2025-01-01", "10:15:00", 2, ["a"]), rows[2][0]: ("2025-01-02", "00:00:00", 0, [])}
    bad = sorted(r.file_path for r in spark.read.parquet(f"{tmp_path}/unparseable_snapshots").collect())
    assert bad == sorted([rows[1][0], rows[3][0]])
