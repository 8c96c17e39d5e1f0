"""Input edges, landing fidelity and repeated refreshes."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from quotelake.functions import json as J
from quotelake.functions.html import headings_of
from quotelake.functions.times import parse_iso_utc
from quotelake.operators import polls as P
from quotelake.plans import ingest, refresh
from quotelake.sources import bronze, sinks, tables
from tests.compare import diff_rows
from tests.conftest import scale_dir


def test_json_must_be_one_whole_value(spark):
    texts = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
             '{"a":1}], [2': False, '{"a":1,"a":2}': False, "": False, " ": False, "[1]": True, '"x"': True, '{"a":': False}
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r.t: r.ok for r in df.select("t", J.parse(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == {**texts, None: False}


def test_body_is_parsed_once(spark):
    plan = P.decode_payloads(tables.price_polls(spark, scale_dir("sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("end of text\"]") == 1


def test_scrape_time_with_line_feed_is_invalid(spark):
    rows = spark.createDataFrame([("2025-01-01T10:00:00Z",), ("2025-01-01T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_iso_utc(F.col("t"))).collect()] == [False, True]


def test_unknown_declaration_keeps_the_page(spark):
    assert headings_of("<h3>One</h3><![foo bar]><h3>Two</h3>", "h3") == ["One", "Two"]


def test_csv_keeps_white_space(spark):
    path = tempfile.mkdtemp(prefix="quotelake-csv-")
    sinks.replace_csv(spark.createDataFrame([(" a b ",)], "coin_id string"), path)
    assert spark.read.option("header", "true").csv(path).first()[0] == " a b "


def test_landed_polls_equal_their_source(spark):
    folder = scale_dir("sf0.01")
    want = P.landing_rows(tables.price_polls(spark, folder)).select("poll_id", "ingested_at", "ingest_date", "batch_name", "payload")
    got = ingest.land_price_polls(spark, folder)
    assert want.count() and not diff_rows(got.collect(), want.collect(), 1)


def test_bad_and_landed_polls_are_the_input(spark):
    folder, out = scale_dir("sf0.01"), tempfile.mkdtemp(prefix="quotelake-quarantine-")
    bad = {r.poll_id for r in ingest.quarantine_bad_polls(spark, folder, out).collect()}
    landed = {r.poll_id for r in bronze.read_landed_snapshots(spark, f"{out}/market").collect()}
    assert bad and landed and not bad & landed
    assert bad | landed == {r.poll_id for r in tables.price_polls(spark, folder).collect()}


def test_second_refresh_takes_in_new_polls(spark):
    folder = scale_dir("sf0.01")
    polls, pages, lexicon = tables.price_polls(spark, folder), tables.news_pages(spark, folder), tables.lexicon(spark, folder)
    march = F.lit("2025-03-01").cast("timestamp")
    lake = refresh.LakeRefresh(spark, tempfile.mkdtemp(prefix="quotelake-lake-"))
    early = lake.run(polls.where(F.col("ingested_at") < march), pages.where(F.col("fetched_at") < march), lexicon).count()
    got = lake.run(polls, pages, lexicon).collect()
    fresh = refresh.LakeRefresh(spark, tempfile.mkdtemp(prefix="quotelake-lake-")).run(polls, pages, lexicon).collect()
    assert early < len(fresh) and not diff_rows(got, fresh, 2)
