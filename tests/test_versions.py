"""Versioned tables: whole versions for readers, recovery from stops, and switching back."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from quotelake.sources.versions import VersionedTable

DAY = dt.date(2025, 1, 1)
NEXT = dt.date(2025, 1, 2)


def latest(rows):
    return rows.groupBy("k", "day").agg(F.max("v").alias("v")).select("k", "v", "day")


@pytest.fixture()
def table(spark):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="quotelake-versions-"), "day")


def frame(spark, rows):
    return spark.createDataFrame(rows, "k long, v long, day date")


def values(df):
    return sorted((r.k, r.v) for r in df.collect())


def test_merges_touch_only_their_dates(spark, table):
    assert table.merge(frame(spark, []), latest) == [] and values(table.read()) == []
    table.merge(frame(spark, [(1, 1, DAY), (2, 1, DAY), (3, 1, NEXT), (4, 1, None)]), latest)
    before = table._find(None)["folders"]
    assert set(table.merge(frame(spark, [(2, 5, DAY), (2, 3, DAY), (4, 7, None)]), latest)) == {DAY, None}
    after = table._find(None)["folders"]
    assert [d for d in after if after[d] == before[d]] == [str(NEXT)]
    assert values(table.read()) == [(1, 1), (2, 5), (3, 1), (4, 7)]
    assert values(table.read(days=[None, NEXT])) == [(3, 1), (4, 7)]
    table.replace_days(frame(spark, []), [DAY])
    assert values(table.read()) == [(3, 1), (4, 7)]


def test_merge_that_dies_changes_nothing_and_can_be_repeated(spark, table, monkeypatch):
    table.merge(frame(spark, [(1, 1, DAY), (2, 1, DAY)]), latest)
    publish = table._publish
    monkeypatch.setattr(table, "_publish", lambda version: 1 / 0)  # a made-up stop after all rows are written
    with pytest.raises(ZeroDivisionError):
        table.merge(frame(spark, [(2, 5, DAY)]), latest)
    assert values(table.read()) == [(1, 1), (2, 1)]
    monkeypatch.setattr(table, "_publish", publish)
    table.merge(frame(spark, [(2, 5, DAY)]), latest)
    assert values(table.read()) == [(1, 1), (2, 5)]
    # A version file that is still being written doesn't count.
    path, fs = table._at("_versions/000000000099")
    out = fs.create(path, False)
    out.write(bytearray(b'{"number"'))
    out.close()
    assert values(table.read()) == [(1, 1), (2, 5)]


def test_two_writers_cannot_both_publish(spark, table):
    table.merge(frame(spark, [(1, 1, DAY)]), latest)
    stale = table._find(None)
    table.merge(frame(spark, [(1, 2, DAY)]), latest)
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        table._publish(stale | {"number": stale["number"] + 1})
    assert values(table.read()) == [(1, 2)]


def test_earlier_versions_stay_and_readers_can_go_back(spark, table):
    table.replace_days(frame(spark, [(1, 1, DAY)]), None, "first")
    table.replace_days(frame(spark, [(2, 2, NEXT)]), None, "second")
    assert table.versions() == ["first", "second"]
    assert values(table.read()) == [(2, 2)] and values(table.read("first")) == [(1, 1)]
    table.switch_to("first")
    assert values(table.read()) == [(1, 1)] and values(table.read("second")) == [(2, 2)]
    with pytest.raises(KeyError):
        table.read("third")


def test_a_reader_in_a_loop_never_misses_a_date(spark, table):
    days = [DAY + dt.timedelta(i) for i in range(6)]
    table.merge(frame(spark, [(i, 0, d) for i, d in enumerate(days)]), latest)
    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            seen.append(values(VersionedTable(spark, table.path, "day").read()))

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for v in range(1, 6):
            table.merge(frame(spark, [(i, v, d) for i, d in enumerate(days)]), latest)
    finally:
        stop.set()
        reader.join()
    # Every look shows all dates, all with values of one and the same merge.
    assert len(seen) > 3
    assert all([k for k, _ in rows] == list(range(6)) and len({v for _, v in rows}) == 1 for rows in seen)
