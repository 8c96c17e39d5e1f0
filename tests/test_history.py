"""Earlier states of the gold metrics against the metrics of the rows that had arrived by then."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quotelake.operators import metrics as M
from quotelake.operators import quotes as Q
from quotelake.plans import gold, history
from quotelake.plans.silver import scored_headline_rows
from quotelake.sources import tables
from quotelake.sources.versions import VersionedTable
from tests.compare import diff_rows
from tests.conftest import scale_dir


def gold_of(spark, folder, quotes_until, news_until):
    """The gold metrics of the rows that arrived before a time and up to a date."""
    ticks = tables.quote_ticks(spark, folder).where(F.col("ingested_at") < F.lit(str(quotes_until)).cast("timestamp"))
    records = tables.raw_headlines(spark, folder).where(F.col("ingest_date") <= F.lit(news_until))
    return M.gold_metrics(Q.dedupe_quotes(ticks), scored_headline_rows(records, tables.lexicon(spark, folder)))


def test_point_in_time_metrics(spark):
    folder = scale_dir("odd")
    got = history.point_in_time_metrics(spark, folder).collect()
    today = gold.gold_rows(spark, folder).where("calc_date IS NOT NULL").collect()
    assert not diff_rows([r[:6] for r in got], today, 2)
    days = sorted({r.calc_date for r in got})
    revised = [r for r in got if r.revised]
    assert revised and len(revised) < len(got)
    for day in [*days[::40], revised[0].calc_date]:
        then = gold_of(spark, folder, day + dt.timedelta(1), day).where(F.col("calc_date") == F.lit(day)).collect()
        known = {r.coin_id: tuple(r)[2:] for r in then}
        for r in got:
            if r.calc_date == day:
                assert tuple(r)[6:10] == known.get(r.coin_id, (None,) * 4)
                assert r.revised == (tuple(r)[2:6] != tuple(r)[6:10])


def test_metrics_versions(spark):
    folder, out = scale_dir("odd"), tempfile.mkdtemp(prefix="quotelake-versions-")
    runs = history.publish_metrics_versions(spark, folder, out).collect()
    table = VersionedTable(spark, f"{out}/daily_metrics", "calc_date")
    names = [dt.date.fromisoformat(v) for v in table.versions()]
    assert len(names) > 3 and not diff_rows(table.read().collect(), gold.gold_rows(spark, folder).collect(), 2)
    assert any(r.last_version < names[-1] for r in runs)
    for version in names[::2]:
        end = (version + dt.timedelta(32)).replace(day=1)
        want = gold_of(spark, folder, end, end - dt.timedelta(1)).collect()
        assert want and not diff_rows(table.read(str(version)).collect(), want, 2)
        assert not diff_rows([r[:6] for r in runs if r.first_version <= version <= r.last_version], want, 2)
    by_row = {}
    for r in sorted(runs, key=lambda r: r.first_version):
        before = by_row.get((r.calc_date, r.coin_id))
        assert before is None or (before[2:6] != r[2:6] and names.index(before.last_version) + 1 == names.index(r.first_version))
        by_row[r.calc_date, r.coin_id] = r
