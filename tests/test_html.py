"""Heading extraction from malformed pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.functions.html import extract_heading_pieces, extract_headings, headings_of
from quotelake.operators.headlines import extract_page_headings, harvest


def test_heading_rules():
    page = (
        "<html><head><script>var s='<h3>Hidden in a script headline</h3>';</script>"
        "<style>h3 { color: red }</style></head><body>"
        "<!-- <h3>Hidden in a comment headline</h3> -->"
        "<h3>Exactly 15 char</h3>"
        "<h3>Exactly 16 chars</h3>"
        '<H3 class="x">  Padded headline goes here </H3>'
        "<h3>Rates <b>fall</b> again this week</h3>"
        "<h3>Stocks &amp; bonds rally hard</h3>"
        "<h2>A second-level title here</h2>"
        "<div><h3>Unclosed heading runs to the div end</div>"
        "<h3></h3>"
        "</body></html>"
    )
    assert headings_of(page, "h3") == [
        "Exactly 15 char",
        "Exactly 16 chars",
        "Padded headline goes here",
        "Ratesfallagain this week",
        "Stocks & bonds rally hard",
        "Unclosed heading runs to the div end",
        "",
    ]
    assert headings_of("", "h3") == []
    assert headings_of(None, "h3") == []


def test_harvest_filters_and_formats(spark):
    pages = spark.createDataFrame(
        [
            (1, 200, "<h3>Exactly 15 char</h3><h3>Exactly 16 chars</h3>", "2025-01-01 10:00:00"),
            (2, 503, "<h3>Blocked page headline here</h3>", "2025-01-01 10:00:00"),
            (3, 200, None, "2025-01-01 10:00:00"),
            (4, 200, "<h3>Fraction kept in the text</h3>", "2025-01-02 23:59:59.5"),
        ],
        "page_id bigint, status int, html string, fetched_at string",
    ).selectExpr("page_id", "status", "html", "cast(fetched_at as timestamp) as fetched_at")
    rows = sorted(harvest(pages).select("page_id", "position", "title", "scraped_at", "ingest_date").collect())
    assert [(r.page_id, r.position, r.title, r.scraped_at, str(r.ingest_date)) for r in rows] == [
        (1, 1, "Exactly 16 chars", "2025-01-01T10:00:00", "2025-01-01"),
        (4, 0, "Fraction kept in the text", "2025-01-02T23:59:59.500000", "2025-01-02"),
    ]
    cands = extract_page_headings(pages).collect()
    assert sorted((r.page_id, r.position, r.n_chars) for r in cands) == [(1, 0, 15), (1, 1, 16), (4, 0, 25)]


def test_landed_records_keep_non_ascii_unescaped(spark, tmp_path):
    import glob

    from quotelake.plans.ingest import land_headline_records

    pages = spark.createDataFrame(
        [(7, 200, "<h3>Marchés en hausse après la décision — 📈</h3>", "2025-03-01 08:00:00")],
        "page_id bigint, status int, html string, fetched_at string",
    ).selectExpr("page_id", "status", "html", "cast(fetched_at as timestamp) as fetched_at")
    land_headline_records(harvest(pages), str(tmp_path / "news"))
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(str(tmp_path / "news" / "*" / "*.json")))
    assert "Marchés en hausse après la décision — 📈" in text
    assert "\\u" not in text


def test_pages_reach_python_in_small_batches(spark, capsys):
    pages = spark.createDataFrame([("<h3>One</h3><h3>Two</h3>",)], "html string")
    for column in (extract_headings(F.col("html")), extract_heading_pieces(F.col("html"))):
        pages.select(column).explain()
        plan = capsys.readouterr().out
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
