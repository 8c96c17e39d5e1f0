"""Headlines: harvesting from pages, scrape-time parsing, deduplication and text stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.html import extract_headings
from quotelake.functions.text import code_points, normalize_title, strip_unicode
from quotelake.functions.times import iso_micros_text, parse_iso_utc, utc_date


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages worth parsing: status below 400 (when known) and non-empty html."""
    ok = F.col("html").isNotNull() & (F.length("html") > 0)
    if "status" in pages.columns:
        ok = ok & (F.col("status") < 400)
    return pages.where(ok)


def heading_candidates(pages: DataFrame, tag: str = "h3") -> DataFrame:
    """One row per heading element of each usable page, in document order, before any length filter.

    Columns: the page's other columns except html, ``position`` (0-based), ``heading``.
    """
    keep = [c for c in pages.columns if c != "html"]
    return usable_pages(pages).select(
        *keep, F.posexplode(extract_headings(F.col("html"), tag)).alias("position", "heading")
    )


def extract_page_headings(pages: DataFrame, tag: str = "h3") -> DataFrame:
    """page_id, position, heading and its length in code points."""
    return heading_candidates(pages.select("page_id", "status", "html"), tag).select(
        "page_id", "position", "heading", code_points(F.col("heading")).alias("n_chars")
    )


def harvest(pages: DataFrame, tag: str = "h3", min_length: int = 15, source: str = "news_page") -> DataFrame:
    """Headline records from fetched pages: titles longer than ``min_length`` code points."""
    cands = heading_candidates(pages.select("page_id", "status", "html", "fetched_at"), tag)
    return cands.where(code_points(F.col("heading")) > min_length).select(
        "page_id",
        "position",
        F.lit(source).alias("source"),
        F.col("heading").alias("title"),
        iso_micros_text(F.col("fetched_at")).alias("scraped_at"),
        utc_date(F.col("fetched_at")).alias("ingest_date"),
        "fetched_at",
    )


def page_stats(pages: DataFrame, tag: str = "h3", min_length: int = 15) -> DataFrame:
    """Per page: usable flag, candidate count, kept count and empty-heading count.

    Candidates are counted in the same map task that parses the page, so no shuffle.
    """
    ok = F.col("html").isNotNull() & (F.length("html") > 0) & (F.col("status") < 400)
    heads = F.when(ok, extract_headings(F.col("html"), tag)).otherwise(F.array().cast("array<string>"))
    return pages.select("page_id", ok.alias("usable"), heads.alias("h")).select(
        "page_id",
        "usable",
        F.size("h").alias("n_candidates"),
        F.size(F.filter("h", lambda x: F.char_length(x) > min_length)).alias("n_kept"),
        F.size(F.filter("h", lambda x: F.char_length(x) == 0)).alias("n_empty"),
    )


def with_timestamp(records: DataFrame) -> DataFrame:
    """Adds ``timestamp``, the scrape text parsed as ISO date-time (NULL when invalid)."""
    return records.withColumn("timestamp", parse_iso_utc(F.col("scraped_at")))


def parse_scrape_times(records: DataFrame) -> DataFrame:
    """One row per distinct scrape-time text with its parsed timestamp."""
    texts = records.select("scraped_at").distinct()
    return texts.select("scraped_at", parse_iso_utc(F.col("scraped_at")).alias("timestamp"))


def dedupe_headlines(records: DataFrame, key: str = "timestamp") -> DataFrame:
    """One headline per (title, timestamp), or per (title, UTC date) with ``key='date'``.

    Titles compare exactly; NULL titles and NULL times form their own groups. The
    survivor's source is the smallest; with the date key its time is the group's earliest.
    Expects a ``timestamp`` column (see ``with_timestamp``).
    """
    if key == "timestamp":
        return records.groupBy("title", "timestamp").agg(F.min("source").alias("source")).select(
            "source", "title", "timestamp"
        )
    if key == "date":
        return (
            records.withColumn("_d", utc_date(F.col("timestamp")))
            .groupBy("title", "_d")
            .agg(F.min("source").alias("source"), F.min("timestamp").alias("timestamp"))
            .select("source", "title", "timestamp")
        )
    raise ValueError(f"key must be 'timestamp' or 'date', not {key!r}")


def rescrape_stats(records: DataFrame) -> DataFrame:
    """Per distinct title: first and last parsed scrape time, distinct times, batches and days."""
    rows = with_timestamp(records.where(F.col("title").isNotNull())).where(F.col("timestamp").isNotNull())
    rows = rows.select("title", "timestamp", "batch_id").distinct()
    return rows.groupBy("title").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("timestamp").alias("n_scrapes"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct(utc_date(F.col("timestamp"))).alias("n_days"),
    )


def normalized_rows(records: DataFrame) -> DataFrame:
    """Rows with a non-empty normalised title and a valid scrape time, with calc_date."""
    rows = with_timestamp(records.where(F.col("title").isNotNull()))
    rows = rows.withColumn("norm", normalize_title(F.col("title")))
    return rows.where((F.col("norm") != "") & F.col("timestamp").isNotNull()).withColumn(
        "calc_date", utc_date(F.col("timestamp"))
    )


def normalized_dedupe(records: DataFrame) -> DataFrame:
    """One row per (UTC date, normalised title): row count, first time and a sample title."""
    rows = normalized_rows(records)
    first = F.min(F.struct("timestamp", "title"))
    return rows.groupBy("calc_date", "norm").agg(F.count("*").alias("n_rows"), first.alias("_f")).select(
        "calc_date", "norm", "n_rows", F.col("_f.timestamp").alias("first_seen"), F.col("_f.title").alias("sample_title")
    )


def approx_distinct_titles(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised titles per day (1% relative std error)."""
    return normalized_rows(records).groupBy("calc_date").agg(
        F.approx_count_distinct("norm", rsd).cast("double").alias("approx_titles")
    )


def reject_reason(records: DataFrame, min_length: int = 15) -> DataFrame:
    """Adds ``reason``: why a harvest would reject the record, NULL when it would keep it."""
    stripped = strip_unicode(F.col("title"))
    return records.withColumn(
        "reason",
        F.when(F.col("title").isNull(), F.lit("null_title"))
        .when(code_points(stripped) <= min_length, F.lit("short_title"))
        .when(parse_iso_utc(F.col("scraped_at")).isNull(), F.lit("bad_time")),
    )


def rejects(records: DataFrame) -> DataFrame:
    """Counts of rejected records per ingest date, source and reason."""
    return (
        reject_reason(records)
        .where(F.col("reason").isNotNull())
        .groupBy("ingest_date", "source", "reason")
        .agg(F.count("*").alias("n_rows"))
    )


def approx_top_titles(records: DataFrame, support: float = 0.002) -> DataFrame:
    """Titles landed more often than ``support`` of all titled rows.

    Counts are exact (a partial aggregate per title before the shuffle), which satisfies
    the heavy-hitter bound with zero error; the threshold is applied after a global count.
    """
    titled = records.where(F.col("title").isNotNull()).select("title")
    counts = titled.groupBy("title").agg(F.count("*").alias("approx_count"))
    total = titled.select(F.count("*")).scalar()
    return counts.where(F.col("approx_count") > total * F.lit(support)).select("title", "approx_count")


def first_reporters(records: DataFrame, min_length: int = 15) -> DataFrame:
    """For each ordered pair of sources with a common story: how often one was earlier, and by how much.

    A story is reduced to one row per source before sources are paired, so a pair meets once per
    story however often it was scraped.
    """
    from quotelake.operators.ranking import nearest_rank_percentiles

    stories = normalized_rows(records).where(code_points(F.col("norm")) > min_length)
    first = stories.groupBy("norm", "source").agg(F.min("timestamp").alias("at"))
    later = first.select("norm", F.col("source").alias("other"), F.col("at").alias("other_at"))
    lead = (F.unix_micros("other_at") - F.unix_micros("at")) / F.lit(3600e6)
    pairs = first.join(later, "norm").where("source <> other").select("source", "other", lead.alias("lead"))
    counts = pairs.groupBy("source", "other").agg(F.count("*").alias("n_shared"), F.count_if(F.col("lead") > 0).alias("n_first"))
    median = nearest_rank_percentiles(pairs.where("lead > 0"), ["source", "other"], "lead", {"median_lead_hours": 0.5}).drop("n")
    return counts.join(median, ["source", "other"], "left")
