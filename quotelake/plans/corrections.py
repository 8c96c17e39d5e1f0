"""Corrections to headlines that have already reached every layer of the lake.

The lake keeps each layer in a versioned table, so readers see a correction whole. Layers are
corrected from gold down to bronze: each one is worked out from what the layer below will hold,
and a correction that stops halfway still finds its cause below when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.html import extract_heading_pieces
from quotelake.functions.text import code_points
from quotelake.functions.times import iso_micros_text, utc_date
from quotelake.operators import headlines as H
from quotelake.operators import metrics as M
from quotelake.operators import quotes as Q
from quotelake.operators.polarity import Scorer
from quotelake.session import ensure_utc, run_dir
from quotelake.sources import tables
from quotelake.sources.versions import VersionedTable

#: Rows of the first version of a lake, before any correction.
LOADED = "loaded"


class NewsLake:
    """Landed headlines, scored headlines and gold metrics under one folder, each split by its own date."""

    def __init__(self, spark: SparkSession, path: str, lexicon: DataFrame):
        self.scorer = Scorer(lexicon)
        self.bronze = VersionedTable(spark, f"{path}/bronze/news", "ingest_date")
        self.silver = VersionedTable(spark, f"{path}/silver/news", "scrape_date")
        self.quotes = VersionedTable(spark, f"{path}/silver/market", "quote_date")
        self.gold = VersionedTable(spark, f"{path}/gold/daily_metrics", "calc_date")

    def scored(self, records: DataFrame) -> DataFrame:
        """Silver rows of landed records: one per title and time, under the smallest source."""
        rows = H.dedupe_headlines(H.with_timestamp(records))
        return self.scorer.score(rows).withColumn("scrape_date", utc_date(F.col("timestamp")))

    def load(self, records: DataFrame, quotes: DataFrame | None = None) -> None:
        """Fills the layers from landed records and deduplicated quotes; without quotes there is no gold layer."""
        self.bronze.replace_days(records, None, LOADED)
        self.silver.replace_days(self.scored(self.bronze.read()), None, LOADED)
        if quotes is not None:
            self.quotes.replace_days(quotes.withColumn("quote_date", utc_date(F.col("timestamp"))), None, LOADED)
            self.gold.replace_days(M.gold_metrics(self.quotes.read(), self.silver.read()), None, LOADED)

    def retract(self, source: str) -> None:
        """Takes a source out of all layers, as if its records had never landed.

        Where its headline had been chosen among equal ones, the next source takes its place. Only
        dates on which the source appears are written. Earlier versions still hold its records until
        the tables' ``unused_folders`` are deleted.
        """
        own = F.col("source").eqNullSafe(F.lit(source))
        days = [r[0] for r in self.silver.read().where(own).select("scrape_date").distinct().collect()]
        if days:
            rows = self.silver.read(days=days)
            lost = rows.where(own).select(F.struct("title", "timestamp").alias("key"), "sentiment_score", "scrape_date")
            others = H.dedupe_headlines(H.with_timestamp(self.bronze.read().where(~own))).withColumn("key", F.struct("title", "timestamp"))
            restored = others.join(lost, others["key"].eqNullSafe(lost["key"])).select("source", "title", "timestamp", "sentiment_score", "scrape_date")
            silver = rows.where(~own).unionByName(restored)
            self.gold.replace_days(M.gold_metrics(self.quotes.read(days=days), silver), days)
            self.silver.replace_days(silver, days)
        landed = [r[0] for r in self.bronze.read().where(own).select("ingest_date").distinct().collect()]
        if landed:
            self.bronze.replace_days(self.bronze.read(days=landed).where(~own), landed)

    def replace_pages(self, records: DataFrame, pages: DataFrame) -> None:
        """Puts new records in the place of all that ``pages`` (page_id, ingest_date) had given.

        Pages that give nothing any more lose their records. Silver is scored anew for the dates of the pages.
        """
        days = [r[0] for r in pages.select("ingest_date").distinct().collect()]
        landed = self.bronze.read(days=days).join(pages.select("page_id"), "page_id", "left_anti").unionByName(records)
        # A page's headlines carry the time of its fetch, so they lie on its landing date.
        self.silver.replace_days(self.scored(landed), days)
        self.bronze.replace_days(landed, days)


def retract_news_source(spark: SparkSession, data_dir: str, source: str = "coin_desk_feed", lake_dir: str | None = None) -> DataFrame:
    """Removes one news source from a lake that holds all, and returns the gold metrics with the rows this revised."""
    ensure_utc(spark)
    lake = NewsLake(spark, lake_dir or run_dir(spark, "lake"), tables.lexicon(spark, data_dir))
    lake.load(tables.raw_headlines(spark, data_dir), Q.dedupe_quotes(tables.quote_ticks(spark, data_dir)))
    lake.retract(source)
    news = F.struct("sentiment_index", "news_count")
    key = F.struct("calc_date", "coin_id")  # a date can be NULL
    before = lake.gold.read(LOADED).select(key.alias("key"), news.alias("before"))
    after = lake.gold.read().withColumn("key", key)
    return after.join(before, after["key"].eqNullSafe(before["key"]), "left").select(
        *M.GOLD_COLUMNS, (~news.eqNullSafe(F.col("before"))).alias("revised"))


def reharvest_with_separator(spark: SparkSession, data_dir: str, separator: str = " ", tag: str = "h3", min_length: int = 15,
                             source: str = "news_page", lake_dir: str | None = None) -> DataFrame:
    """Harvests all stored pages again with text pieces kept apart, and shows how each day's sentiment shifts.

    The lake first holds the headlines as harvested without a separator. The new records then replace
    those of the same pages, in bronze and in silver.
    """
    ensure_utc(spark)
    pages = H.usable_pages(tables.news_pages(spark, data_dir))
    found = pages.select("page_id", "fetched_at", F.posexplode(extract_heading_pieces(F.col("html"), tag)).alias("position", "pieces"))
    path = lake_dir or run_dir(spark, "lake")
    found.select("*", F.array_join("pieces", "").alias("old"), F.array_join("pieces", separator).alias("new")).write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates").withColumn("ingest_date", utc_date(F.col("fetched_at")))

    def records(title: str) -> DataFrame:
        return candidates.where(code_points(F.col(title)) > min_length).select(
            "page_id", "position", F.lit(source).alias("source"), F.col(title).alias("title"),
            iso_micros_text(F.col("fetched_at")).alias("scraped_at"), "ingest_date")

    lake = NewsLake(spark, path, tables.lexicon(spark, data_dir))
    lake.load(records("old"))
    lake.replace_pages(records("new"), pages.select("page_id", utc_date(F.col("fetched_at")).alias("ingest_date")))

    def by_day(silver: DataFrame, name: str) -> DataFrame:
        return M.daily_sentiment(silver).select("calc_date", F.col("news_volume").alias(f"{name}_count"), F.col("avg_sentiment").alias(f"{name}_index"))

    kept = F.greatest(code_points(F.col("old")), code_points(F.col("new"))) > min_length
    changed = candidates.where(kept).groupBy(F.col("ingest_date").alias("calc_date")).agg(F.count_if(F.col("old") != F.col("new")).alias("n_changed"))
    return (changed.join(by_day(lake.silver.read(LOADED), "old"), "calc_date", "left").join(by_day(lake.silver.read(), "new"), "calc_date", "left")
            .na.fill(0).select("calc_date", "n_changed", "old_count", "new_count", "old_index", "new_index"))
