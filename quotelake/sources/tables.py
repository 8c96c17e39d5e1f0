"""Readers for the raw input tables, stored as Parquet under one folder.

Each reader projects the declared columns so Catalyst prunes the scan, and leaves
filters to the caller so they are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def price_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "price_polls"), schemas.PRICE_POLLS)


def quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "quote_ticks"), schemas.QUOTE_TICKS)


def market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "market_files"), schemas.BRONZE_FILES)


def headline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "headline_files"), schemas.BRONZE_FILES)


def raw_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "raw_headlines"), schemas.RAW_HEADLINES)


def news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "news_pages"), schemas.NEWS_PAGES)


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "lexicon"), schemas.LEXICON)
