"""Jobs: each reads the raw tables from a folder, composes operators and returns a DataFrame.

Every job takes ``(spark, data_dir, ...)`` where ``data_dir`` holds one Parquet table per
raw input (price_polls, quote_ticks, market_files, headline_files, raw_headlines,
news_pages, lexicon). Jobs that publish tables write under a fresh run folder inside the
session's shared checkpoint folder unless an output folder is passed.
"""
