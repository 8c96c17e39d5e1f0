"""quotelake: a Spark-native lake that lines up asset prices with the tone of the news.

Raw price-API responses and fetched news pages are landed as bronze records, shaped into
typed, deduplicated silver tables, scored for headline polarity, and joined into daily
per-asset gold metrics and chart-ready series. Every step is a DataFrame transformation
that Spark partitions, shuffles and optimises; I/O happens only at the edges.

Layout:
    functions/  column expressions (JSON, time, text, HTML headings, labels)
    sources/    table readers, bronze landing and scanning, table sinks
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs that read tables from a folder and compose operators
    streaming/  Structured Streaming versions of the silver and gold refresh
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
