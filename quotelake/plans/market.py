"""Market analytics jobs over the quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import events as E
from quotelake.operators import market as K
from quotelake.operators import metrics as M
from quotelake.operators import quotes as Q
from quotelake.plans.silver import scored_headline_rows
from quotelake.sources import tables


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.daily_market(_quotes(spark, data_dir))


def hourly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low and close per asset."""
    return K.hourly_ohlc(_quotes(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day return of each asset's mean daily price."""
    return K.daily_returns(_daily(spark, data_dir))


def rolling_7d_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving average of each asset's daily mean price."""
    return K.rolling_mean(_daily(spark, data_dir), 7)


def intraday_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each asset's prices within each UTC day."""
    return K.intraday_volatility(_quotes(spark, data_dir))


def market_cap_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's share of the day's total market cap."""
    return K.market_cap_dominance(_quotes(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The assets with the largest absolute 24-hour change per day."""
    return K.top_movers(tables.quote_ticks(spark, data_dir), k)


def stale_poll_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each asset's polled quotes repeat a seen quote time, per day."""
    return K.stale_poll_rate(tables.quote_ticks(spark, data_dir))


def feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 95th-percentile receipt delay per asset."""
    return K.feed_lag_percentiles(tables.quote_ticks(spark, data_dir))


def approx_feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based receipt-delay percentiles per asset."""
    return K.approx_feed_lag_percentiles(tables.quote_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 95th-percentile price per asset and day."""
    return K.approx_price_quantiles(_quotes(spark, data_dir))


def quote_gaps(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Gaps longer than ``minutes`` in each asset's quote history."""
    return K.quote_gaps(_quotes(spark, data_dir), minutes)


def missing_asset_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside each asset's active range without a quote."""
    return K.missing_days(_quotes(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str, tolerance: float = 0.2) -> DataFrame:
    """Quotes straying more than ``tolerance`` from the asset's median price that day."""
    return K.price_anomalies(_quotes(spark, data_dir), tolerance)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A capitalisation-weighted price index of the whole market beside the day's news tone."""
    news = M.daily_sentiment(scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir)))
    return E.market_index(_quotes(spark, data_dir), news)
