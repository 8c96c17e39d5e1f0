"""Research jobs: correlation of news tone with returns, and models built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import events as E
from quotelake.operators import market as K
from quotelake.operators import metrics as M
from quotelake.operators import models as ML
from quotelake.operators import news as N
from quotelake.operators import quotes as Q
from quotelake.operators import research as RS
from quotelake.plans.silver import scored_headline_rows
from quotelake.sources import tables


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.daily_returns(Q.daily_market(Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))))


def _daily_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_sentiment(scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir)))


def price_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the correlation (and slope) of daily returns with the day's sentiment index."""
    pairs = RS.pair_with_sentiment(_returns(spark, data_dir), _daily_news(spark, data_dir))
    return RS.correlation_by_asset(pairs)


def lagged_sentiment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the correlation of each return with the previous return day's sentiment."""
    pairs = RS.pair_with_sentiment(_returns(spark, data_dir), _daily_news(spark, data_dir), lagged=True)
    return RS.correlation_by_asset(pairs, with_slope=False)


def cross_asset_return_correlation(spark: SparkSession, data_dir: str, min_common: int = 20) -> DataFrame:
    """Pairwise correlation of daily returns between assets with enough common dates."""
    return RS.cross_asset_correlation(_returns(spark, data_dir), min_common)


def sentiment_return_model(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Per asset OLS of the next daily return on the day's sentiment and return."""
    training = RS.next_return_rows(_returns(spark, data_dir), _daily_news(spark, data_dir))
    return RS.sentiment_return_model(training, min_rows)


def next_day_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression direction forecasts, trained on earlier days and held out on later ones."""
    rows = ML.direction_rows(_returns(spark, data_dir), _daily_news(spark, data_dir))
    return ML.train_direction_model(rows)


def asset_regime_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Asset-days clustered into market regimes by return, volatility and sentiment."""
    quotes = Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))
    rows = ML.regime_rows(K.daily_returns(Q.daily_market(quotes)), K.intraday_volatility(quotes),
                          _daily_news(spark, data_dir))
    return ML.cluster_regimes(rows, k)


def learn_lexicon_weights(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """A polarity lexicon learned from headlines and the price reactions that followed them."""
    scored = scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))
    quotes = Q.dedupe_quotes(tables.quote_ticks(spark, data_dir))
    reactions = N.price_reaction(scored, quotes, tables.quote_ticks(spark, data_dir).select("coin_id"))
    return ML.learn_weights(reactions, tables.lexicon(spark, data_dir), min_count)


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news source: how well its day sentiment lines up with next-day returns."""
    scored = scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))
    return RS.source_reliability(_returns(spark, data_dir), scored)


def _quotes_and_news(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ticks = tables.quote_ticks(spark, data_dir)
    scored = scored_headline_rows(tables.raw_headlines(spark, data_dir), tables.lexicon(spark, data_dir))
    return Q.dedupe_quotes(ticks), scored, ticks.select("coin_id")


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How assets move against the market in the days around good and bad news about them."""
    return E.event_study(*_quotes_and_news(spark, data_dir))


def sentiment_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading on yesterday's news, day by day, beside holding everything."""
    return E.backtest(*_quotes_and_news(spark, data_dir))


def hourly_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gapless hourly table of prices, returns, volatility and recent news per asset."""
    return E.hourly_panel(*_quotes_and_news(spark, data_dir))


def news_forecast_gain(spark: SparkSession, data_dir: str, min_cases: int = 30) -> DataFrame:
    """Whether news improves forecasts of the next daily return: errors with and without sentiment, from past days only."""
    returns = E.close_returns(Q.dedupe_quotes(tables.quote_ticks(spark, data_dir)))
    return RS.forecast_gain(RS.forecasts(returns, _daily_news(spark, data_dir), min_cases))
