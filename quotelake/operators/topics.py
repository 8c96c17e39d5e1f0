"""Recurring topics of headlines by latent Dirichlet allocation.

The model is fitted by online variational Bayes, which reads a sample of the titles in each step
and keeps one weight per topic and word of a bounded vocabulary, however many titles there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import word_tokens
from quotelake.functions.times import utc_date

#: Words of the vocabulary, the most frequent ones, and the fewest titles that must hold a word.
VOCABULARY, MIN_TITLES = 20_000, 2
MIN_LETTERS = 3
#: Titles read in each of the steps, as far as there are so many.
STEP_TITLES, STEPS = 50_000, 60


@dataclass(frozen=True)
class TopicModel:
    counts: CountVectorizerModel
    topics: LDAModel

    def words(self, n: int = 8) -> list[str]:
        """The ``n`` weightiest words of each topic."""
        rows = self.topics.describeTopics(n).orderBy("topic").collect()
        return [" ".join(self.counts.vocabulary[i] for i in r.termIndices) for r in rows]

    def weigh(self, df: DataFrame) -> DataFrame:
        """Adds ``weights``, each title's share of every topic, for titles with a word of the vocabulary."""
        counted = self.counts.transform(_with_words(df).withColumnRenamed("_words", "_themed"))
        weights = vector_to_array("_topics")
        return self.topics.transform(counted).withColumn("weights", weights).where(F.aggregate(
            "weights", F.lit(0.0), lambda a, x: a + x) > 0).select(*df.columns, "weights")


def _with_words(df: DataFrame) -> DataFrame:
    """Adds the distinct longer words of ``title``."""
    words = F.filter(word_tokens(F.col("title")), lambda w: F.char_length(w) >= MIN_LETTERS)
    return df.where("title IS NOT NULL").withColumn("_words", F.array_distinct(words))


def fit_topics(titles: DataFrame, ignored: DataFrame | None = None, k: int = 8, seed: int = 7) -> TopicModel:
    """Fits ``k`` topics to the distinct titles; words in ``ignored`` (word), such as a lexicon of tone, don't count."""
    rows = _with_words(titles.select("title").distinct())
    # A lexicon has as many words as its languages, so it fits on the driver.
    stop = [] if ignored is None else [r.word for r in ignored.select("word").distinct().collect() if r.word]
    rows = StopWordsRemover(inputCol="_words", outputCol="_themed", stopWords=stop, caseSensitive=True).transform(rows)
    rows = rows.where(F.size("_themed") > 0).persist()
    try:
        counts = CountVectorizer(inputCol="_themed", outputCol="_counts", vocabSize=VOCABULARY, minDF=MIN_TITLES, binary=True).fit(rows)
        share = min(1.0, STEP_TITLES / max(rows.count(), 1))
        lda = LDA(k=k, seed=seed, optimizer="online", maxIter=STEPS, subsamplingRate=share, featuresCol="_counts", topicDistributionCol="_topics",
                  learningOffset=10.0, docConcentration=[0.1] * k, topicConcentration=0.05)
        return TopicModel(counts, lda.fit(counts.transform(rows)))
    finally:
        rows.unpersist()


def topics_by_day(scored: DataFrame, model: TopicModel) -> DataFrame:
    """Per UTC day and topic: its words, its share of the day's headlines and their tone, weighted by how much they are about it."""
    rows = model.weigh(scored.where("timestamp IS NOT NULL").select("title", "timestamp", "sentiment_score"))
    spread = rows.select(utc_date(F.col("timestamp")).alias("calc_date"), "sentiment_score", F.posexplode("weights").alias("topic", "weight"))
    words = F.array(*[F.lit(w) for w in model.words()])
    days = spread.groupBy("calc_date", "topic").agg(
        F.avg("weight").alias("share"), (F.sum(F.col("weight") * F.col("sentiment_score")) / F.sum("weight")).alias("avg_sentiment"),
        F.count("*").alias("n_headlines"))
    return days.select("calc_date", "topic", F.get(words, "topic").alias("words"), "share", "avg_sentiment", "n_headlines")
