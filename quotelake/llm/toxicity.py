"""Severity of abusive language by cumulative-link ordinal regression.

Severity grades are ordered (0 clean, then milder to worse), so one weight vector is shared
by all thresholds: P(grade >= k) = sigmoid(w . x - t_k) with t_1 < t_2 < ... The score of a
document is its expected grade, the sum of these probabilities.

Features are the presence of words and of word beginnings (which carry over to unseen
inflections and compounds). Only those that occur markedly more often in graded documents
are kept, so long clean texts don't gather weight from noise. The model is fitted on a
bounded sample of labelled rows; scoring reads every document whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
#: Letters of a word's beginnings; longer words only.
STEMS = (4, 6)
#: Labelled documents used to fit the model, and features it may keep.
MAX_FIT_ROWS = 20_000
MAX_FEATURES = 5_000


def features(text: str | None) -> set[str]:
    """Distinct lower-case words, and beginnings of the longer ones marked by a trailing dash."""
    words = set(WORDS.findall((text or "").lower()))
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature, and the ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def probabilities(self, text: str | None) -> list[float]:
        """P(grade >= k) for k = 1, 2, ..."""
        # Sorted, so that the sum doesn't depend on the order in which a set is read.
        x = sum(self.weights[f] for f in sorted(features(text) & self.weights.keys()))
        return [float(1 / (1 + np.exp(np.clip(t - x, -50, 50)))) for t in self.thresholds]


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_features: int, n_grades: int,
                steps: int = 400, rate: float = 0.1, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds; rows hold the indices of present features."""
    size = np.array([len(r) for r in rows])
    at, col = np.repeat(np.arange(len(rows)), size), np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    w, free = np.zeros(n_features), np.concatenate([[1.0], np.zeros(n_grades - 2)])  # first threshold, log gaps
    share = np.bincount(grades, minlength=n_grades) / len(grades)
    free[0] = np.log((share[0] + 1e-3) / (1 - share[0] + 1e-3))
    state = [np.zeros(n_features + n_grades - 1) for _ in range(2)]
    for step in range(1, steps + 1):
        t = free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])
        x = np.bincount(at, w[col], len(rows))
        above = 1 / (1 + np.exp(np.clip(t - x[:, None], -50, 50)))  # P(grade >= k)
        upper = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        i = np.arange(len(rows))
        p = np.maximum(upper[i, grades] - upper[i, grades + 1], 1e-12)
        slope = upper * (1 - upper)
        by_lower, by_upper = slope[i, grades] / p, slope[i, grades + 1] / p
        dx = (by_upper - by_lower) / len(rows)  # of the loss by x
        dt = np.bincount(np.concatenate([grades, grades + 1]), np.concatenate([by_lower, -by_upper]),
                         n_grades + 1)[1:n_grades] / len(rows)
        tail = np.cumsum(dt[::-1])[::-1]
        grad = np.concatenate([np.bincount(col, dx[at], n_features) + ridge * w, [tail[0]], tail[1:] * np.exp(free[1:])])
        state[0] = 0.9 * state[0] + 0.1 * grad
        state[1] = 0.999 * state[1] + 0.001 * grad**2
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-9)
        w, free = w - move[:n_features], free - move[n_features:]
    return w, free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])


def severity_grades(rows: list[np.ndarray], toxic: np.ndarray, sizes: np.ndarray, n_grades: int = 3) -> np.ndarray:
    """Grades from yes/no labels: 0 for clean, then 1, 2, ... by equal shares of the density of marked features."""
    density = np.array([len(r) for r in rows]) / np.maximum(sizes, 1)
    own = np.sort(density[toxic == 1])
    cuts = own[[len(own) * k // (n_grades - 1) for k in range(1, n_grades - 1)]] if len(own) else []
    return np.where(toxic == 1, 1 + np.searchsorted(cuts, density, side="right"), 0)


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS,
                 max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fits the model on documents with a yes/no ``toxic`` label.

    At most ``max_rows`` labelled documents are used, those with the smallest hash of their id,
    whatever the size of the tables. Documents without text or label are left out. Without a
    toxic and a clean document the model has no weights and calls everything clean.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id")

    def by_document(batches):
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "toxic": b.toxic, "features": [sorted(features(t)) for t in b.text]})

    kept = sample.mapInPandas(by_document, "doc_id long, toxic int, features array<string>").persist()
    try:
        totals = {r.toxic: r.n for r in kept.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
        n1, n0 = totals.get(1, 0), totals.get(0, 0)
        if not n1 or not n0:
            return SeverityModel({}, (50.0, 51.0))
        counts = kept.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
            F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
        rate = (F.col("n1") + F.col("n0")) / (n1 + n0)
        z = (F.col("n1") / n1 - F.col("n0") / n0) / F.sqrt(rate * (1 - rate) * (1 / n1 + 1 / n0) + 1e-12)
        names = sorted(r.feature for r in counts.where((F.col("n1") >= 3) & (z >= 4))
                       .orderBy(F.desc(z), "feature").limit(max_features).collect())
        index = {f: i for i, f in enumerate(names)}

        def indices(batches):
            for b in batches:
                yield pd.DataFrame({"doc_id": b.doc_id, "toxic": b.toxic, "size": [len(x) for x in b.features],
                                    "at": [[index[f] for f in x if f in index] for x in b.features]})

        rows = kept.mapInPandas(indices, "doc_id long, toxic int, size int, at array<int>").toPandas().sort_values("doc_id")
    finally:
        kept.unpersist()
    at, toxic = [np.asarray(x, np.int64) for x in rows["at"]], rows["toxic"].to_numpy()
    grades = severity_grades(at, toxic, rows["size"].to_numpy())
    w, t = fit_ordinal(at, grades, len(names), 3)
    return SeverityModel(dict(zip(names, w.tolist())), tuple(t.tolist()))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Adds ``severity`` (expected grade) and ``is_toxic`` (more likely graded than clean) to (doc_id, text).

    Null and empty texts have no features and get the model's base rate. One row per input row.
    """
    def score(batches):
        for b in batches:
            p = [model.probabilities(t) for t in b.text]
            yield pd.DataFrame({"doc_id": b.doc_id, "severity": [sum(x) for x in p], "is_toxic": [x[0] > 0.5 for x in p]})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, severity double, is_toxic boolean")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of abuse in every document, from a model fitted on the folder's labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_severity(docs, fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probabilities(t)[0] <= 0.5 for t in texts], dtype=bool)

    return docs.where(clean(F.col("text")))
