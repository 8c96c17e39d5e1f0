"""Language identification by a string kernel, Nyström landmarks and kernel ridge regression.

Two texts are alike by the share of character n-grams that occur in both (a blended-spectrum
presence kernel, normalised to 1 for equal sets). N-grams are hashed to a fixed number of slots.
A text is described by its kernel values with a few hundred landmark texts; on these values one
ridge regression per language tells it from the rest. A batch of texts is scored by two matrix
products: presences with landmarks, then kernel values with the regression weights.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SIZES = (1, 2, 3)
SLOT_BITS = 14
SLOTS = 1 << SLOT_BITS
#: Texts per language that the model is fitted on, and how many of them are landmarks.
FIT_ROWS, LANDMARKS = 500, 48
RIDGE = 1e-3
#: Texts whose presences are held at a time, and characters hashed at a time.
BATCH, CHUNK = 256, 1 << 20
#: What parts words: all but letters.
GAP = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def slots(text: str | None) -> np.ndarray:
    """The slots of the text's lower-case n-grams, each once; none for null and for text without a letter.

    Whatever stands between words counts as one space, also at both ends.
    """
    words = GAP.sub(" ", (text or "").lower()).strip()
    if not words:
        return np.empty(0, np.int64)
    words, seen = f" {words} ", np.zeros(SLOTS, bool)
    for at in range(0, len(words), CHUNK):
        points = np.frombuffer(words[at:at + CHUNK + max(SIZES) - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.zeros(len(points), np.uint64)
        for n in SIZES:
            code = code[:len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:]
            seen[((code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = True
    return np.flatnonzero(seen)


def presences(texts: list[np.ndarray]) -> np.ndarray:
    """One row per text with 1 / sqrt(its number of slots) at its slots, so that products of rows are kernel values."""
    rows = np.zeros((len(texts), SLOTS), np.float32)
    for row, found in zip(rows, texts):
        row[found] = 1 / np.sqrt(max(len(found), 1))
    return rows


@dataclass(frozen=True)
class LanguageModel:
    """Languages, landmark texts (a column each) and the regression weights of kernel values by language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """One row per text and one column per language, about 1 for the text's own and 0 for others."""
        return presences(texts) @ self.landmarks @ self.weights


def fit(texts: list[np.ndarray], langs: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fits the model; the first ``landmarks`` texts of each language are its landmarks."""
    names, y = np.unique(np.array(langs, object).astype(str), return_inverse=True)
    marks = presences([texts[i] for k in range(len(names)) for i in np.flatnonzero(y == k)[:landmarks]])
    kernel = np.concatenate([presences(texts[i:i + BATCH]) @ marks.T for i in range(0, len(texts), BATCH)]).astype(np.float64)
    target = np.eye(len(names))[y]
    within = (marks @ marks.T).astype(np.float64) + 1e-6 * np.eye(len(marks))
    weights = np.linalg.solve(kernel.T @ kernel + ridge * len(texts) * within, kernel.T @ target)
    return LanguageModel(names.tolist(), marks.T.copy(), weights.astype(np.float32))


def fit_languages(docs: DataFrame, rows: int = FIT_ROWS) -> LanguageModel | None:
    """A model fitted on (doc_id, text, lang); None without a labelled text that has letters.

    Of each language the ``rows`` texts with the smallest hash of their id are used, whatever the
    size of the table. A first cut by that hash leaves a few times as many, so that no language's
    documents have to meet in one task.
    """
    known = docs.where("lang IS NOT NULL").select("doc_id", "text", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)).alias("at"))
    # One row per language name, so small enough for every task.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("n")))
    few = known.join(sizes, "lang").where(F.col("at").cast("double") * F.col("n") < F.lit(4 * rows << 32))

    def described(batches):
        for b in batches:
            found = [slots(t) for t in b.text]
            yield pd.DataFrame({"lang": b.lang, "at": b["at"], "found": found})[[len(f) > 0 for f in found]]

    nth = F.row_number().over(Window.partitionBy("lang").orderBy("at", "doc_id", "text"))
    chosen = few.withColumn("nth", nth).where(F.col("nth") <= rows).select("text", "lang", "at").mapInPandas(
        described, "lang string, at long, found array<int>").toPandas().sort_values(["at", "lang"], kind="stable")
    return fit([np.asarray(f, np.int64) for f in chosen.found], chosen.lang.tolist()) if len(chosen) else None


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """struct<lang_pred, score>: the likeliest learned language and its regression score, cut to 0 to 1.

    ``und`` and 0 for null, for text without a letter and without a model. Texts are read whole.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for at in range(0, len(texts), BATCH):
            found = [slots(t) for t in texts.iloc[at:at + BATCH]]
            values = model.scores(found) if model else np.zeros((len(found), 1))
            for f, v in zip(found, values):
                known = model is not None and len(f) > 0
                langs.append(model.languages[v.argmax()] if known else UNKNOWN)
                scores.append(float(np.clip(v.max(), 0, 1)) if known else 0.0)
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return predicted(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document of a folder, and whether the document was held out from learning.

    A fifth of the documents, by a checksum of their id, is held out to measure the accuracy on.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = fit_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
