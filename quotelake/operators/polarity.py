"""Headline polarity from a lexicon, with intensifiers and negation.

Definition:
1. tokens are the maximal runs of Unicode letters in the lower-cased text;
2. a token whose lexicon kind is 'polarity' is a hit valued at its weight;
3. if the token right before a hit is an intensifier, the value is multiplied by the
   intensifier's weight and clamped to [-1, 1];
4. if the token right before the hit, or right before that intensifier, is a negator,
   the value is multiplied by -0.5;
5. the score is the mean of the hit values as a 32-bit float; no hits, empty text and
   NULL give 0.0.

The lexicon becomes one constant of the scoring expression: a table of small maps, in which a
token looks up the bucket of its hash. Scoring is then a per-row expression without join or
shuffle, the same for batches and streams and for lexicons of any size.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import word_tokens

WORDS_PER_BUCKET = 8
HASH_SLOTS = 1 << 20
_ENTRY = "struct<kind:string,weight:double>"


def _lookup(lexicon: DataFrame) -> Callable[[Column], Column]:
    """A token -> struct<kind, weight> expression over the words of a lexicon.

    A lexicon has as many words as its languages, so it fits on the driver. It's handed over as
    one JSON text, which Spark turns into a constant when it plans the query. Of a repeated word
    the greatest (kind, weight) counts.
    """
    rows = lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(F.max(F.struct("kind", "weight")).alias("e")).select(
        "word", F.pmod(F.hash("word"), F.lit(HASH_SLOTS)).alias("slot"), "e.kind", "e.weight").collect()
    buckets = 1
    while buckets * WORDS_PER_BUCKET < len(rows) and buckets < HASH_SLOTS:
        buckets *= 2
    grouped: list[dict] = [{} for _ in range(buckets)]
    for r in rows:
        grouped[r.slot % buckets][r.word] = {"kind": r.kind, "weight": r.weight}
    table = F.from_json(F.lit(json.dumps(grouped)), f"array<map<string,{_ENTRY}>>")

    def lookup(token: Column) -> Column:
        return F.try_element_at(F.get(table, F.pmod(F.hash(token), F.lit(buckets))), token)

    return lookup


def _hit_structs(tokens: Column, entries: Column) -> Column:
    """array<struct<word, value, negated>> of the hits, given tokens and their lexicon entries."""

    def entry_at(i: Column) -> Column:
        return F.when(i >= 0, F.try_element_at(entries, i + 1))

    def one(e: Column, i: Column) -> Column:
        prev = entry_at(i - 1)
        intensified = F.coalesce(prev["kind"] == "intensifier", F.lit(False))
        base = F.when(
            intensified, F.least(F.greatest(e["weight"] * prev["weight"], F.lit(-1.0)), F.lit(1.0))
        ).otherwise(e["weight"])
        neg = F.when(intensified, entry_at(i - 2)).otherwise(prev)
        negated = F.coalesce(neg["kind"] == "negator", F.lit(False))
        return F.struct(
            F.element_at(tokens, i + 1).alias("word"),
            F.when(negated, base * F.lit(-0.5)).otherwise(base).alias("value"),
            negated.alias("negated"),
            F.coalesce(e["kind"] == "polarity", F.lit(False)).alias("is_hit"),
        )

    return F.filter(F.transform(entries, one), lambda h: h["is_hit"])


def _mean_score(hits: Column) -> Column:
    """Mean hit value as a float, 0.0 without hits; one pass over the hits array."""
    start = F.struct(F.lit(0.0).cast("double").alias("s"), F.lit(0).cast("int").alias("n"))
    folded = F.aggregate(
        hits, start,
        lambda acc, h: F.struct((acc["s"] + h["value"]).alias("s"), (acc["n"] + 1).alias("n")),
        lambda acc: F.when(acc["n"] > 0, acc["s"] / acc["n"]).otherwise(F.lit(0.0)),
    )
    return F.coalesce(folded, F.lit(0.0)).cast("float")


class Scorer:
    """Scores text columns against one lexicon (word, kind, weight)."""

    def __init__(self, lexicon: DataFrame):
        self.lookup = _lookup(lexicon)

    def _with_hits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Adds ``_hits``; tokens and their lexicon entries are materialised once per row."""
        staged = df.withColumn("_toks", word_tokens(F.col(text_col)))
        staged = staged.withColumn("_lex", F.transform("_toks", self.lookup))
        return staged.withColumn("_hits", _hit_structs(F.col("_toks"), F.col("_lex"))).drop("_toks", "_lex")

    def score(self, df: DataFrame, text_col: str = "title", out_col: str = "sentiment_score") -> DataFrame:
        """Adds ``out_col``, the polarity of ``text_col`` (0.0 for NULL text)."""
        scored = self._with_hits(df, text_col).withColumn(out_col, _mean_score(F.col("_hits")))
        return scored.drop("_hits")

    def token_hits(self, df: DataFrame, text_col: str = "title") -> DataFrame:
        """One row per hit: the frame's columns plus word, value and negated.

        Tokens are exploded with their positions and each hit is valued with plain array
        lookups of its two predecessors, so no lambda runs under the generator.
        """
        staged = df.withColumn("_toks", word_tokens(F.col(text_col)))
        staged = staged.withColumn("_lex", F.transform("_toks", self.lookup))
        rows = staged.select("*", F.posexplode("_lex").alias("_i", "_e")).where(F.col("_e.kind") == "polarity")
        i = F.col("_i")
        prev = F.when(i >= 1, F.element_at("_lex", i))
        prev2 = F.when(i >= 2, F.element_at("_lex", i - 1))
        intensified = F.coalesce(prev["kind"] == "intensifier", F.lit(False))
        base = F.when(
            intensified, F.least(F.greatest(F.col("_e.weight") * prev["weight"], F.lit(-1.0)), F.lit(1.0))
        ).otherwise(F.col("_e.weight"))
        negated = F.coalesce(F.when(intensified, prev2["kind"]).otherwise(prev["kind"]) == "negator", F.lit(False))
        return rows.select(
            *df.columns,
            F.element_at("_toks", i + 1).alias("word"),
            F.when(negated, base * F.lit(-0.5)).otherwise(base).alias("value"),
            negated.alias("negated"),
        )


def score_titles(df: DataFrame, lexicon: DataFrame, text_col: str = "title") -> DataFrame:
    """Adds ``sentiment_score`` for ``text_col``."""
    return Scorer(lexicon).score(df, text_col)


def score_with(df: DataFrame, scorer: Callable[[str], float], text_col: str = "title",
               out_col: str = "sentiment_score") -> DataFrame:
    """Applies a caller-supplied text scorer in Arrow batches; 0.0 for any row it fails on.

    A failure on one row (an exception, a NULL text, a non-finite or non-numeric result)
    scores that row 0.0 and leaves the rest of the batch untouched.
    """

    def guarded(text):
        try:
            value = float(scorer(text))
        except Exception:
            return 0.0
        return value if value == value and abs(value) != float("inf") else 0.0

    @F.pandas_udf("float")
    def _score(texts: pd.Series) -> pd.Series:
        return texts.map(guarded).astype("float32")

    return df.withColumn(out_col, _score(F.col(text_col)))
