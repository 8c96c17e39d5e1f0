"""Polarity scoring: worked examples, both execution paths, and a brute-force scorer."""

from __future__ import annotations

import re

import pytest

from quotelake.operators.polarity import Scorer, score_with
from quotelake.sources import tables
from tests.conftest import scale_dir

# A small test lexicon with exact binary weights.
LEXICON = [
    ("good", "polarity", 0.75), ("bad", "polarity", -0.75), ("best", "polarity", 1.0),
    ("very", "intensifier", 1.5), ("slightly", "intensifier", 0.5),
    ("not", "negator", -0.5), ("no", "negator", -0.5),
]

CASES = [
    ("good", 0.75),
    ("not good", -0.375),
    ("very good", 1.0),
    ("not very good", -0.5),
    ("good good bad", 0.25),
    ("good but bad", 0.0),
    ("Markets open flat", 0.0),
    ("", 0.0),
    (None, 0.0),
    ("VERY GOOD", 1.0),
    ("slightly bad", -0.375),
    ("not slightly bad", 0.1875),
    ("good-bad", 0.0),
    ("no, not good", -0.375),
]


def brute_force_score(text, lexicon):
    if text is None:
        return 0.0
    kinds = {w: (k, v) for w, k, v in lexicon}
    toks = re.findall(r"[^\W\d_]+", text.lower())
    values = []
    for i, t in enumerate(toks):
        if kinds.get(t, (None,))[0] != "polarity":
            continue
        v = kinds[t][1]
        neg_at = i - 1
        if i >= 1 and kinds.get(toks[i - 1], (None,))[0] == "intensifier":
            v = max(-1.0, min(1.0, v * kinds[toks[i - 1]][1]))
            neg_at = i - 2
        if neg_at >= 0 and kinds.get(toks[neg_at], (None,))[0] == "negator":
            v *= -0.5
        values.append(v)
    return sum(values) / len(values) if values else 0.0


def test_worked_examples(spark):
    lex = spark.createDataFrame(LEXICON, "word string, kind string, weight double")
    df = spark.createDataFrame([(t,) for t, _ in CASES], "title string")
    got = {r.title: r.sentiment_score for r in Scorer(lex).score(df).collect()}
    for text, want in CASES:
        assert got[text] == pytest.approx(want), text


def test_matches_brute_force_on_landed_titles(spark):
    folder = scale_dir("odd")
    lex_df = tables.lexicon(spark, folder)
    lex = [(r.word, r.kind, r.weight) for r in lex_df.collect()]
    titles = tables.raw_headlines(spark, folder).select("title").distinct()
    got = Scorer(lex_df).score(titles).collect()
    assert got
    for r in got:
        assert -1.0 <= r.sentiment_score <= 1.0
        assert r.sentiment_score == pytest.approx(brute_force_score(r.title, lex), abs=1e-6), r.title


def test_custom_scorer_failures_score_zero(spark):
    def fragile(text):
        if "boom" in text:
            raise ValueError("made-up failure for the test")
        return len(text) / 100

    df = spark.createDataFrame([("abc",), ("boom",), (None,), ("abcd",)], "title string")
    got = {r.title: r.sentiment_score for r in score_with(df, fragile).collect()}
    assert got == {"abc": pytest.approx(0.03), "boom": 0.0, None: 0.0, "abcd": pytest.approx(0.04)}


def test_hit_rows_average_to_the_score(spark):
    folder = scale_dir("odd")
    scorer = Scorer(tables.lexicon(spark, folder))
    titles = tables.raw_headlines(spark, folder).select("title").where("title is not null").distinct()
    hits = scorer.token_hits(titles).groupBy("title").avg("value").collect()
    scores = {r.title: r.sentiment_score for r in scorer.score(titles).collect()}
    assert hits
    assert all(scores[r.title] == pytest.approx(r[1], abs=1e-6) for r in hits)


def test_lexicon_of_100000_generated_words(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"

    def word(k):
        return "".join(letters[(k // 26 ** p) % 26] for p in range(4)) + "x"

    kinds = ["polarity"] * 6 + ["intensifier", "negator"]
    rows = [(word(k), kinds[k % 8], ((k % 17) - 8) / 8.0 if kinds[k % 8] == "polarity" else
             (1.5 if kinds[k % 8] == "intensifier" else -0.5)) for k in range(100_000)]
    texts = [" ".join(word((i * 7919 + j * 1301) % 103_000) for j in range(i % 9 + 1)) for i in range(400)]
    scorer = Scorer(spark.createDataFrame(rows, "word string, kind string, weight double"))
    got = {r.title: r.sentiment_score for r in scorer.score(spark.createDataFrame([(t,) for t in texts], "title string")).collect()}
    kept = {w for t in texts for w in t.split()}
    few = [r for r in rows if r[0] in kept]
    assert all(got[t] == pytest.approx(brute_force_score(t, few), abs=1e-6) for t in texts)
    assert any(got.values())
