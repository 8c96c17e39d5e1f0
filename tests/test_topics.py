"""Topics of made-up headlines: titles kept from the model must fall into the topic of their own words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from quotelake.operators.topics import fit_topics, topics_by_day

WORDS = {  # made-up themes with words of their own and a few that all share
    "mining": "miners hashrate rigs blocks power energy cooling farms".split(),
    "court": "judge lawsuit ruling court appeal lawyers fraud verdict".split(),
    "banks": "bank rates loans credit deposit reserve bonds yields".split(),
}


def titles(n, seed):
    r = random.Random(seed)
    themes = [r.choice(list(WORDS)) for _ in range(n)]
    return [(" ".join(r.sample(WORDS[t], 4) + r.sample(["today", "market", "good", "week", "new"], 2)), t) for t in themes]


def test_held_out_titles_fall_into_their_topic(spark):
    schema = "title string, theme string"
    ignored = spark.createDataFrame([("good",)], "word string")
    model = fit_topics(spark.createDataFrame(titles(600, 1) + [(None, ""), ("", ""), ("a b", "")], schema), ignored, k=3)
    assert "good" not in model.counts.vocabulary
    held = model.weigh(spark.createDataFrame(titles(200, 2) + [(None, ""), ("unseen words", "")], schema)).collect()
    assert len(held) == 200
    best = Counter((r.theme, max(range(3), key=r.weights.__getitem__)) for r in held)
    top = {t: max(range(3), key=lambda k: best[t, k]) for t in WORDS}
    assert len(set(top.values())) == 3
    assert sum(best[t, k] for t, k in top.items()) >= 190

    scored = spark.createDataFrame([(t, i % 3, 0.5 if theme == "court" else -0.5) for i, (t, theme) in enumerate(titles(90, 3))],
                                   "title string, day int, sentiment_score double")
    scored = scored.withColumn("timestamp", F.timestamp_seconds(F.col("day") * 86400))
    rows = topics_by_day(scored, model).collect()
    for day in {r.calc_date for r in rows}:
        own = [r for r in rows if r.calc_date == day]
        assert abs(sum(r.share for r in own) - 1) < 1e-6
        assert max(own, key=lambda r: r.avg_sentiment).topic == top["court"]
    assert {w for r in rows if r.topic == top["court"] for w in r.words.split()} & set(WORDS["court"])
