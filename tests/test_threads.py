"""Story threads on built rows, including odd ones, against a brute-force grouping."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quotelake.operators.threads import story_threads, subset_links


def test_threads_on_built_rows(spark):
    titles = [
        "Aurelcoin rallies as miners cheer record",
        "aurelcoin  RALLIES as miners cheer record",   # same norm after case and spacing
        "Aurelcoin rallies as miners cheer records",   # overlaps the first strongly
        "Miners cheer as aurelcoin rallies to record",  # one extra word: Jaccard 6/7
        "Ember slumps after exchange hack",
        "Ember slumps after the exchange hack today",  # Jaccard 5/7 with the line above
        "Two words",                                   # fewer than three tokens
        "",
        None,
        "Completely unrelated market wrap headline",
    ]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {r.norm: (r.thread_id, r.thread_size) for r in story_threads(df).collect()}
    first = "aurelcoin rallies as miners cheer record"
    assert got[first] == (first, 3)
    assert got["aurelcoin rallies as miners cheer records"] == (first, 3)
    assert got["miners cheer as aurelcoin rallies to record"] == (first, 3)
    assert got["ember slumps after the exchange hack today"] == ("ember slumps after exchange hack", 2)
    assert got["completely unrelated market wrap headline"][1] == 1
    assert "two words" not in got
    assert len(got) == 7 - 1


def test_threads_on_random_titles(spark):
    r = random.Random(8)
    words = [w + x for w in ("coin", "rally", "bank", "fork", "mine", "fund") for x in "abcdefgh"]
    titles = []
    for _ in range(400):
        old = r.choice(titles).split() if titles and r.random() < 0.6 else r.choices(words, k=r.choice([3, 5, 8, 12]))
        titles.append(" ".join(r.sample([r.choice(words) if r.random() < 0.2 else w for w in old], len(old))))
    check_threads(spark, titles)


def check_threads(spark, titles):
    sets = {t: frozenset(t.split()) for t in titles if len(set(t.split())) >= 3}
    thread = {t: t for t in sets}

    def root(t):
        while thread[t] != t:
            t = thread[t]
        return t

    for a in sets:
        for b in sets:
            if a < b and 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                thread[y] = x
    got = {x.norm: (x.thread_id, x.thread_size) for x in story_threads(spark.createDataFrame([(t,) for t in titles], "title string")).collect()}
    names = {t: root(t) for t in sets}
    assert got == {t: (n, list(names.values()).count(n)) for t, n in names.items()}
    assert 20 < len(set(names.values())) < len(sets) - 50


def test_threads_of_long_and_short_titles(spark):
    r = random.Random(5)
    words = [a + b for a in "abcdefghij" for b in "klmnopq"]
    titles = []
    for _ in range(300):
        old = r.choice(titles).split() if titles and r.random() < 0.7 else r.sample(words, r.choice([8, 11, 13, 16, 22]))
        # Words change, come and go, so that threads hold sets on both sides of the longest listed size.
        titles.append(" ".join([r.choice(words) if r.random() < 0.15 else w for w in old if r.random() < 0.95] + r.sample(words, r.randrange(3))))
    check_threads(spark, titles)


def test_links_grow_with_titles_not_with_pairs(spark):
    rows = [(i, ["this", "week", "markets", "are", "very", f"coin{i}"]) for i in range(400)]  # all 79,800 pairs are similar
    sets = spark.createDataFrame(rows, "node long, toks array<string>").select(
        "node", F.transform("toks", lambda t: F.xxhash64(t)).alias("words"))
    links = subset_links(sets, 3, 5).collect()
    assert {r.a for r in links} == set(range(1, 400)) and {r.b for r in links} == {0}
    assert len(links) < 10 * len(rows)
