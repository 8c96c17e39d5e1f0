"""Reversed search, language identification and the prefix trie against brute force, on rows built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from quotelake.llm import language_kernel, prefix_trie, reversed_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    """The definition, one item and document at a time."""
    counts = [(d, Counter(terms(t))) for d, t in docs]
    total = sum(sum(c.values()) for _, c in counts)
    n = sum(bool(c) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            scores += [(-score, d)] if score else []
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return out


def test_reversed_search(spark):
    r = random.Random(3)
    words = ["the", "The", "été", "Été", "x1", "日本", "a_b", "don't", "Zug", "zug", " ", "naïve x"]
    docs = [(i, " ".join(r.choices(words, k=r.choice([0, 1, 3, 30])))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "the " * 50_000), (304, docs[7][1]), (305, docs[7][1])]
    items = [(1, "the zug"), (2, "naïve x1 x1 日本"), (3, None), (4, ""), (5, "unseen"), (-6, "THE a b"), (7, docs[7][1])]
    want = ranked(docs, items, 5)
    doc_frame = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, item_id string, rank int").repartition(7)
    item_frame = spark.createDataFrame([(*i, 1.0) for i in items] + [(1, "the zug", 1.0)], "item_id long, text string, score double")
    assert sorted(map(tuple, reversed_search.search(doc_frame, item_frame, 5).collect())) == sorted(want)
    assert sorted(map(tuple, reversed_search.search(doc_frame, item_frame, 5, block_chars=10).collect())) == sorted(want)
    assert reversed_search.search(doc_frame.limit(0), item_frame, 5).count() == 0
    assert reversed_search.search(doc_frame, item_frame.limit(0), 5).count() == 0
    con = duckdb.connect()
    con.register("documents", pd.DataFrame(docs, columns=["doc_id", "text"]))
    con.register("benchmark", pd.DataFrame(items, columns=["item_id", "text"]))
    assert sorted(con.execute(reversed_search.BENCHMARK_MATCHES_SQL).fetchall()) == sorted(ranked(docs, items, 20))


def test_language_of_held_out_texts(spark):
    # Made-up languages: each builds words from syllables of its own and a few that all share.
    r = random.Random(5)
    own = {"aa": ["sch", "ung", "ein"], "bb": ["que", "eau", "oix"], "cc": ["ção", "nho", "lha"]}
    rows = []
    for i in range(900):
        lang = "aa" if i % 3 else r.choice(["bb", "cc"])
        words = ["".join(r.choices(own[lang] + ["ta", "ri"], k=3)) for _ in range(r.choice([3, 40]))]
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else " ".join(words), lang))
    schema = "doc_id long, text string, lang string"
    model = language_kernel.fit_languages(spark.createDataFrame(rows[:600] + [(1000, None, "aa"), (None, "x", None), (1001, "12", "dd")], schema))
    assert model.languages == ["aa", "bb", "cc"]
    odd = [(None, None, "aa"), (901, "", "aa"), (902, "12 ?!", "aa"), (903, "schungein " * 200_000, "und"), (903, "schungein", None)]
    got = spark.createDataFrame(rows[600:] + odd, schema).withColumn("score", F.lit("x")).select(
        "doc_id", "lang", language_kernel.language_of(F.col("text"), model).alias("p")).collect()
    assert [tuple(x.p) for x in got[300:303]] == [("und", 0.0)] * 3
    assert [x.p.lang_pred for x in got[303:]] == ["aa", "aa"]
    assert sum(x.lang == x.p.lang_pred for x in got[:300]) >= 297
    assert all(0 <= x.p.score <= 1 for x in got)
    assert language_kernel.fit_languages(spark.createDataFrame([], schema)) is None
    assert spark.range(1).select(language_kernel.language_of(F.lit("abc"), None).alias("p")).first().p.lang_pred == "und"


def trie(conversations):
    """Rows of the trie of {conv_id: turns}, node by node."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda x: (x[1], x[0]))


def test_prefix_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 7)  # so that lists of ids span several blocks
    r = random.Random(9)
    # Made-up turns; few texts, so that many conversations share their starts or all of their turns.
    said = [("user", "é"), ("user", ""), ("", "hello"), ("system", "be brief"), ("assistant", "x" * 5000)]
    conversations = {c: tuple(r.choices(said, weights=[9, 1, 1, 1, 1], k=r.choice([0, 1, 1, 2, 6]))) for c in range(-5, 195)}
    rows = [(c, None if d == 0 else d, role or None, text or None, 1) for c, turns in conversations.items()
            for d, (role, text) in enumerate(turns)] + [(None, 1, "user", "x", 1)]
    r.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")

    def found(*args):
        return sorted((tuple(x) for x in prefix_trie.prefix_trie(*args).collect()), key=lambda x: (x[1], x[0]))

    assert found(frame, ids) == trie(conversations)
    assert found(frame) == trie({c: t for c, t in conversations.items() if t})
    assert found(frame.limit(0)) == []
    twice = frame.where("conv_id = 100").unionByName(frame.where("conv_id = 100"))
    assert {x[3] for x in found(twice)} <= {1}
