r"""Ranked lexical search turned round: the documents stream past an index of the queries.

A search for a few thousand items over a corpus of any size needs no index of the corpus. The
items' terms go into a small inverted index that every task holds; each document's term counts
run through it once and add to the scores of the items that share a term. A task keeps the best
documents of each item in a bounded heap, and the heaps are merged at the end.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
lower-cased. Scores follow BM25 in whole numbers, so they don't depend on the order of summing:

    w     = floor(1000 ln((2 N + 2) / (2 df + 1)))             weight of a term
    m     = 75 + 25 n N div L                                   length of a document, 100 on average
    score = sum over the item's terms of w ((10^9 tf) div (1000 tf + 12 m))

N documents hold terms, L in all; n, tf and df are a document's terms, the occurrences of a term
in it and the documents that hold the term.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Byte by byte: ASCII letters (in lower case) and digits stay, as do all bytes beyond ASCII; the rest parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Characters of item text in one index. Larger sets of items are searched in blocks, each in its own pass.
BLOCK_CHARS = 20_000_000
#: Documents scored at a time.
CHUNK = 256
#: First the heaps of so many groups of tasks are merged, then the rest, so no task reads the heaps of all.
MERGE_GROUPS = 64


def terms(text: str | None) -> list[bytes]:
    """The text's terms in order, as UTF-8; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def item_index(items: list[tuple[int, list[str]]]) -> SimpleNamespace:
    """Postings of items (id, texts): term number ``i`` lies in the items ``item[start[i]:start[i + 1]]``, ``times`` often."""
    found: dict[bytes, list[tuple[int, int]]] = {}
    for at, (_, texts) in enumerate(items):
        for term, n in Counter(t for text in texts for t in terms(text)).items():
            found.setdefault(term, []).append((at, n))
    flat = np.array([x for postings in found.values() for x in postings], np.int64).reshape(-1, 2)
    return SimpleNamespace(ids=np.array([i for i, _ in items], np.int64), number={t: i for i, t in enumerate(found)},
                           start=np.cumsum([0, *map(len, found.values())]), item=flat[:, 0], times=flat[:, 1])


def matches(index: SimpleNamespace, found: list[bytes]) -> tuple[list[int], list[int]]:
    """Numbers and counts of the index's terms among a document's terms."""
    counts = Counter(found)
    known = counts.keys() & index.number.keys()
    return [index.number[t] for t in known], [counts[t] for t in known]


def _statistics(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """N, L and the df of the index's terms, added up in each task first."""
    def counted(batches):
        ix = index.value
        n_docs = n_terms = 0
        df = np.zeros(len(ix.number), np.int64)
        for b in batches:
            for text in b.text:
                found = terms(text)
                if found:
                    n_docs, n_terms = n_docs + 1, n_terms + len(found)
                    df[matches(ix, found)[0]] += 1
        held = np.flatnonzero(df)
        yield pd.DataFrame({"term": np.concatenate([[-2, -1], held]), "n": np.concatenate([[n_docs, n_terms], df[held]])})

    totals = docs.select("text").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    df = np.zeros(len(index.value.number), np.int64)
    n = {-2: 0, -1: 0}
    for r in totals:
        if r.term < 0:
            n[r.term] = r.n
        else:
            df[r.term] = r.n
    return n[-2], n[-1], df


def _best(docs: DataFrame, index, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's ``k`` best documents of every item."""
    n_docs, n_terms, df = _statistics(docs, index)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df], np.int64)

    def scored(batches):
        ix = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in ix.ids]
        least = np.ones(len(ix.ids), np.int64)  # the score that a document needs to enter the heap

        def flush(ids, row, term, tf, length):
            row, term, tf = (np.array(x, np.int64) for x in (row, term, tf))
            gain = weight[term] * (10**9 * tf // (1000 * tf + 12 * np.array(length, np.int64)[row]))
            size = ix.start[term + 1] - ix.start[term]
            hit = np.repeat(np.arange(len(term)), size)
            posting = np.arange(len(hit)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(ix.start[term], size)
            score = np.zeros((len(ids), len(ix.ids)), np.int64)
            np.add.at(score, (row[hit], ix.item[posting]), gain[hit] * ix.times[posting])
            for d, i in zip(*(x.tolist() for x in np.nonzero(score >= least))):
                heap, entry = heaps[i], (int(score[d, i]), -ids[d])
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
                if len(heap) == k:
                    least[i] = heap[0][0]

        for b in batches:
            for at in range(0, len(b), CHUNK):
                part = b.iloc[at:at + CHUNK]
                row, term, tf, length = [], [], [], []
                for d, text in enumerate(part.text):
                    found = terms(text)
                    length.append(75 + 25 * len(found) * n_docs // max(n_terms, 1))
                    numbers, counts = matches(ix, found)
                    row += [d] * len(numbers)
                    term += numbers
                    tf += counts
                flush(part.doc_id.tolist(), row, term, tf, length)
        best = [(int(ix.ids[i]), -d, s) for i, heap in enumerate(heaps) for s, d in heap]
        yield pd.DataFrame(best, columns=["item_id", "doc_id", "score"]).astype("int64")

    return docs.mapInPandas(scored, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents (doc_id, text) that match each item (item_id, text) best.

    Only scores above 0 count; equal scores go by ascending doc_id. Items that match nothing, such
    as null or empty ones, give no row. Different texts under one item_id are searched as one item,
    repeated rows once. Rows without doc_id or item_id take no part. Documents that share an id
    are ranked each by itself. Very long texts are read whole, one at a time.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / block_chars))
    best = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(
            F.array_sort(F.collect_set("text")).alias("texts"))
        index = docs.sparkSession.sparkContext.broadcast(item_index([(r.item_id, r.texts) for r in own.collect()]))
        found = _best(docs, index, k)
        best = found if best is None else best.unionByName(found)
    order = [F.desc("score"), F.asc("doc_id")]
    group = Window.partitionBy("item_id", "group").orderBy(*order)
    merged = best.withColumn("group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))).withColumn(
        "rank", F.row_number().over(group)).where(F.col("rank") <= k)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder that resemble each of its benchmark items most."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


#: What ``benchmark_matches`` returns, in DuckDB's SQL.
BENCHMARK_MATCHES_SQL = r"""
WITH t AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
q AS (
  SELECT item_id, term, count(*) AS times FROM (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark)
  GROUP BY ALL),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY ALL),
n AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM tf GROUP BY doc_id),
c AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM n),
w AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, c GROUP BY term, docs),
s AS (
  SELECT item_id, doc_id, CAST(sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms)))) AS BIGINT) AS score
  FROM q JOIN tf USING (term) JOIN w USING (term) JOIN n USING (doc_id), c GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM s WHERE score > 0 QUALIFY rank <= 20
"""
