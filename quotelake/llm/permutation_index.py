"""Approximate nearest neighbours with a permutation index.

Vectors that are close see a set of fixed pivots in much the same order. Every vector is
represented by the ranks of its nearest pivots and posted in the inverted file of each of
them. A query reads the inverted files of its own nearest pivots and sums up the differences
in rank (Spearman's footrule, a pivot missing from a list counting as the rank after the
last). The candidates with the smallest sums are compared on the original vectors. Where
vectors differ in length, the sums are turned into similarities and weighed by the length, as
the inner product is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PIVOTS, NEAREST = 128, 124
#: Share of the rows that is compared on the original vectors.
SHARE = 0.2
#: Index rows and queries that meet in one task.
BLOCK, CHUNK = 8_192, 1_024


def usable(vector: Column) -> Column:
    """True for a vector that is not null, empty or zero and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(index: pd.DataFrame, queries: pd.DataFrame, top: int, share: float) -> pd.DataFrame:
    ids, vectors = index.id.to_numpy(), np.stack(index.vector.to_list()).astype(float)
    ranks = np.frombuffer(b"".join(index.ranks), np.uint8).reshape(len(ids), -1)
    files = np.ascontiguousarray(ranks.T)  # one inverted file per pivot
    length = np.linalg.norm(vectors, axis=1).astype(np.float32)
    keep = min(len(ids), max(5 * top, int(np.ceil(share * len(ids)))))
    out = []
    for q, vector, own in zip(queries.id, queries.vector, queries.ranks):
        own = np.frombuffer(own, np.uint8)
        near = np.flatnonzero(own < NEAREST)
        posts, rank = files[near], own[near, None]
        footrule = (np.maximum(posts, rank) - np.minimum(posts, rank)).sum(0, dtype=np.uint16)
        # Vectors at right angles have about the mean footrule. With equal lengths this is the footrule's own order.
        unlike = length * (footrule / max(1, footrule.mean()) - 1)
        found = np.argpartition(unlike, keep - 1)[:keep] if keep < len(ids) else np.arange(len(ids))
        found = found[ids[found] != q]
        score = vectors[found] @ np.asarray(vector, float)
        best = np.lexsort((ids[found], -score))[:top]
        out.append(pd.DataFrame({"query_id": q, "vec_id": ids[found[best]], "score": score[best]}))
    return pd.concat(out)


def nearest_neighbours(vectors: DataFrame, queries: Column, top: int = 20, share: float = SHARE,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``top`` rows of greatest inner product for each query row.

    ``queries`` is a condition that picks the query rows; each is searched among all other rows.
    Equal scores go by the smaller id. Vectors that are null, zero, hold null or non-finite
    components, or differ in length from the longest, take no part. Fewer candidates give fewer
    rows. The pivots are the ``PIVOTS`` rows with the smallest hash of their id. Work is dealt in
    blocks of rows and chunks of queries, so no task holds more than one of each.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(usable(F.col("vector")))
    size = rows.agg(F.max(F.size("vector")).alias("size"), F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("asks")).first()
    blocks, chunks = -(-(size.n or 1) // BLOCK), -(-(size.asks or 1) // CHUNK)
    rows = rows.where(F.size("vector") == (size["size"] or 0))
    pivots = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()], float)
    if len(pivots):
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def with_ranks(batches):
        for b in batches:
            if len(b):
                order = np.argsort(-(np.stack(b.vector.to_list()).astype(float) @ pivots.T), axis=1, kind="stable")
                ranks = np.empty(order.shape, np.uint8)
                np.put_along_axis(ranks, order, np.minimum(np.arange(order.shape[1]), NEAREST).astype(np.uint8)[None], axis=1)
                yield b.assign(ranks=[r.tobytes() for r in ranks])

    kind = vectors.schema[vector_col].dataType.simpleString()
    ranked = rows.mapInPandas(with_ranks, f"id long, vector {kind}, asks boolean, ranks binary")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = ranked.select("id", "vector", "ranks", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                          every(chunks).alias("chunk"))
    asking = ranked.where("asks").select("id", "vector", "ranks", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"),
                                         every(blocks).alias("block"))

    def search(x: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if not len(x) or not len(q):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(x, q, top, share)

    found = index.groupBy("block", "chunk").cogroup(asking.groupBy("block", "chunk")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= top)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, to judge an embedding model by its neighbourhoods."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
