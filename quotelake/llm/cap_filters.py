"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere, and a vector passes it if their inner product exceeds
the vector's threshold, set so that a fixed number of filters is passed; close vectors pass many common filters, others hardly any. The directions form a
random product code (Becker, Ducas, Gama and Laarhoven, SODA 2016): a vector is cut into
blocks, each block has a few random code words, and every combination of them is a direction.
That structure lets a vector's filters be listed without trying all directions: sums of two
blocks are matched with sums of the other two. Vectors that share a filter are compared
exactly.

Pairs aren't written out. A task counts the links among the members of a filter, each pair in
its first common filter only, and reports one count and one connected group per vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.permutation_index import usable
from quotelake.operators.components import connected_components
from quotelake.session import cut_lineage

#: Code words per block (of four), number of codes, and directions that each vector passes per code.
CODE_WORDS, CODES, PASSED = 64, 3, 32
#: Members of a filter that meet in one task at a time, twice.
BLOCK = 1_024


class ProductCode:
    """Random directions: after a random rotation, one of the code words in each of four blocks."""

    def __init__(self, size: int, seed: int, words: int = CODE_WORDS):
        draw = np.random.default_rng(seed)
        padded = max(4, -(-size // 4) * 4)
        self.turn = np.linalg.qr(draw.standard_normal((padded, padded)))[0][:size]
        code = draw.standard_normal((4, words, padded // 4))
        self.code, self.words = code / np.linalg.norm(code, axis=2, keepdims=True) / 2, words

    def filters(self, units: np.ndarray, passed: int = PASSED) -> np.ndarray:
        """For each unit vector the numbers of the ``passed`` directions with the greatest inner products.

        The greatest sums of four blocks are found among the greatest sums of the first two and
        of the last two, so the directions themselves are never listed.
        """
        out = []
        for at in range(0, len(units), 256):
            parts = np.einsum("nbd,bwd->nbw", (units[at:at + 256] @ self.turn).reshape(-1, 4, self.turn.shape[1] // 4), self.code)
            halves = []
            for one, two in ((0, 1), (2, 3)):
                sums = (parts[:, one, :, None] + parts[:, two, None]).reshape(len(parts), -1)
                best = np.argpartition(-sums, passed, axis=1)[:, :passed]
                halves.append((best, np.take_along_axis(sums, best, 1)))
            (left, a), (right, b) = halves
            sums = (a[:, :, None] + b[:, None]).reshape(len(parts), -1)
            best = np.argpartition(-sums, passed, axis=1)[:, :passed]
            out.append(np.take_along_axis(left, best // passed, 1) * self.words**2 + np.take_along_axis(right, best % passed, 1))
        return np.concatenate(out)


def _groups(batches, keys: list[str]):
    """The runs of rows with equal keys in batches sorted by them."""
    rest = None
    for b in batches:
        b = b if rest is None else pd.concat([rest, b], ignore_index=True)
        k = b[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((k[1:] != k[:-1]).any(1)) + 1)]
        columns = {c: b[c].to_numpy() for c in b}
        for i, j in zip(cuts, cuts[1:]):
            yield {c: v[i:j] for c, v in columns.items()}
        rest = b.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield {c: rest[c].to_numpy() for c in rest}


def _links(members: dict[str, np.ndarray], least: float) -> tuple | None:
    """Of the members of a filter that have links: ids, linked copies counted here, and the smallest id connected here."""
    own, ids, copies = members["filter"][0], members["id"], members["copies"]
    x = np.frombuffer(b"".join(members["unit"]), float).reshape(len(ids), -1)
    linked = x @ x.T >= least
    linked.flat[::len(ids) + 1] = False
    if members["low"][0] != members["high"][0]:  # pairs inside either block are another group's
        linked &= members["block"][:, None] != members["block"]
    if not linked.any():
        return None
    some = np.flatnonzero(linked.any(1))
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
    root = ids
    while True:
        new = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        if (new == root).all():
            break
        root = new
    # A pair that also shares an earlier filter has been counted there.
    earlier = [(f := np.frombuffer(members["filters"][i], np.int32))[f < own] for i in some]
    seen, at = np.unique(np.concatenate(earlier), return_inverse=True)
    passes = np.zeros((len(some), len(seen)), np.float32)
    passes[np.repeat(np.arange(len(some)), list(map(len, earlier))), at] = 1
    return ids, (linked & (passes @ passes.T == 0)) @ copies, root


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    ``n_links`` counts the other rows with a cosine of ``least`` or more, ``component_id`` is the
    smallest id reachable by such links, and ``kept`` marks the row that carries it. Equal vectors
    are compared once and counted with their multiplicity. Vectors that are null, zero, hold null
    or non-finite components, or differ in length from the longest, link with nothing.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable(F.col("vector")))
    size = good.agg(F.max(F.size("vector"))).first()[0] or 1
    distinct = good.where(F.size("vector") == size).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def decode(batches):
        codes = [ProductCode(size, seed) for seed in range(CODES)]
        for b in batches:
            if len(b):
                x = np.stack(b.vector.to_list()).astype(float)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                passed = np.hstack([c.filters(x) + i * CODE_WORDS**4 for i, c in enumerate(codes)]).astype(np.int32)
                yield pd.DataFrame({"id": b.id, "copies": b.copies, "unit": [u.tobytes() for u in x],
                                    "filters": [f.tobytes() for f in passed], "passed": list(passed)})

    listed = cut_lineage(distinct.mapInPandas(decode, "id long, copies long, unit binary, filters binary, passed array<int>"))
    posts = listed.select("id", F.explode("passed").alias("filter"))
    shared = posts.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    member = posts.join(shared, "filter").select("id", "filter", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"),
                                                 F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    met = member.select("id", "filter", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    keys = ["filter", "low", "high"]

    def verify(batches):
        found = [x for g in _groups(batches, keys) if (x := _links(g, least))]
        if found:
            yield pd.DataFrame(dict(zip(("id", "links", "root"), map(np.concatenate, zip(*found)))))

    found = cut_lineage(met.join(listed.drop("passed"), "id").repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        verify, "id long, links long, root long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(counts, "id", "left").join(groups, F.col("id") == groups["node"], "left")
               .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                       F.coalesce("component", "id").alias("component")))
    out = rows.join(classes, rows["vector"] == classes["same"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical embeddings of a folder."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
