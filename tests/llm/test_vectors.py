"""Vector operators against brute force on rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import cap_filters, permutation_index

ODD = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    x = draw.standard_normal((500, 16))
    near = x[:60] + 0.15 * draw.standard_normal((60, 16))
    hot = x[100] + 0.05 * draw.standard_normal((80, 16))
    return np.vstack([x, near, hot, x[:30], 3 * x[30:40]]).astype("f4").astype(float)


def frame(spark, vectors):
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(10_000 + i * 20, v, 0) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")


def test_near_duplicate_vectors_equal_brute_force(spark, vectors):
    got = {r.vec_id: r for r in cap_filters.near_duplicate_vectors(frame(spark, vectors)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    while (new := np.where(linked, group, len(unit)).min(1)).tolist() != group.tolist():
        group = new
    assert len(got) == len(vectors) + len(ODD)
    missed = linked.sum() - len(unit) - sum(got[i].n_links for i in range(len(unit)))
    assert 0 <= missed <= 0.01 * linked.sum()
    assert sum(got[i].component_id != group[i] for i in range(len(unit))) <= 2
    for i in range(len(ODD)):
        r = got[10_000 + i * 20]
        assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
    assert cap_filters.near_duplicate_vectors(frame(spark, vectors).limit(0)).count() == 0


def test_neighbours_reach_nine_tenths_of_brute_force(spark, vectors):
    rows = permutation_index.nearest_neighbours(frame(spark, vectors), F.col("vec_id") % 20 == 0, top=10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    asked = range(0, len(vectors), 20)
    assert found.keys() == set(asked)
    hits = 0
    for q in asked:
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(len(score)), -score)) if i != q][:10]
        hits += len({i for i, _ in found[q]} & set(best))
        assert found[q] == sorted(found[q], key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(score[i], rel=1e-12) for i, s in found[q])
    assert hits >= 0.9 * 10 * len(asked)
    few = permutation_index.nearest_neighbours(frame(spark, vectors).where("vec_id < 5"), F.lit(True))
    assert few.count() == 20
    assert permutation_index.nearest_neighbours(frame(spark, vectors).limit(0), F.lit(True)).count() == 0
