"""Vector search against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.llm import vector_search


def compared(rows, asked, k):
    """query id -> [(id, score)], the best first."""
    sound = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    return {
        q: sorted(((i, float(np.einsum("i,i->", w, v))) for i, v in sound if i != q), key=lambda x: (-x[1], x[0]))[:k]
        for q, w in sound if asked(q)
    }


def found(df, k, **more):
    out: dict = {}
    for r in nearest(df, k, **more):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def nearest(df, k, **more):
    return vector_search.nearest_vectors(df, F.col("vec_id") % 5 == 0, k=k, **more).orderBy("query_id", "rank").collect()


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, key string")


def test_copies_ties_and_unusable_vectors(spark):
    r = np.random.default_rng(1)
    some = r.integers(-2, 3, (40, 4)).astype(float)
    rows = [(i, some[i % 40].tolist()) for i in range(90)] + [(i, [1.0, 1.0, 0.0, 2.0]) for i in range(100, 160)]
    rows += [(200, None), (205, [0.0] * 4), (210, [1.0, None, 1.0, 1.0]), (215, [float("nan"), 1.0, 1.0, 1.0]), (None, [1.0] * 4), (220, [float("inf"), 0.0, 0.0, 0.0])]
    assert found(table(spark, [*rows, (225, [1.0])]), 7) == compared(rows, lambda q: q % 5 == 0, 7)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0])]
    assert found(table(spark, rows), 20) == compared(rows, lambda q: q % 5 == 0, 20)
    assert nearest(table(spark, rows[:1]), 20) == nearest(table(spark, [(0, None)]), 20) == nearest(table(spark, rows[1:]), 20) == []


@pytest.mark.parametrize("block", [20_000, 50])
def test_recall_of_held_out_queries(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    monkeypatch.setattr(vector_search, "CALIBRATION", 50)
    monkeypatch.setattr(vector_search, "LEAF", 60)
    r = np.random.default_rng(2)
    centres = r.normal(size=(30, 16))
    data = (centres[r.integers(0, 30, 3000)] + 0.5 * r.normal(size=(3000, 16))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    truth = compared(rows, lambda q: q % 5 == 0, 10)
    got = found(table(spark, rows), 10)
    assert all(len(got[q]) == 10 for q in truth)
    share = np.mean([len({i for i, _ in got[q]} & {i for i, _ in truth[q]}) / 10 for q in truth])
    assert 0.9 <= share
