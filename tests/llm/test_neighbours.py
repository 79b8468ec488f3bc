"""Neighbours against a full search."""

import numpy as np
import pandas as pd
import pytest
from deskbook.llm import neighbours
from deskbook.llm.neighbours import nearest


def full_search(vectors, queries, k):
    out = {}
    for q in queries:
        a = np.array(vectors[q], dtype=float)
        scores = [(-(a * np.array(v)).sum() / (np.sqrt((a * a).sum()) * np.sqrt((np.array(v) ** 2).sum())), i)
                  for i, v in vectors.items() if i != q and len(v) == len(a)]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 48))
    data = {i: (centres[i % 20] + rng.normal(size=48)).tolist() for i in range(3000)}
    data |= {i: data[0] for i in range(3000, 3500)}  # a large group of equal vectors
    df = spark.createDataFrame(pd.DataFrame({"vec_id": list(data), "embedding": list(data.values())}))
    queries = [i for i in data if i % 50 == 0]
    got = nearest(df.where("vec_id % 50 = 0"), df).toPandas()
    want, hits = full_search(data, queries, 5), 0
    for q, rows in got.sort_values("rank").groupby("query_id"):
        assert list(rows["rank"]) == [1, 2, 3, 4, 5]
        hits += len(set(rows.vec_id) & {i for i, _ in want[q]})
        exact = dict(want[q])
        assert all(abs(exact.get(i, s) - s) < 1e-12 for i, s in zip(rows.vec_id, rows.score))
    assert hits >= 0.9 * 5 * len(queries)
    assert list(got[got.query_id == 3000].sort_values("rank").vec_id) == [0, 3001, 3002, 3003, 3004]


@pytest.mark.parametrize(("length", "centres"), [(64, 0), (768, 50)])
def test_recall_on_unclustered_and_on_long_vectors(spark, length, centres):
    rng = np.random.default_rng(2)
    middle = rng.normal(size=(centres, length)) if centres else np.zeros((1, length))
    data = {i: (middle[i % len(middle)] + rng.normal(size=length)).tolist() for i in range(1500)}
    df = spark.createDataFrame(pd.DataFrame({"vec_id": list(data), "embedding": list(data.values())}))
    got = nearest(df.where("vec_id % 31 = 0"), df).toPandas().groupby("query_id")["vec_id"].agg(set)
    want = full_search(data, [i for i in data if i % 31 == 0], 5)
    assert sum(len(got[q] & {i for i, _ in near[:5]}) for q, near in want.items()) >= 0.9 * 5 * len(want)


def test_few_and_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [2.0, 0.0]), (9, [-1.0, 0.0]), (None, [1.0, 0.0]), (10, [1.0, 0.0, 0.0]), (1, [1.0, 0.0]), (11, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(nearest(df, df).collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {1: [8, 2, 9], 2: [1, 8, 9], 8: [1, 2, 9], 9: [2, 1, 8]}
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_many_queries_of_one_cell_are_scored_in_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_PART", 70)
    rows = [(i, [1.0, i / 1000]) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(df, df, k=2, tables=1).toPandas().groupby("query_id")["vec_id"].agg(set)
    assert all(got[i] == {i - 1, i + 1} for i in range(2, 199))
    q = np.ones((3, 2))
    i, j, _ = neighbours._best(q, np.ones((500, 2)), np.ones((3, 500), bool), np.arange(500)[::-1], 2)
    assert list(i) == [0, 0, 1, 1, 2, 2] and list(j) == [499, 498] * 3
