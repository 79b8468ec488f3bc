"""Approximate nearest neighbours by cosine with cross-polytope hashing.

A vector is rotated at random (three rounds of random signs and a fast Hadamard transform) and
hashed to the signed axis it lies nearest to; two such hashes make a bucket. Of long vectors only the
first ``AXES`` rotated components are hashed, a random projection: the number of buckets, and so the
share of them that a query looks into, does not depend on the length. Every vector is indexed in several tables. A query looks into the buckets whose axes it is nearest to, not only the
first, and all vectors found are ranked by their exact cosine.

Work is grouped by table and first axis, and large groups are cut into blocks by vector, so no task
holds more than a block of vectors. The queries of a group are dealt into parts likewise and scored in chunks. Of equal vectors only the k + 1 smallest ids can matter, and
only those are indexed. Queries that found fewer than k vectors are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskbook.session import written

TABLES = 24
PROBES = 256
AXES = 64
BLOCK = 4096
CHUNK = 256
QUERIES_PER_TASK = 2_000
QUERY_PART = 100_000
CELLS_AT_ONCE = 1 << 22  # numbers in the largest matrix of a task


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Each query's k nearest vectors: query_id, rank from 1, vec_id, score.

    Both tables need vec_id and embedding. A vector is no neighbour of the query with its own id.
    The nearest come first, ties by smaller vec_id; with fewer than k candidates all are returned.
    Null or zero vectors, vectors with a null or non-finite component and rows without an id take
    no part. Vectors of different lengths are never compared. Repeated query ids count once.
    """
    queries = written(_usable(queries).dropDuplicates(["vec_id"]), "ann-queries")
    same = W.partitionBy("embedding").orderBy("vec_id")
    vectors = written(_usable(vectors).dropDuplicates(["vec_id", "embedding"]).withColumn("copy", F.row_number().over(same))
                      .where(F.col("copy") <= k + 1).drop("copy"), "ann-vectors")
    blocks = vectors.count() // (32 * BLOCK) + 1
    index = _in_cells(vectors, tables, 1).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    n = queries.count()
    tasks, parts = max(queries.sparkSession.sparkContext.defaultParallelism, n // QUERIES_PER_TASK), n // QUERY_PART + 1
    asked = _in_cells(queries.repartition(tasks, "vec_id"), tables, probes)  # few bytes, but much to compute
    found = written(_ranked(_search(_in_every_block(asked, blocks), index, k, parts), k), "ann-found")

    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = written(queries.join(enough, "vec_id", "left_anti"), "ann-short")
    if short.isEmpty():
        return found
    whole = {"cell": F.size("embedding"), "axes": F.array(F.lit(0))}  # one bucket for all: an exact search
    blocks = vectors.count() // BLOCK + 1
    exact = _search(_in_every_block(short.withColumns(whole), blocks),
                    vectors.withColumns(whole).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), k, parts)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(_ranked(exact, k))


def _usable(vectors: DataFrame) -> DataFrame:
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))


def _in_every_block(queries: DataFrame, blocks: int) -> DataFrame:
    return queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _in_cells(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Rows repeated per cell (table and first axis) with the second axes to look at in that cell."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["embedding"].map(len)
            for n in lengths.unique():
                rows = batch[lengths == n]
                for start in range(0, len(rows), CHUNK):
                    yield from _cells(rows.iloc[start:start + CHUNK], int(n), tables, probes)

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInPandas(place, f"vec_id long, embedding {kind}, cell int, axes array<int>")


def _cells(rows: pd.DataFrame, n: int, tables: int, probes: int) -> Iterator[pd.DataFrame]:
    size = 1 << max(0, n - 1).bit_length()
    signed = 2 * min(size, AXES)
    unit = np.zeros((len(rows), size))
    unit[:, :n] = np.stack(rows["embedding"])
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for table in range(tables):
        rng = np.random.default_rng([table, size])
        first, second = _axes(unit, rng), _axes(unit, rng)
        cell = (n * tables + table) * signed
        if probes == 1:
            yield rows.assign(cell=cell + first.argmax(axis=1), axes=list(second.argmax(axis=1)[:, None]))
            continue
        r = min(signed, probes)
        best_1, best_2 = np.argsort(-first, axis=1)[:, :r], np.argsort(-second, axis=1)[:, :r]
        both = np.take_along_axis(first, best_1, 1)[:, :, None] + np.take_along_axis(second, best_2, 1)[:, None, :]
        for i, sums in enumerate(both.reshape(len(rows), -1)):
            taken = np.argpartition(-sums, min(probes, len(sums)) - 1)[:probes]
            at, axes = best_1[i][taken // r], best_2[i][taken % r]
            cells = np.unique(at)
            yield pd.DataFrame({"vec_id": rows["vec_id"].iloc[i], "embedding": [rows["embedding"].iloc[i]] * len(cells),
                                "cell": cell + cells, "axes": [axes[at == c] for c in cells]})


def _axes(unit: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """How near each rotated vector is to every signed axis, of the first ``AXES``."""
    x = unit
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], x.shape[1])
        half = 1
        while half < x.shape[1]:
            x = x.reshape(len(unit), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(unit), -1)
            half *= 2
        x /= np.sqrt(x.shape[1])
    return np.concatenate([x[:, :AXES], -x[:, :AXES]], axis=1)


def _best(q: np.ndarray, v: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of q and v with their cosine: the k best allowed pairs of each query, ties by smaller id."""
    q_norm, v_norm = np.sqrt((q * q).sum(axis=1)), np.sqrt((v * v).sum(axis=1))
    near = np.where(allowed, q @ v.T / q_norm[:, None] / v_norm, -np.inf)
    limit = np.partition(near, -k, axis=1)[:, -k] if len(v) > k else np.full(len(q), -2.0)
    i, j = np.nonzero((near >= limit[:, None] - 1e-12) & (near > -np.inf))
    score, step = np.empty(len(i)), max(1, CELLS_AT_ONCE // q.shape[1])
    for at in range(0, len(i), step):  # the same sum wherever a pair meets
        a, b = i[at:at + step], j[at:at + step]
        score[at:at + step] = (q[a] * v[b]).sum(axis=1) / (q_norm[a] * v_norm[b])
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[first], j[first], score[first]


def _search(queries: DataFrame, index: DataFrame, k: int, parts: int) -> DataFrame:
    """The best k candidates of each query within each cell and block."""
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        axis = np.array([a[0] for a in held["axes"]])
        v, ids = np.stack(held["embedding"]).astype(float), held["vec_id"].to_numpy()
        out, rows = [], max(1, CELLS_AT_ONCE // len(held))
        for start in range(0, len(asked), rows):
            some = asked.iloc[start:start + rows]
            looked = np.zeros((len(some), axis.max() + 1), bool)
            for i, axes in enumerate(some["axes"]):
                looked[i, axes[axes < looked.shape[1]]] = True
            names = some["vec_id"].to_numpy()
            i, j, score = _best(np.stack(some["embedding"]).astype(float), v, looked[:, axis] & (names[:, None] != ids), ids, k)
            out.append(pd.DataFrame({"query_id": names[i], "vec_id": ids[j], "score": score}))
        return pd.concat(out)

    keys = ["cell", "block", "part"]
    queries = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
