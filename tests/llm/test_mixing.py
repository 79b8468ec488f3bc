"""Source targets against a plain water-filling, and the words that the mix really takes."""

import pytest
from deskbook.llm import mixing
from llm.conftest import SCHEMA, doc_rows
from pyspark.sql import functions as F


def water_fill(sizes, weights, budget, epochs):
    left, free, target = budget * sum(sizes.values()), set(sizes), {}
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > sizes[s] * epochs}
        if not over:
            return target | share
        for s in over:
            target[s] = sizes[s] * epochs
            left -= target[s]
        free -= over
    return target


@pytest.mark.parametrize("budget", [0.3, 1.5, 5.0])
def test_targets_and_taken_words(spark, odd_texts, budget):
    texts = [t for t in odd_texts if len(t or "") < 10_000] * 6
    sources = [["a", "B", None, "hot", "hot", "é"][i % 6] if i % 7 else "hot" for i in range(len(texts))]
    docs = spark.createDataFrame(doc_rows(texts, sources), SCHEMA)
    sizes = mixing.measured(docs)
    plan = mixing.repetition_plan(sizes, mixing.source_targets(sizes, mixing.cyclic_weights(sizes), budget))
    rows = mixing.with_copies(sizes, plan, F.col("size"), F.col("draw")).select("doc.*", "source_size", "target", "copies").collect()
    assert len(rows) == len(texts)
    count = {i: len([w for w in (t or "").split() if w]) for i, t in enumerate(texts)}
    assert all(r["size"] == count[r.doc_id] for r in rows)

    size = {s: sum(count[i] for i, x in enumerate(sources) if x == s) for s in set(sources)}
    order = sorted(size, key=lambda s: (s is None, s))
    want = water_fill(size, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, budget, 2.0)
    for s in order:
        mine = [r for r in rows if r.source == s]
        assert {r.source_size for r in mine} == {size[s]}
        assert mine[0].target == pytest.approx(want[s])
        taken = sum(r["size"] * r.copies for r in mine)
        assert abs(taken - want[s]) <= 0.02 * size[s]
        assert all(r.copies <= 2 for r in mine)


def test_few_documents_come_nearest_to_their_target(spark):
    """Equal documents: no other number of them is nearer to the target."""
    texts, sources = ["w " * 10] * 3 + ["w " * 7] * 5 + ["w " * 40] + ["w " * 100] * 2, ["a"] * 3 + ["b"] * 5 + ["c"] + ["d"] * 2
    docs = spark.createDataFrame(doc_rows([f"{t}{i}" for i, t in enumerate(texts)], sources), SCHEMA)
    sizes = mixing.measured(docs)
    for budget in (0.4, 0.9, 1.3, 1.7):
        plan = mixing.repetition_plan(sizes, mixing.source_targets(sizes, mixing.cyclic_weights(sizes), budget))
        taken = mixing.with_copies(sizes, plan, F.col("size"), F.col("draw")).groupBy("doc.source", "target").agg(
            F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("size").alias("step"), F.max("copies").alias("most")).collect()
        assert all(abs(r.taken - r.target) <= r.step / 2 and r.most <= 2 for r in taken), taken


def test_mix_repeats_rows_and_reruns_agree(documents):
    first, again = (sorted(r.doc_id for r in mixing.mixed(documents).collect()) for _ in range(2))
    assert first == again and len(first) > len(set(first))
    assert mixing.mixed(documents).columns == documents.columns


def test_empty_table(no_documents):
    assert mixing.mixed(no_documents).count() == 0
