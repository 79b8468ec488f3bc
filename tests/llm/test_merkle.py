"""Manifest trees and proofs against a plain tree built from lists."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from deskbook.llm import merkle
from llm.conftest import SCHEMA, doc_rows
from pyspark.sql import functions as F


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_tree(nodes):
    """Root, and for each leaf the siblings from bottom to top."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            ways[leaf] += [n for j, n in enumerate(nodes[first:first + 3], first) if j != i]
            at[leaf] = i // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows):
    by_source = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        by_source[source].append((doc_id, leaf_of(doc_id, text, lang, source, n_chars)))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(by_source[s]), *plain_tree([leaf for _, leaf in sorted(by_source[s])])) for s in sources}
    root, above = plain_tree([trees[s][1] for s in sources])
    return {doc_id: (leaf, subroot, root, h(*way, *above[k])) for k, s in enumerate(sources)
            for leaves, subroot, ways in [trees[s]] for (doc_id, leaf), way in zip(leaves, ways, strict=True)}


@pytest.mark.parametrize("levels", range(1, 8))
def test_slots_are_a_permutation(levels):
    """Every node has its own slot, and the upper half of a tree comes first."""
    slots = np.concatenate([merkle.slot(d, np.arange(3 ** d), levels) for d in range(levels)])
    assert sorted(slots) == list(range(merkle.nodes_in(levels)))
    upper = merkle.nodes_in(levels // 2)
    assert set(slots[:upper]) == set(range(upper))


def test_same_digests_as_plain_tree(spark, odd_texts, monkeypatch):
    """Sources of one to thousands of documents, a null source, and texts changed on the way."""
    texts = [*odd_texts, *[f"line {i}\nend" for i in range(2400)]]
    sources = [["a", "bé", None, "B"][i % 4] if i < 40 else "hot" for i in range(len(texts))]
    sources[7] = "lone"
    rows = doc_rows(texts, sources)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in merkle.audited(docs.withColumn("arrived", changed)).collect()}
    want = expected(rows)
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in got.items()} == want
    same = {i: i % 3 != 0 or "\n" not in (t or "") for i, t in enumerate(texts)}
    assert {k: r.verified for k, r in got.items()} == same
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


@pytest.mark.parametrize("count", [1, 4])
def test_few_documents(spark, count):
    rows = doc_rows(["x", None, "", "y"][:count], ["s"] * count)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("arrived", F.col("text"))
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in merkle.audited(docs).collect()} == expected(rows)


def test_repeated_and_null_ids(spark):
    rows = [(i, t, None, None, None, None, None) for i, t in [(None, "a"), (5, "b"), (5, "b"), (5, "c"), (None, None)]]
    got = merkle.audited(spark.createDataFrame(rows, SCHEMA).withColumn("arrived", F.col("text"))).collect()
    assert len(got) == 5 and all(r.verified for r in got)


def test_empty_table(no_documents):
    assert merkle.audited(no_documents.withColumn("arrived", F.col("text"))).count() == 0
