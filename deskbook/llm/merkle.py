"""A manifest that proves which documents a dataset holds: a Merkle tree over all of them.

Documents are the leaves of one tree per source, in the order of doc_id, and the roots of the sources
are the leaves of a last tree. Three neighbours become one parent. A proof lists the neighbours on
the way from a leaf to the root; with it, anyone can tell from the root alone whether a document
is unchanged.

Trees are cut into aligned blocks of six levels, so that the largest source is built by many tasks.
The roots of the blocks are the leaves of the next blocks above them. In a block the nodes stand in
van Emde Boas order: a subtree is halved at its middle level, and the upper half is stored first, then
each lower half, all by the same rule. A node's slot is found by arithmetic, and a way from leaf to
root touches few stretches of the block, whatever the size of a cache line or a disk page.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deskbook.llm.order import ordered, placed
from deskbook.session import written

ARITY = 3
LEVELS = 6  # of a block, below its root
LEAVES = ARITY ** LEVELS
BYTES = 32
BLOCK = "tree string, block long, size long, nodes binary, root string"
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """Placed leaves, and the blocks of every tier from the lowest up, of the sources and of the tree above them."""

    leaves: DataFrame
    blocks: list[DataFrame]
    sources: DataFrame
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest that stands for the whole dataset; null if it is empty."""
        row = self.top[-1].select("root").first()
        return row and row[0]


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in turn: the length in bytes, a colon and the value, or a dash for null."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def manifest(docs: DataFrame, carried: tuple[str, ...] = ()) -> Manifest:
    """Build the trees over documents and keep the carried columns beside each leaf.

    A null source is a source of its own and comes first. Every row is a leaf: rows with the same
    doc_id stand side by side, ordered by their digest, and a null doc_id comes first.
    """
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")).alias("tree"),
                         leaf_digest(*map(F.col, DOCUMENT)).alias("digest"), *carried)
    leaves = placed(ordered(leaves, "tree", "doc_id", "digest"), "tree")
    blocks = _grow(leaves)
    roots = blocks[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("root").alias("digest"))
    sources = placed(ordered(roots, "tree", "source_tree"), "tree")
    return Manifest(leaves, blocks, sources, _grow(sources))


def proofs(m: Manifest) -> DataFrame:
    """Every leaf with its source's root as ``subroot`` and its proof: steps and siblings.

    A step is a byte for each level: 4 times the node's place in its run, plus the run's length.
    ``siblings`` holds the run's other digests, level by level up to the root of the dataset.
    """
    start = m.top[-1].select("tree", F.lit(0).cast("long").alias("place"), F.lit("").alias("subroot"),
                             F.lit(b"").alias("steps"), F.lit(b"").alias("siblings"))
    top = _descend(m.sources, m.top, start)
    start = top.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"),
                       F.col("digest").alias("subroot"), "steps", "siblings")
    return _descend(m.leaves, m.blocks, start)


def audited(docs: DataFrame, arrived: str = "arrived") -> DataFrame:
    """Check a later copy of each text, given in the column ``arrived``, against the manifest of the documents.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and verified. ``folded_root`` is the
    root that the later copy leads to; it equals ``root`` only if nothing has changed.
    """
    later = leaf_digest(*[F.col(arrived if c == "text" else c) for c in DOCUMENT])
    built = manifest(docs.withColumn("_later", later), ("_later",))
    root = F.lit(built.root()).cast("string")
    return proofs(built).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"), folded("_later", "steps", "siblings").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


@F.pandas_udf(StringType())
def folded(leaf: pd.Series, steps: pd.Series, siblings: pd.Series) -> pd.Series:
    """The root that a leaf leads to by its proof."""
    return pd.Series([fold(*row) for row in zip(leaf, steps, siblings, strict=True)], dtype=object)


def fold(leaf: str, steps: bytes, siblings: bytes) -> str:
    node, at = leaf, 0
    for step in steps:
        place, run = divmod(step, 4)
        others = siblings[at:at + (run - 1) * BYTES].hex()
        node = sha256((others[:place * 2 * BYTES] + node + others[place * 2 * BYTES:]).encode()).hexdigest()
        at += (run - 1) * BYTES
    return node


def nodes_in(levels: int) -> int:
    """Nodes of a complete tree."""
    return (ARITY ** levels - 1) // (ARITY - 1)


def slot(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes of one depth stand in a complete tree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return slot(depth, index, upper)
    width = ARITY ** (depth - upper)  # nodes of this depth in each lower half
    return nodes_in(upper) + index // width * nodes_in(levels - upper) + slot(depth - upper, index % width, levels - upper)


def _height(size: int) -> int:
    """Levels below the root of a block in a tier of so many nodes."""
    return next(h for h in range(LEVELS + 1) if ARITY ** h >= min(size, LEAVES))


def _rows(count: int, height: int) -> list[int]:
    """Nodes at each depth of a block, from the root down."""
    return [-(-count // ARITY ** (height - depth)) for depth in range(height + 1)]


def _store(nodes: pa.Table) -> pa.Table:
    """A block from its leaves."""
    height = _height(nodes["size"][0].as_py())
    digests = nodes.sort_by("place")["digest"].to_pylist()
    block = np.zeros((nodes_in(height + 1), BYTES), np.uint8)
    rows = _rows(len(digests), height)
    block[slot(height, np.arange(len(digests)), height + 1)] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, BYTES)
    for depth in range(height - 1, -1, -1):
        children = block[slot(depth + 1, np.arange(rows[depth + 1]), height + 1)].tobytes().hex()
        run = ARITY * BYTES * 2
        parents = b"".join(sha256(children[i * run:(i + 1) * run].encode()).digest() for i in range(rows[depth]))
        block[slot(depth, np.arange(rows[depth]), height + 1)] = np.frombuffer(parents, np.uint8).reshape(-1, BYTES)
    return pa.table({"tree": nodes["tree"][:1], "block": nodes["block"][:1], "size": nodes["size"][:1],
                     "nodes": pa.array([block.tobytes()], pa.binary()), "root": [block[0].tobytes().hex()]})


def _ways(leaves: pa.Table, block: pa.Table) -> pa.Table:
    """Leaves with the way from each to the root, from their block and the way of the block's own root."""
    above = block.to_pylist()[0]
    height = _height(above["size"])
    nodes = np.frombuffer(above["nodes"], np.uint8).reshape(-1, BYTES)
    ways = [(above["steps"], above["siblings"])]
    for depth, count in enumerate(_rows(len(leaves), height)[1:], 1):
        row, upper, ways = nodes[slot(depth, np.arange(count), height + 1)].tobytes(), ways, []
        for i in range(count):
            first = i - i % ARITY
            run = row[first * BYTES:(first + ARITY) * BYTES]
            place = (i - first) * BYTES
            steps, siblings = upper[i // ARITY]
            ways.append((bytes([(i - first) * 4 + len(run) // BYTES]) + steps, run[:place] + run[place + BYTES:] + siblings))
    own = [ways[p % LEAVES] for p in leaves["place"].to_pylist()]
    return leaves.append_column("subroot", pa.array([above["subroot"]] * len(own), pa.string())) \
        .append_column("steps", pa.array([w[0] for w in own], pa.binary())) \
        .append_column("siblings", pa.array([w[1] for w in own], pa.binary()))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / LEAVES))


def _as_nodes(blocks: DataFrame) -> DataFrame:
    """The roots of blocks as the nodes of the next tier."""
    return blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / LEAVES).alias("size"), F.col("root").alias("digest"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every tier, until each tree has come down to one."""
    tiers, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while not tiers or most > 1:
        blocks = _in_blocks(nodes.select("tree", "place", "size", "digest")).groupBy("tree", "block").applyInArrow(_store, BLOCK)
        tiers.append(written(blocks, "merkle-blocks"))
        nodes, most = _as_nodes(tiers[-1]), -(-most // LEAVES)
    return tiers


def _descend(nodes: DataFrame, tiers: list[DataFrame], ways: DataFrame) -> DataFrame:
    """Nodes with their ways to the root, found tier by tier from the top."""
    for below, blocks in zip([*map(_as_nodes, tiers[-2::-1]), nodes], tiers[::-1], strict=True):
        above = blocks.join(ways.select("tree", F.col("place").alias("block"), "subroot", "steps", "siblings"), ["tree", "block"])
        dealt = _in_blocks(below)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
        ways = dealt.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")) \
            .applyInArrow(_ways, f"{fields}, subroot string, steps binary, siblings binary")
    return ways
