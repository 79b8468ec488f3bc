"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree splits the whole table at a weighted median along its widest metadata dimension, then
each part again, until every leaf holds one shard's share of the bytes. Documents that are alike
in their metadata land together, and no value is too common to split: documents with the same
value are ordered by a hash of their id and text.

Medians are found by summing bytes in equal steps of the splitting order and narrowing down to the
step that holds the median. Only those sums come to the driver: at most shards x STEPS rows,
whatever the number of documents. The finished tree is one column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from deskbook.llm.columns import text_of
from deskbook.session import written

DIMENSIONS = ("source", "lang", "n_chars")
STEPS = 512
TOLERANCE = 0.0005
RANGE_BITS = 31
SLOT_BUCKETS = 4096


@dataclass
class Node:
    """A part of the tree: its leaves, and once it is split, the dimension, the cut and both halves."""
    first: int
    leaves: int
    dimension: int = -1
    cut: int = 0
    halves: tuple[Node, Node] | None = None


def byte_size() -> Column:
    """Bytes that a document takes in a shard: its text in UTF-8 and 8 bytes of framing."""
    return (F.octet_length(text_of()) + 8).cast("long")


def shard_column(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS) -> Column:
    """An expression over the columns of ``docs`` that gives each document its shard, 0 to shards - 1.

    Uses doc_id, text and those of the dimensions that exist. Numbers are placed by value, other
    types by the first bytes of their text; nulls come first. Copies of one row share a shard. An
    empty table gives an expression that is 0 everywhere.
    """
    scaled = _scaled_dimensions(docs, [d for d in dimensions if d in docs.columns])
    tie = F.xxhash64("doc_id", text_of()).bitwiseAND(0xFFFFFFFF)
    keys = [F.shiftleft(s, 32) + tie for s in scaled or [F.lit(0).cast("long")]]
    compact = written(docs.select(byte_size().alias("size"), *[k.alias(f"k{i}") for i, k in enumerate(keys)]), "shard-keys")

    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        _split(compact, root, level, len(keys))
        level = [half for node in level if node.halves for half in node.halves if half.leaves > 1]
    return _place(root, keys)


def _scaled_dimensions(docs: DataFrame, names: list[str]) -> list[Column]:
    """Each dimension as an integer from 0 to 2^31 - 1 over its range in the table."""
    kinds = dict(docs.dtypes)
    plain = ("tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp")
    values = []
    for name in names:
        if kinds[name] in plain or kinds[name].startswith("decimal"):
            value = F.unix_date(name) if kinds[name] == "date" else F.col(name)
            value = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
        else:  # six bytes are exact in a double
            value = F.conv(F.rpad(F.hex(F.substring(F.col(name).cast("string").cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")
        values.append(F.when(F.abs(value) < float("inf"), value))
    if not values:
        return []
    ends = docs.agg(*[f(v) for v in values for f in (F.min, F.max)]).first()
    scaled = []
    for i, value in enumerate(values):
        low, high = ends[2 * i], ends[2 * i + 1]
        span = (high - low) if low is not None and high > low else 1.0
        place = ((value - F.lit(low or 0.0)) / span * (2 ** RANGE_BITS - 2) + 1).cast("long")
        scaled.append(F.coalesce(place, F.lit(0).cast("long")))
    return scaled


def _node_number(node: Node, keys: list[Column], level: list[Node]) -> Column:
    """Which part of the current level a row belongs to; null for finished parts."""
    if node.halves:
        return F.when(keys[node.dimension] <= node.cut, _node_number(node.halves[0], keys, level)) \
            .otherwise(_node_number(node.halves[1], keys, level))
    return F.lit(next((i for i, other in enumerate(level) if other is node), None)).cast("int")


def _place(node: Node, keys: list[Column]) -> Column:
    if node.halves:
        return F.when(keys[node.dimension] <= node.cut, _place(node.halves[0], keys)).otherwise(_place(node.halves[1], keys))
    return F.lit(node.first)


def _split(compact: DataFrame, root: Node, level: list[Node], n: int) -> None:
    """Give every part of a level its widest dimension and the weighted median along it."""
    keys = [F.col(f"k{i}") for i in range(n)]
    rows = compact.withColumn("part", _node_number(root, keys, level)).where(F.col("part").isNotNull())
    facts = {r["part"]: r for r in rows.groupBy("part").agg(
        F.sum("size").alias("bytes"), *[f(k).alias(f"{name}{i}") for i, k in enumerate(keys)
                                        for name, f in (("low", F.min), ("high", F.max))]).collect()}
    open_parts = {}  # part: lowest and highest key that can be the median, bytes below them, bytes wanted, slack
    for part, at in facts.items():
        node = level[part]
        node.dimension = max(range(n), key=lambda i: at[f"high{i}"] - at[f"low{i}"])
        open_parts[part] = (at[f"low{node.dimension}"], at[f"high{node.dimension}"], 0,
                            at["bytes"] * (node.leaves // 2) / node.leaves, at["bytes"] / node.leaves * TOLERANCE)
    while open_parts:
        sums = _step_sums(rows, {p: (keys[level[p].dimension], s[0], s[1]) for p, s in open_parts.items()})
        still = {}
        for part, (low, _, below, wanted, slack) in open_parts.items():
            before = low - 1
            for step in sums[part]:
                if below + step["size"] < wanted:
                    below, before = below + step["size"], step["last"]
                elif step["first"] < step["last"] and step["size"] > slack:
                    still[part] = (step["first"], step["last"], below, wanted, slack)
                    break
                else:
                    level[part].cut = before if wanted - below < below + step["size"] - wanted else step["last"]
                    break
        open_parts = still
    for node in level:
        left = node.leaves // 2
        node.halves = (Node(node.first, left), Node(node.first + left, node.leaves - left))


def _step_sums(rows: DataFrame, ranges: dict[int, tuple[Column, int, int]]) -> dict[int, list[Row]]:
    """Bytes in each of at most STEPS equal steps of every part's range, in order."""
    step = key = F.lit(None).cast("long")
    for part, (k, low, high) in ranges.items():
        here = (F.col("part") == part) & k.between(low, high)
        key = F.when(here, k).otherwise(key)
        step = F.when(here, F.floor((k - low) / ((high - low) // STEPS + 1))).otherwise(step)
    found = rows.select("part", "size", key.alias("key"), step.alias("step")).where("step is not null") \
        .groupBy("part", "step").agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last"))
    ordered = sorted(found.collect(), key=lambda r: r["first"])
    return {part: [r for r in ordered if r["part"] == part] for part in ranges}


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column ``slot``.

    A shard is numbered in up to 4096 buckets by the hash of the ordering columns, so no task
    holds more than a bucket; bucket offsets come from counts.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)).cast("int"))
    counts = rows.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("shard", "_bucket", (F.sum("_n").over(W.partitionBy("shard").orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    place = F.row_number().over(W.partitionBy("shard", "_bucket").orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(offsets, ["shard", "_bucket"]) \
        .withColumn("slot", (F.col("_place") + F.col("_offset")).cast("long")).drop("_bucket", "_place", "_offset")
