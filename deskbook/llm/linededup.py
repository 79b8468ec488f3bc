"""Drop lines that many documents repeat, keeping each in one document.

Lines are hashed and dealt out by ranges of (hash, document, position), so a line that a third of
all documents hold spreads over many tasks. Each task streams its sorted rows once: the document
that comes first keeps the line, and the others drop it. Only the first and the last line of a
task can go on in its neighbours; those are left open and settled from their counts.

The result is a bitmap of kept lines per document instead of text; ``kept_text`` applies it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.llm.columns import text_key, text_of
from deskbook.session import written

BLANKS = b" \t\n\x0b\x0c\r"
NO_ID = -(1 << 63)
BROADCAST_BYTES = 32_000_000


def keep_bitmaps(docs: DataFrame, least_length: int = 40, least_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines to keep, for documents that lose any: doc_id, text_key, n_dropped, keep.

    A line's key is the line without ASCII blanks at its ends, A-Z in lower case. Keys of at least
    ``least_length`` characters found in at least ``least_docs`` documents lose all their lines but
    those of the largest doc_id that holds them. ``text_key`` is a hash of the text and tells rows
    with the same doc_id apart; such rows count as one document. A null doc_id counts as the smallest.
    """
    @F.pandas_udf("array<struct<line: long, position: int>>")
    def long_lines(texts: pd.Series) -> pd.Series:
        return pd.Series([_long_lines(t, least_length) for t in texts], dtype=object)

    doc = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")
    lines = written(docs.select(doc, text_key().alias("text_key"), F.explode(long_lines(text_of())).alias("l"))
                    .select("l.line", "doc", "text_key", "l.position"), "lines")
    order = [F.col("line"), F.col("doc").desc(), F.col("text_key"), F.col("position")]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _repeated(batches, least_docs)

    seen = written(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        stream, "line long, doc long, text_key long, position int, open int"), "repeated-lines")
    border = seen.where("open > 0").groupBy("line", "doc").agg(F.max("open").alias("docs")) \
        .groupBy("line").agg(F.sum("docs").alias("n"), F.max("doc").alias("keeper"))  # at most two lines per task
    settled = seen.where("open > 0 and position >= 0").join(F.broadcast(border), "line") \
        .where((F.col("n") >= least_docs) & (F.col("doc") < F.col("keeper")))
    dropped = seen.where("open = 0").select("doc", "text_key", "position").union(settled.select("doc", "text_key", "position"))

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        return positions.map(_bitmap)

    return dropped.groupBy("doc", "text_key").agg(F.collect_set("position").alias("positions")).select(
        F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "text_key",
        F.size("positions").cast("long").alias("n_dropped"), bitmap("positions").alias("keep"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every document with its columns n_dropped and keep, which is null where all lines stay.

    The bitmaps are broadcast if they are small, and joined by a shuffle otherwise.
    """
    bitmaps = written(bitmaps, "keep-bitmaps")
    size = bitmaps.agg(F.sum(F.octet_length("keep") + 64)).first()[0] or 0
    side = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "n_dropped", "keep")
    side = F.broadcast(side) if size <= BROADCAST_BYTES else side
    joined = docs.drop("n_dropped", "keep").join(
        side, F.col("doc_id").eqNullSafe(F.col("_doc")) & (text_key() == F.col("_key")), "left")
    return joined.withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0).cast("long"))).drop("_doc", "_key")


def kept_text(text: str, keep: bytes | None) -> str:
    """A text without the lines that its bitmap drops; lines beyond the bitmap's end stay."""
    if keep is None:
        return text
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])


def _long_lines(text: str, least_length: int) -> list[tuple[int, int]]:
    found = []
    for i, line in enumerate(text.encode("utf-8", "surrogatepass").lower().split(b"\n")):  # bytes: only A-Z change
        key = line.strip(BLANKS)
        if len(key) >= least_length and len(key.decode("utf-8", "surrogatepass")) >= least_length:
            found.append((xxhash.xxh64_intdigest(key) - (1 << 63), i))
    return found


def _repeated(batches: Iterator[pd.DataFrame], least_docs: int) -> Iterator[pd.DataFrame]:
    """Rows that lose their line, from rows sorted by line and then by falling document.

    They have open = 0. The first and the last line may go on in other tasks: their rows are passed
    on with open = 1. If the last line is already decided, one row without a position stands for
    the documents seen so far, with open = least_docs. Between batches only an undecided last line
    is carried, which has fewer than least_docs documents.
    """
    first = keeper = decided = None
    carried = None
    for batch in batches:
        rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
        if not len(rows):
            continue
        line, doc = rows["line"].to_numpy(), rows["doc"].to_numpy()
        first = line[0] if first is None else first
        new_line = np.r_[True, line[1:] != line[:-1]]
        run = np.cumsum(new_line) - 1
        docs = np.bincount(run, weights=new_line | np.r_[True, doc[1:] != doc[:-1]])
        keepers = doc[new_line]
        if line[0] == decided:
            docs[0], keepers[0] = least_docs, keeper
        common, opened = docs[run] >= least_docs, line == first
        yield rows[opened].assign(open=1)
        yield rows[common & ~opened & (doc != keepers[run])].assign(open=0)
        decided, keeper = (line[-1], keepers[-1]) if common[-1] and not opened[-1] else (None, None)
        carried = rows[(run == run[-1]) & ~opened & ~common]
    if decided is not None:
        yield pd.DataFrame({"line": [decided], "doc": [keeper], "text_key": [0], "position": [-1], "open": [least_docs]})
    elif carried is not None:
        yield carried.assign(open=1)


def _bitmap(positions: np.ndarray) -> bytes:
    keep = np.ones(int(max(positions)) + 1, np.uint8)
    keep[np.asarray(positions, dtype=int)] = 0
    return zlib.compress(np.packbits(np.r_[keep, np.ones(-len(keep) % 8, np.uint8)]).tobytes())
