"""Column expressions and small table helpers shared by the training-data jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.session import written

BLANKS = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_of(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and nothing else changed.

    ``lower`` is the fast way, but it also changes capitals outside ASCII, so texts
    that hold one are translated letter by letter. So are those with characters that Java does
    not know yet (Cn), since ``lower`` may know newer ones.
    """
    other_capital = text.rlike(r"[\p{javaUpperCase}\p{javaTitleCase}\p{Cn}&&[^\x00-\x7F]]")
    return F.when(other_capital, F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The non-empty pieces of a text between runs of separators."""
    return F.array_remove(F.split(text, separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def small_side(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """Hint a broadcast for a join side whose counted rows are within the limit.

    Beyond it the side is returned as it is, and Spark joins by a shuffle.
    """
    return F.broadcast(df) if rows <= limit else df


def text_key() -> Column:
    """A hash of the text that tells documents apart which share a doc_id or have none."""
    return F.xxhash64(text_of())


def without(docs: DataFrame, removed: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Documents that are not among the removed ones, given by doc_id and text_key.

    Up to the limit the removed ones are broadcast, so the texts stay where they are.
    """
    gone = written(removed.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).distinct(), "removed")
    gone = small_side(gone, gone.count(), limit)
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_doc"]) & (text_key() == gone["_key"]), "left_anti")
