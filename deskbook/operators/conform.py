"""Landed CSV lines of any kind turned into typed columns by a list of column rules.

The rules are data. They are compiled into one projection over the lines, so a new kind of file, or a
new column, needs a rule and no code. A file's header tells where each column stands.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.operators.uploads import plain_decimal, whole_number
from deskbook.sources.landed import csv_fields


class ColumnRule(NamedTuple):
    """A column of the files whose path starts with ``prefix``: its header name, in any case, and what it must hold.

    ``type`` is text, long, decimal or date (yyyy-MM-dd). ``default`` stands in where a file has no such column."""

    prefix: str
    header: str
    column: str
    type: str
    required: bool = False
    longest: int | None = None
    default: str = ""


LANDED_RULES = (
    ColumnRule("landing/broker/", "total_equity", "equity", "decimal", required=True),
    ColumnRule("landing/uploads/", "trade_id", "trade_id", "long", required=True),
    ColumnRule("landing/uploads/", "account", "account", "text", required=True, longest=64),
    ColumnRule("landing/uploads/", "origin", "origin", "text", default="upload"),
    ColumnRule("landing/curves/", "maturity", "maturity", "date", required=True),
    ColumnRule("landing/curves/", "yield", "rate", "decimal", required=True),
)


def _date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


TYPED = {
    "text": lambda v: v,
    "long": whole_number,
    "decimal": lambda v: F.when(plain_decimal(v), v.try_cast("decimal(38,9)")),
    "date": _date,
}
FITS = TYPED | {"decimal": lambda v: F.when(plain_decimal(v), v)}


def _cell(rule: ColumnRule, names: Column, fields: Column) -> Column:
    """Value and error of one column in a line; ``names`` is the file's header in lower case, NULL without one."""
    matches = F.size(F.filter(names, lambda n: n == rule.header.lower()))
    found = F.trim(F.coalesce(F.get(fields, F.array_position(names, rule.header.lower()).cast("int") - 1), F.lit("")))
    clash = names.isNull() | (matches > 1)
    value = F.when(clash, F.lit("")).when(matches == 0, F.lit(rule.default)).otherwise(found)
    error = F.when(clash, "header")
    if rule.required:
        error = error.when(value == "", "required")
    error = error.when((value != "") & FITS[rule.type](value).isNull(), "type")
    if rule.longest is not None:
        error = error.when(F.length(value) > rule.longest, "length")
    return F.struct(value.alias("value"), error.alias("error"))


def checked_lines(landed_lines: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Data lines of the files that start with any rule's prefix, with a struct column for each of its columns.

    All rules have the same prefix. Repeated lines count once. Two rules for one column are an error."""
    if len({r.prefix for r in rules}) != 1 or len({r.column.lower() for r in rules}) != len(rules):
        raise ValueError("rules of one kind of file share a prefix and name different columns")
    lines = landed_lines.where(F.startswith("file_path", F.lit(rules[0].prefix))).dropDuplicates(["file_path", "line_no"])
    names = lines.where("line_no = 1").select("file_path", F.transform(csv_fields(F.col("line")), lambda n: F.lower(F.trim(n))).alias("_names"))
    rows = lines.where("line_no > 1").select("file_path", "line_no", csv_fields(F.col("line")).alias("_fields")).join(names, "file_path", "left")
    return rows.select("file_path", "line_no", *[_cell(r, F.col("_names"), F.col("_fields")).alias(r.column) for r in rules])


def by_kind(rules: Sequence[ColumnRule]) -> dict[str, list[ColumnRule]]:
    """Rules by the path prefix of their files."""
    kinds: dict[str, list[ColumnRule]] = {}
    for rule in rules:
        kinds.setdefault(rule.prefix, []).append(rule)
    return kinds


def field_report(checked: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """One row per line and column: the value found and the first rule it breaks, NULL when it is fine."""
    cells = F.explode(F.array(*[F.struct(F.lit(r.column).alias("column"), F.col(r.column)["value"].alias("value"),
                                         F.col(r.column)["error"].alias("error")) for r in rules]))
    return checked.select("file_path", "line_no", cells.alias("c")).select("file_path", "line_no", "c.*")


def typed_rows(checked: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """The lines without an error as typed columns."""
    sound = F.coalesce(*[F.col(r.column)["error"] for r in rules], F.lit("")) == ""
    return checked.where(sound).select("file_path", "line_no", *[TYPED[r.type](F.col(r.column)["value"]).alias(r.column) for r in rules])
