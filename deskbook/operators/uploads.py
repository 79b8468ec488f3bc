"""Trade uploads: conform typed-in rows to the fill table's rules, quarantine the bad ones,
and apply the good ones to the fill table by trade id."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskbook.functions.columns import CHICAGO, local_date
from deskbook.functions.timeparse import parse_instant
from deskbook.operators import keyed
from deskbook.operators.pointintime import pick_max

FILL_COLUMNS = ["trade_id", "origin", "as_of", "ts", "trader", "client", "account", "endpoint", "symbol", "side",
                "quantity", "price", "booked_at"]
SUPPLIED = ["account", "symbol", "side", "quantity", "price", "ts"]  # by an upload, on a known trade
MAX_ACCOUNT_LENGTH = 64
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def whole_number(text) -> Column:
    """Text as a long: decimals are cut toward zero; NULL when blank, not a number,
    or outside the signed 64-bit range."""
    d = F.trim(text).try_cast("decimal(38,9)")
    cut = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    fits = (cut >= F.lit(LONG_MIN).cast("decimal(20,0)")) & (cut <= F.lit(LONG_MAX).cast("decimal(20,0)"))
    return F.when(fits, cut.cast("long"))


def plain_decimal(text) -> Column:
    """Whether a text is a number without exponent or separators."""
    return F.coalesce(F.trim(text).rlike(PLAIN_DECIMAL), F.lit(False))


def _fits_scaled(text) -> Column:
    """Whether a quantity, scaled by 1e9, fits the fill table's 64-bit column."""
    largest = F.lit("9223372036.854775807").cast("decimal(38,9)")
    return F.coalesce(F.abs(F.trim(text).try_cast("decimal(38,9)")) <= largest, F.lit(False))


def _blank(text) -> Column:
    return F.coalesce(F.trim(text) == "", F.lit(True))


def checked_uploads(upload_rows: DataFrame, zone: str = CHICAGO) -> DataFrame:
    """Upload rows with typed values and the list of reasons each is rejected (empty when valid).

    Reasons, in order: trade_id, account, symbol, side, quantity (no plain number, or too large
    for the fill table), price, traded_at; a row without exactly eight fields only gets 'columns'."""
    rows = upload_rows.withColumn("_tid", whole_number(F.col("trade_id"))).withColumn(
        "_ts", parse_instant("traded_at", zone))
    checks = [
        ("trade_id", F.col("_tid").isNull()),
        ("account", _blank(F.col("account")) | (F.length("account") > MAX_ACCOUNT_LENGTH)),
        ("symbol", _blank(F.col("symbol"))),
        ("side", ~F.coalesce(F.upper(F.trim("side")).isin("B", "S"), F.lit(False))),
        ("quantity", ~(plain_decimal(F.col("quantity")) & _fits_scaled(F.col("quantity")))),
        ("price", ~plain_decimal(F.col("price"))),
        ("traded_at", F.col("_ts").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    reasons = F.when(F.col("n_fields") != 8, F.array(F.lit("columns"))).otherwise(reasons)
    return rows.withColumn("reasons", reasons)


def rejected_uploads(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0).select("file_path", "line_no", "reasons")


def valid_fills(checked: DataFrame, zone: str = CHICAGO) -> DataFrame:
    """Valid upload rows typed as fill rows (origin 'upload'), with their file position."""
    ok = checked.where(F.size("reasons") == 0)
    qty = F.round(F.trim("quantity").cast("decimal(38,9)") * F.lit(1_000_000_000).cast("decimal(10,0)"), 0)
    return ok.select(
        "file_path", "line_no",
        F.col("_tid").alias("trade_id"), F.lit("upload").alias("origin"),
        local_date("_ts", zone).alias("as_of"), F.col("_ts").alias("ts"),
        F.lit(None).cast("string").alias("trader"), F.lit(None).cast("string").alias("client"),
        "account", F.lit(None).cast("string").alias("endpoint"), "symbol",
        F.upper(F.trim("side")).alias("side"), qty.cast("long").alias("quantity"),
        F.trim("price").cast("double").alias("price"), F.lit(None).cast("timestamp").alias("booked_at"))


def load_new_fills(fills: DataFrame, valid: DataFrame) -> DataFrame:
    """Fill table plus valid uploads whose trade id is in no fill row (repeats all inserted)."""
    return keyed.insert_missing(fills.select(*FILL_COLUMNS), valid.select(*FILL_COLUMNS), ["trade_id"])


def latest_upload_per_trade(valid: DataFrame) -> DataFrame:
    """Per trade id the upload row at the greatest (file_path, line_no)."""
    cols = ["account", "symbol", "side", "quantity", "price", "ts"]
    return pick_max(valid, ["trade_id"], ["file_path", "line_no"], cols).select("trade_id", *cols)


def update_fills(fills: DataFrame, valid: DataFrame) -> DataFrame:
    return keyed.update_by_key(fills.select(*FILL_COLUMNS), latest_upload_per_trade(valid), ["trade_id"],
                               ["account", "symbol", "side", "quantity", "price", "ts"])


def delete_fills(fills: DataFrame, valid: DataFrame) -> DataFrame:
    return keyed.delete_by_key(fills.select(*FILL_COLUMNS), valid, ["trade_id"])


def count_fills(fills: DataFrame, valid: DataFrame) -> DataFrame:
    return keyed.count_by_key(fills, valid, ["trade_id"])


def changed_fills(fills: DataFrame, valid: DataFrame) -> DataFrame:
    """Fill rows that uploads update or add, as they are afterwards, with ``change`` (updated or inserted).

    Per trade only the upload at the greatest (file_path, line_no) counts. All rows of a known trade
    take its values; rows that already hold them are no change. An unknown trade is added once."""
    latest = pick_max(valid, ["trade_id"], ["file_path", "line_no"], FILL_COLUMNS[1:])
    supplied = latest.select("trade_id", *[F.col(c).alias(f"_new_{c}") for c in SUPPLIED])
    known = fills.select(*FILL_COLUMNS).join(supplied, "trade_id")
    differs = ~reduce(and_, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in SUPPLIED])
    updated = known.where(differs).select(*[F.col(f"_new_{c}").alias(c) if c in SUPPLIED else F.col(c) for c in FILL_COLUMNS])
    added = latest.join(known.select("trade_id").distinct(), "trade_id", "left_anti").select(*FILL_COLUMNS)
    return updated.withColumn("change", F.lit("updated")).unionByName(added.withColumn("change", F.lit("inserted")))
