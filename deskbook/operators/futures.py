"""Exchange futures positions from fills, valued at the day's settlement print.

Positions at many cut-offs come from one pass over the fills: each fill is charged
to the first cut-off that sees it, sums are taken per (account, symbol, cut-off)
and accumulated with a running window along the request-sized cut-off axis. A
position therefore carries over cut-offs without fills, and no fill is re-read per
cut-off.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.functions.columns import is_sell, signed
from deskbook.functions.cutoffs import Cutoffs, date_range, request_frame, to_micros
from deskbook.operators.pointintime import cumulative_at_cutoffs, pick_max, pick_min

# Contract size by symbol prefix; any other symbol has size 1.
CONTRACT_SIZES = (("ETH", 50), ("BTC", 5))
MAX_LOOKBACK_DAYS = 6


def contract_size(symbol) -> F.Column:
    size = F.lit(1)
    for prefix, value in reversed(CONTRACT_SIZES):
        size = F.when(F.col(symbol).startswith(prefix), F.lit(value)).otherwise(size)
    return size


def settlements(daily_marks: DataFrame) -> DataFrame:
    """One settlement price per (symbol, date): the largest mark_id (a corrected print wins)."""
    rows = daily_marks.where(F.col("source") == "settlement").select("symbol", "as_of", "mark_id", "price")
    return pick_max(rows, ["symbol", "as_of"], ["mark_id"], ["price"]).select(
        "symbol", F.col("as_of").alias("settle_date"), F.col("price").alias("settle_price"))


def futures_master(instruments: DataFrame) -> DataFrame:
    """One instrument per symbol (smallest instrument_id) with its expiry."""
    return pick_min(instruments.where(F.col("symbol").isNotNull()), ["symbol"], ["instrument_id"],
                    ["expiration_time"]).select("symbol", "expiration_time")


def _local_cutoff(day: dt.date, local: str, zone: str) -> int:
    h, m = (int(x) for x in local.split(":"))
    return to_micros(dt.datetime(day.year, day.month, day.day, h, m, tzinfo=ZoneInfo(zone)))


def _value(rows: DataFrame) -> DataFrame:
    size = contract_size("symbol")
    return (rows.withColumn("notional", F.col("position") * F.col("settle_price") * size)
            .withColumn("unrealized_pnl", (F.col("position") * F.col("settle_price") - F.col("cost")) * size)
            .withColumn("entry_cost", F.col("cost") * size))


def futures_positions(spark: SparkSession, fills: DataFrame, daily_marks: DataFrame, instruments: DataFrame,
                      start: str = "2026-01-01", end: str = "2026-03-31", local: str = "16:00",
                      zone: str = "America/Chicago", max_back: int = MAX_LOOKBACK_DAYS) -> DataFrame:
    """Futures positions per business date D and account at 16:00 local on D, moving the
    cut-off (and settlement date) back a day at a time, up to ``max_back`` days, when D has
    no settled non-flat position.

    position = sum of signed quantity of fills up to and including the cut-off, cost = sum
    of signed quantity * price; notional = position * settle * size, P&L = (position *
    settle - cost) * size, entry cost = cost * size; underlying = first 3 characters.
    """
    day_us = 86_400_000_000
    request = []
    for d in date_range(start, end):
        base = _local_cutoff(d, local, zone)
        for k in range(max_back + 1):
            request.append((d, k, base - k * day_us, d - dt.timedelta(days=k)))
    cuts = Cutoffs.of(r[2] for r in request)
    pos = cumulative_at_cutoffs(
        spark, fills, "ts", cuts, ["account", "symbol"],
        sums={"position": signed("side", "quantity"),
              "cost": signed("side", "quantity").cast("double") * F.col("price")},
        maxes={"last_fill": F.col("ts")}, inclusive=True)
    req = request_frame(spark, request, "as_of date, k int, m long, settle_date date").select(
        "as_of", "k", F.timestamp_micros("m").alias("cutoff"), "settle_date")
    cand = (req.join(pos.where(F.col("position") != 0), "cutoff")
            .join(settlements(daily_marks), ["symbol", "settle_date"])
            .join(futures_master(instruments), "symbol"))
    # The smallest offset with any row, per date: a window over the date's candidates keeps
    # the candidate set to one derivation (a join back would compute it twice).
    chosen = cand.withColumn("_best", F.min("k").over(Window.partitionBy("as_of"))).where(
        F.col("k") == F.col("_best"))
    return _value(chosen).select(
        "as_of", "cutoff", "account", "symbol", F.col("position").cast("long").alias("position"), "settle_price",
        "notional", "unrealized_pnl", "entry_cost", "last_fill", "expiration_time",
        F.substring("symbol", 1, 3).alias("underlying"))


def futures_gross_positions(spark: SparkSession, fills: DataFrame, daily_marks: DataFrame, instruments: DataFrame,
                            start: str = "2026-01-01", end: str = "2026-03-31", local: str = "16:00",
                            zone: str = "America/Chicago") -> DataFrame:
    """Positions at each date's strict cut-off (fills before it) for contracts alive at the
    cut-off, flat positions kept, with long and short quantity; settlement required."""
    request = [(d, _local_cutoff(d, local, zone)) for d in date_range(start, end)]
    cuts = Cutoffs.of(r[1] for r in request)
    sell = is_sell("side")
    pos = cumulative_at_cutoffs(
        spark, fills, "ts", cuts, ["account", "symbol"],
        sums={"position": signed("side", "quantity"),
              "cost": signed("side", "quantity").cast("double") * F.col("price"),
              "long_qty": F.when(~sell, F.col("quantity")).otherwise(F.lit(0)),
              "short_qty": F.when(sell, F.col("quantity")).otherwise(F.lit(0))},
        inclusive=False)
    req = request_frame(spark, request, "as_of date, m long").select(
        "as_of", F.timestamp_micros("m").alias("cutoff"), F.col("as_of").alias("settle_date"))
    alive = instruments.where(F.col("symbol").isNotNull()).select(
        F.col("symbol").alias("_sym"), F.col("expiration_time").alias("_exp"))
    rows = (req.join(pos, "cutoff").join(settlements(daily_marks), ["symbol", "settle_date"]))
    rows = rows.join(alive, (rows.symbol == alive._sym) & (alive._exp >= rows.cutoff), "left_semi")
    return _value(rows).select(
        "as_of", "account", "symbol", F.col("position").cast("long").alias("position"),
        F.col("long_qty").cast("long").alias("long_qty"), F.col("short_qty").cast("long").alias("short_qty"),
        "settle_price", "notional", "unrealized_pnl", "entry_cost")


def futures_net_quantity(spark: SparkSession, fills: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Net signed quantity per (cut-off, account, upper-cased symbol) over both fill origins."""
    rows = fills.withColumn("symbol", F.upper("symbol"))
    pos = cumulative_at_cutoffs(spark, rows, "ts", cutoffs, ["account", "symbol"],
                                sums={"net_quantity": signed("side", "quantity")}, inclusive=True)
    return pos.select("cutoff", "account", "symbol", F.col("net_quantity").cast("long").alias("net_quantity"))

