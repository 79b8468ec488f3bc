"""Data status before the daily run: the latest date or time present in each source table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.functions.columns import local_date, utc_date
from deskbook.functions.cutoffs import daily_local_cutoffs, next_midnight_cutoffs, report_cutoffs
from deskbook.operators.pointintime import attach_cutoffs
from deskbook.sources.tables import Tables

# Per source table: (event-time column, business-date column); None where the table has none.
SOURCE_CLOCKS = {
    "eod_balances": ("captured_at", "as_of"),
    "balance_feed": ("ts", None),
    "position_snapshots": ("snapshot_time", None),
    "futures_fills": ("ts", None),
    "crypto_fills": ("ts", "as_of"),
    "ticks": ("ts", None),
    "daily_marks": ("captured_at", "as_of"),
    "ledger": (None, "as_of"),
}


def book_days(tables: Tables) -> tuple[dt.date, dt.date]:
    """First and last business date of the books: balances, ledger, position snapshots and futures fills."""
    days = [tables.eod_balances.select(F.col("as_of").alias("day")), tables.ledger.select(F.col("as_of").alias("day")),
            tables.position_snapshots.select(local_date("snapshot_time").alias("day")),
            tables.futures_fills.select(local_date("ts").alias("day"))]
    ends = reduce(DataFrame.union, [d.agg(F.min("day").alias("low"), F.max("day").alias("high")) for d in days])
    low, high = ends.agg(F.min("low"), F.max("high")).first()
    return (low, high) if low else (dt.date(1970, 1, 1), dt.date(1970, 1, 1))


def source_freshness(tables: Tables, names: Sequence[str] = tuple(SOURCE_CLOCKS)) -> DataFrame:
    """One row per source: latest business date (or UTC date of the latest event time),
    latest event time, and row count. Each table is one aggregate over a pruned scan."""
    out = None
    for name in names:
        ts_col, date_col = SOURCE_CLOCKS[name]
        df = getattr(tables, name)
        latest_ts = F.max(ts_col) if ts_col else F.lit(None).cast("timestamp")
        agg = df.agg(latest_ts.alias("latest_ts"),
                     (F.max(date_col) if date_col else F.lit(None).cast("date")).alias("_d"),
                     F.count(F.lit(1)).alias("row_count"))
        row = agg.select(F.lit(name.lower()).alias("source"),
                         (F.col("_d") if date_col else utc_date("latest_ts")).alias("latest_date"),
                         "latest_ts", "row_count")
        out = row if out is None else out.unionByName(row)
    return out


SETTLEMENT_DAYS = 7  # that the futures report looks back over, the date itself included


def report_readiness(tables: Tables, marks: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per report date: its cut-offs, how much each source has for them, and which have nothing.

    Balances and marks count by date, wallets and position accounts by the windows in which the
    reports take their snapshots, settlements over the days that the futures report looks back."""
    spark = tables.spark
    minutes = lambda n: dt.timedelta(minutes=n)
    wallets = attach_cutoffs(spark, tables.balance_feed.select("account", "ts"), "ts", next_midnight_cutoffs(start, end), minutes(180), minutes(5))
    positions = attach_cutoffs(spark, tables.position_snapshots.select("account", "snapshot_time"), "snapshot_time",
                               daily_local_cutoffs(start, end), minutes(5), minutes(10))
    settled = tables.daily_marks.where(F.col("source") == "settlement").select("symbol", "as_of").distinct()
    ahead = F.explode(F.sequence("as_of", F.date_add("as_of", SETTLEMENT_DAYS - 1)))
    counts = {
        "balances": tables.eod_balances.groupBy("as_of").agg(F.count(F.lit(1)).alias("balances")),
        "wallets": wallets.groupBy(F.col("cutoff").alias("nav_cutoff")).agg(F.count_distinct("account").alias("wallets")),
        "positions": positions.groupBy(F.col("cutoff").alias("position_cutoff")).agg(F.count_distinct(F.upper("account")).alias("positions")),
        "settlements": settled.select("symbol", ahead.alias("as_of")).groupBy("as_of").agg(F.count_distinct("symbol").alias("settlements")),
        "marks": marks.groupBy("as_of").agg(F.count(F.lit(1)).alias("marks")),
    }
    days = report_cutoffs(spark, start, end)
    for counted in counts.values():
        days = days.join(counted, counted.columns[0], "left")
    return days.select("as_of", "position_cutoff", "nav_cutoff", "nav_cutoff_local", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]) \
        .withColumn("missing", F.array_compact(F.array(*[F.when(F.col(c) == 0, c) for c in counts])))
