"""Declared schemas of the desk's source tables and a reader that applies them.

Reading with a declared schema means no schema inference job, a stable result type
whatever the files hold, and column pruning / filter pushdown straight into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 9)

SCHEMAS: dict[str, T.StructType] = {
    "instruments": T.StructType([
        T.StructField("instrument_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("venue_symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("instrument_type", T.StringType()),
        T.StructField("expiration_time", T.TimestampType()),
        T.StructField("is_linear", T.BooleanType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("contract_size", T.DoubleType()),
        T.StructField("qty_multiplier", T.DoubleType()),
        T.StructField("currency_position", T.StringType()),
        T.StructField("currency_quote", T.StringType()),
        T.StructField("currency_settlement", T.StringType()),
        T.StructField("symbol_root", T.StringType()),
        T.StructField("tick_size", T.DoubleType()),
    ]),
    "daily_marks": T.StructType([
        T.StructField("mark_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("market_rank", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
    ]),
    "accounts": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("statement_line", T.StringType()),
        T.StructField("line_order", T.IntegerType()),
        T.StructField("client", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]),
    "eod_balances": T.StructType([
        T.StructField("balance_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("balance_type", T.StringType()),
        T.StructField("balance", MONEY),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("seconds_from_midnight", T.IntegerType()),
    ]),
    "balance_feed": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("asset", T.StringType()),
        T.StructField("wallet_type", T.StringType()),
        T.StructField("sub_account", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("locked", MONEY),
        T.StructField("unrealized", MONEY),
    ]),
    "position_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("snapshot_time", T.TimestampType()),
        T.StructField("long_positions", T.StringType()),
        T.StructField("short_positions", T.StringType()),
        T.StructField("long_notional", T.StringType()),
        T.StructField("short_notional", T.StringType()),
        T.StructField("mark_prices", T.StringType()),
        T.StructField("long_pnl", T.StringType()),
        T.StructField("short_pnl", T.StringType()),
    ]),
    "futures_fills": T.StructType([
        T.StructField("fill_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("account", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "crypto_fills": T.StructType([
        T.StructField("trade_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("trader", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("booked_at", T.TimestampType()),
    ]),
    "ticks": T.StructType([
        T.StructField("tick_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "option_quotes": T.StructType([
        T.StructField("quote_id", T.LongType()),
        T.StructField("underlying", T.StringType()),
        T.StructField("option_symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("strike", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("expiration", T.TimestampType()),
        T.StructField("mark_iv", T.DoubleType()),
    ]),
    "ledger": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("trader", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("value", MONEY),
    ]),
    "book_members": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("book", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("member_order", T.IntegerType()),
    ]),
    "name_aliases": T.StructType([
        T.StructField("alias_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("target", T.StringType()),
    ]),
    "reported_balances": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("balance_type", T.StringType()),
        T.StructField("balance", MONEY),
    ]),
    "landed_lines": T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the source tables of one data folder: ``Tables(spark, d).ticks``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
