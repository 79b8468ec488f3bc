"""The desk's composed runs: combined position book, the end-of-day report set, the NAV
history backfill, the position-report review and the data-status check."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskbook.functions.columns import local_date
from deskbook.functions.cutoffs import as_date
from deskbook.operators import futures
from deskbook.operators import nav
from deskbook.operators import positions as ps
from deskbook.operators import trading as tr
from deskbook.operators.marks import merged_marks
from deskbook.plans.nav import _assets_loans, _detail, _full_statement, _statement
from deskbook.plans.positions import close_cutoffs
from deskbook.plans.sqlparts import MERGED_MARKS_CTE
from deskbook.session import scratch_path
from deskbook.sources.freshness import book_days
from deskbook.sources.freshness import report_readiness as readiness
from deskbook.sources.freshness import source_freshness as freshness
from deskbook.sources.reports import read_report_csv, write_by_date, written_dates
from deskbook.sources.tables import Tables

class Days(Tables):
    """The source tables for a run over some dates: balances are read for those and the day before."""

    def __init__(self, t: Tables, start=None, end=None):
        super().__init__(t.spark, t.data_dir)
        self.whole = start is None and end is None
        first, last = book_days(t) if start is None or end is None else (start, end)
        self.first, self.last = as_date(start or first), as_date(end or last)

    def __getattr__(self, name: str) -> DataFrame:
        df = super().__getattr__(name)
        if name != "eod_balances" or self.whole:
            return df
        return df.where(F.col("as_of").between(F.lit(self.first - dt.timedelta(days=1)), F.lit(self.last)))

    def only(self, df: DataFrame) -> DataFrame:
        """Rows of the run's dates."""
        return df.where(F.col("as_of").between(F.lit(self.first), F.lit(self.last)))


def _balances_as_positions(spark: SparkSession, t: Days) -> DataFrame:
    classified = nav.classify_accounts(t.only(_detail(spark, t, t.first, t.last)), t.accounts)
    return ps.balances_as_positions(classified, ps.endpoint_names(t.instruments))


def balances_as_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified balance detail restated as position rows."""
    return _balances_as_positions(spark, Days(Tables(spark, data_dir)))


def _combined(spark: SparkSession, t: Days) -> DataFrame:
    open_book = ps.open_positions(spark, t.position_snapshots, t.instruments, close_cutoffs(t.first, t.last))
    fut = futures.futures_positions(spark, t.futures_fills, t.daily_marks, t.instruments, t.first, t.last)
    return ps.combined_book(open_book, fut, _balances_as_positions(spark, t))


def combined_book(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Open derivative positions, futures positions and balances as one book per date.

    Covers every date of the books, or those from ``start`` to ``end``."""
    return _combined(spark, Days(Tables(spark, data_dir), start, end))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date or time and row count per source table."""
    return freshness(Tables(spark, data_dir))


SOURCE_FRESHNESS_SQL = """
SELECT 'eod_balances' AS source, max(as_of) AS latest_date, max(captured_at) AS latest_ts, count(*) AS row_count FROM eod_balances
UNION ALL SELECT 'balance_feed', CAST(max(ts) AS DATE), max(ts), count(*) FROM balance_feed
UNION ALL SELECT 'position_snapshots', CAST(max(snapshot_time) AS DATE), max(snapshot_time), count(*) FROM position_snapshots
UNION ALL SELECT 'futures_fills', CAST(max(ts) AS DATE), max(ts), count(*) FROM futures_fills
UNION ALL SELECT 'crypto_fills', max(as_of), max(ts), count(*) FROM crypto_fills
UNION ALL SELECT 'ticks', CAST(max(ts) AS DATE), max(ts), count(*) FROM ticks
UNION ALL SELECT 'daily_marks', max(as_of), max(captured_at), count(*) FROM daily_marks
UNION ALL SELECT 'ledger', max(as_of), NULL, count(*) FROM ledger"""


BOOK_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("book", T.StringType()),
    T.StructField("utc_timestamp", T.TimestampType()), T.StructField("exchange", T.StringType()),
    T.StructField("account", T.StringType()), T.StructField("instrument", T.StringType()),
    T.StructField("position", T.DoubleType()), T.StructField("notional", T.DoubleType()),
    T.StructField("mark_price", T.DoubleType()), T.StructField("unrealized_pnl", T.DoubleType()),
    T.StructField("instrument_type", T.StringType()), T.StructField("expiration_time", T.TimestampType()),
    T.StructField("is_linear", T.BooleanType()), T.StructField("underlying", T.StringType()),
])


def daily_summary_reports(spark: SparkSession, t: Tables, out_dir: str, fmt: str = "parquet",
                          parallel_jobs: int = 4, start=None, end=None) -> dict[str, str]:
    """Write the end-of-day report set, one folder per report partitioned by date: open
    positions, futures positions, NAV statement, balance detail, combined book, product
    summary and client summary. Covers every date of the books, or those from ``start`` to
    ``end``; re-running replaces only the dates it covers, also those left without rows.

    The six base reports are independent, so they are submitted as concurrent Spark jobs
    (``parallel_jobs`` at a time) that share the cluster's executors; the combined book is
    then built from the written open-position, futures and detail reports, so nothing is
    computed twice and its job starts from short lineage."""
    out, t = out_dir.rstrip("/"), Days(t, start, end)
    clients = tr.active_clients(t.crypto_fills)
    accounts = tr.active_accounts(t.crypto_fills, t.eod_balances)
    reportable = tr.reportable_balances(tr.trading_eod_balances(t.ledger), clients, accounts)
    base = {
        "open_positions": ps.open_positions(spark, t.position_snapshots, t.instruments, close_cutoffs(t.first, t.last)).withColumn(
            "as_of", local_date("cutoff")),
        "futures_positions": futures.futures_positions(spark, t.futures_fills, t.daily_marks, t.instruments,
                                                       t.first, t.last),
        "nav_statement": _statement(spark, t),
        "balance_detail": _detail(spark, t, t.first, t.last),
        "product_summary": tr.product_summary(reportable),
        "client_summary": tr.client_summary(reportable),
    }
    paths = {name: f"{out}/{name}" for name in [*base, "combined_book"]}
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for job in [pool.submit(write_by_date, t.only(df), paths[name], "as_of", fmt, (t.first, t.last))
                    for name, df in base.items()]:
            job.result()

    def reread(name: str) -> DataFrame:
        return t.only(spark.read.format(fmt).load(paths[name]) if fmt == "parquet" else base[name])

    balances = ps.balances_as_positions(nav.classify_accounts(reread("balance_detail"), t.accounts),
                                        ps.endpoint_names(t.instruments))
    combined = ps.combined_book(reread("open_positions"), reread("futures_positions"), balances)
    write_by_date(combined, paths["combined_book"], "as_of", fmt, (t.first, t.last))
    return paths


def daily_summary_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the end-of-day report set for every date and return rows written per report and date."""
    t = Tables(spark, data_dir)
    out = out_dir or scratch_path(spark, "daily-summary")
    paths = daily_summary_reports(spark, t, out)
    summary = None
    for name, path in paths.items():
        part = spark.read.parquet(path).groupBy("as_of").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "as_of", "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def position_report_recon(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the combined book as CSV, reload it with a fixed schema and summarise it per
    date, book and instrument: mean mark, total unrealized P&L, notional, position, rows, and
    for open positions the latest reference rate and its time."""
    out = out_dir or scratch_path(spark, "position-report")
    t = Days(Tables(spark, data_dir))
    write_by_date(_combined(spark, t), out, "as_of", "csv", (t.first, t.last))
    book = read_report_csv(spark, out, BOOK_SCHEMA)
    cutoffs = close_cutoffs(t.first, t.last)
    rates = ps.mark_check(spark, ps.open_positions(spark, t.position_snapshots, t.instruments, cutoffs), t.ticks, cutoffs) \
        .select(local_date("cutoff").alias("as_of"), F.lit("open_positions").alias("book"), "instrument", "reference_rate", "rate_ts")
    summary = book.groupBy("as_of", "book", "instrument").agg(
        F.avg("mark_price").alias("mean_mark"), F.sum("unrealized_pnl").alias("total_pnl"),
        F.sum("notional").alias("notional"), F.sum("position").alias("position"), F.count(F.lit(1)).alias("rows"))
    return summary.join(rates, ["as_of", "book", "instrument"], "left")


def write_nav_pack(spark: SparkSession, t: Tables, out_dir: str, start=None, end=None) -> dict[str, str]:
    """Write the NAV pack for a date range, one output per sheet partitioned by date: the
    complete summary, the statement by line, the valued asset detail, the valued loan detail,
    the combined detail and the day's marks. The previous day of each sheet is simply the
    previous partition. A re-run replaces the dates in the range, also those left without
    rows, and no others."""
    t = Days(t, start, end)
    assets, loans, marks = _assets_loans(spark, t)
    sheets = {"summary": _full_statement(spark, t, t.first, t.last), "statement": _statement(spark, t), "assets": assets,
              "loans": loans, "detail": _detail(spark, t, t.first, t.last), "marks": marks}
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in sheets}
    with ThreadPoolExecutor(max_workers=len(sheets)) as pool:
        jobs = [pool.submit(write_by_date, t.only(df), paths[name], dates=(t.first, t.last)) for name, df in sheets.items()]
        for job in jobs:
            job.result()
    return paths


def nav_history_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         start=None, end=None) -> DataFrame:
    """Recompute the NAV statement and balance detail for a date range and return the statement.

    The range is every date of the books by default. Outputs are partitioned by date under
    ``out_dir``. A date with balances in the range is done once it is present in both outputs;
    the run restarts at the first date missing from either and recomputes every date from there
    in one job per output. It reads the balances of those dates and the day before, no others.
    A stopped job commits no partition, so nothing half-written survives."""
    t = Days(Tables(spark, data_dir), start, end)
    out = out_dir or scratch_path(spark, "nav-history")
    stmt_path, detail_path = f"{out}/statement", f"{out}/detail"
    requested = t.only(t.eod_balances).select("as_of").distinct()
    done = written_dates(spark, stmt_path).join(written_dates(spark, detail_path), "as_of")
    first_open = requested.join(done, "as_of", "left_anti").agg(F.min("as_of")).first()[0]
    todo = Days(t, first_open or t.first, t.last)
    statement = _statement(spark, todo)
    if first_open is not None:
        detail, dates = _detail(spark, todo, todo.first, todo.last), (todo.first, todo.last)
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [pool.submit(write_by_date, todo.only(df), path, dates=dates)
                    for df, path in ((statement, stmt_path), (detail, detail_path))]
            for job in jobs:
                job.result()
    return t.only(spark.read.schema(statement.schema).parquet(stmt_path))


def report_readiness(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Whether every source has data for the daily run of each date, by default from the first balances to the last."""
    t = Tables(spark, data_dir)
    first, last = t.eod_balances.agg(F.min("as_of"), F.max("as_of")).first()
    first, last = start or first or dt.date(1970, 1, 2), end or last or dt.date(1970, 1, 1)
    return readiness(t, merged_marks(spark, t.daily_marks), first, last)


REPORT_READINESS_SQL = f"""
WITH {MERGED_MARKS_CTE},
d AS (SELECT CAST(x AS DATE) AS as_of, timezone('America/Chicago', x + INTERVAL 16 HOUR) AS position_cutoff,
             timezone('UTC', x + INTERVAL 1 DAY) AS nav_cutoff
      FROM (SELECT unnest(generate_series(CAST(min(as_of) AS TIMESTAMP), CAST(max(as_of) AS TIMESTAMP), INTERVAL 1 DAY)) AS x
            FROM eod_balances) y),
c AS (SELECT as_of, position_cutoff, nav_cutoff,
             strftime(timezone('America/Chicago', nav_cutoff), '%Y-%m-%d %H:%M:%S') AS nav_cutoff_local,
             (SELECT count(*) FROM eod_balances e WHERE e.as_of = d.as_of) AS balances,
             (SELECT count(DISTINCT account) FROM balance_feed f
              WHERE f.ts BETWEEN d.nav_cutoff - INTERVAL 180 MINUTE AND d.nav_cutoff + INTERVAL 5 MINUTE) AS wallets,
             (SELECT count(DISTINCT upper(account)) FROM position_snapshots s
              WHERE s.snapshot_time BETWEEN d.position_cutoff - INTERVAL 5 MINUTE AND d.position_cutoff + INTERVAL 10 MINUTE) AS positions,
             (SELECT count(DISTINCT symbol) FROM daily_marks m
              WHERE m.source = 'settlement' AND m.as_of BETWEEN d.as_of - 6 AND d.as_of) AS settlements,
             (SELECT count(*) FROM merged m WHERE m.as_of = d.as_of) AS marks
      FROM d)
SELECT *, list_filter([CASE WHEN balances = 0 THEN 'balances' END, CASE WHEN wallets = 0 THEN 'wallets' END,
                       CASE WHEN positions = 0 THEN 'positions' END, CASE WHEN settlements = 0 THEN 'settlements' END,
                       CASE WHEN marks = 0 THEN 'marks' END], lambda x: x IS NOT NULL) AS missing
FROM c"""
