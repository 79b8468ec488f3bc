"""Corrections of dated tables, and landed files of any kind. Trades and files are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from deskbook.operators import conform
from deskbook.plans import uploads as jobs
from deskbook.sources.reports import write_by_date
from deskbook.sources.tables import Tables

DAYS = [dt.date(2026, 1, d) for d in (5, 6, 7, 8)]
HEADER = "trade_id,account,symbol,side,quantity,price,traded_at,note"


@pytest.fixture
def dated(spark):
    """A fill table by date: trades 1 to 4 on a day each, and trade 1 again on the last."""
    path = f"{tempfile.mkdtemp(prefix='deskbook-tests-')}/fills"
    rows = [(i + 1, "live", day, dt.datetime(day.year, day.month, day.day, 15), None, "c", "a", "X", "BTC/USD", "B", 10**9, 100.0, None)
            for i, day in enumerate(DAYS)]
    rows.append((1, "backfill", DAYS[3], *rows[0][3:]))
    fills = spark.createDataFrame(rows, FILL_SCHEMA)
    write_by_date(fills, path)
    return path


FILL_SCHEMA = ("trade_id long, origin string, as_of date, ts timestamp, trader string, client string, account string, endpoint string, "
               "symbol string, side string, quantity long, price double, booked_at timestamp")


def read(spark, path):
    return spark.read.schema(FILL_SCHEMA).parquet(path)


def files(spark, path):
    found = {}
    for row in read(spark, path).select("as_of", F.col("_metadata.file_path").alias("f")).distinct().collect():
        found.setdefault(row["as_of"], set()).add(row["f"])
    return found


def landed(spark, *lines):
    return spark.createDataFrame([("landing/uploads/fills_1.csv", i + 1, line) for i, line in enumerate([HEADER, *lines])],
                                 "file_path string, line_no int, line string")


def test_only_changed_dates_are_rewritten(spark, dated):
    """Trade 1 changes on both of its days, trade 2 keeps its values, trade 9 is new on the 7th, and one row is invalid."""
    lines = landed(spark, "1,a,BTC/USD,B,1,99,2026-01-05T15:00:00Z,", "1,a,BTC/USD,s,1,101,2026-01-05T15:00:00Z,later wins",
                   "2,a,BTC/USD,B,1,100,2026-01-06T15:00:00Z,", "9,b,ETH/USD,B,2,5,2026-01-07T15:00:00Z,", "x,a,BTC/USD,B,1,1,,")
    before = files(spark, dated)
    run = lambda: jobs.correct_dated_fills(read(spark, dated), lines, dated, f"{dated}-rejected")
    assert sorted(map(tuple, run().collect())) == [(DAYS[0], 1, 1, 0, 1), (DAYS[2], 1, 0, 1, 2), (DAYS[3], 2, 1, 0, 2)]
    after = files(spark, dated)
    assert after[DAYS[1]] == before[DAYS[1]] and all(after[d].isdisjoint(before[d]) for d in (DAYS[0], DAYS[2], DAYS[3]))
    rows = {(r.trade_id, r.as_of): (r.side, r.price, r.origin) for r in read(spark, dated).collect()}
    assert rows == {(1, DAYS[0]): ("S", 101.0, "live"), (1, DAYS[3]): ("S", 101.0, "backfill"), (2, DAYS[1]): ("B", 100.0, "live"),
                    (3, DAYS[2]): ("B", 100.0, "live"), (4, DAYS[3]): ("B", 100.0, "live"), (9, DAYS[2]): ("B", 5.0, "upload")}
    assert spark.read.parquet(f"{dated}-rejected").count() == 1
    assert run().count() == 0 and files(spark, dated) == after


def test_deleted_trades_leave_other_dates_alone(spark, dated):
    before = files(spark, dated)
    trades = spark.createDataFrame([(1,), (77,)], "trade_id long")
    assert jobs.delete_dated_fills(read(spark, dated), dated, trades) == [DAYS[0], DAYS[3]]
    after = files(spark, dated)
    assert DAYS[0] not in after and [r.trade_id for r in read(spark, dated).where(F.col("as_of") == DAYS[3]).collect()] == [4]
    assert {d: after[d] for d in DAYS[1:3]} == {d: before[d] for d in DAYS[1:3]}


def test_corrections_agree_with_the_full_update(spark):
    """On the given tables, the changed dates hold what a rewrite of the whole table gives."""
    d = data_dir("odd")
    path = f"{tempfile.mkdtemp(prefix='deskbook-tests-')}/fills"
    counts = jobs.merge_fill_corrections(spark, d, path).collect()
    known = jobs.update_fills_by_key(spark, d)
    got = read(spark, path)
    same_days = known.join(got.select("as_of").distinct(), "as_of", "left_semi")
    old = got.join(Tables(spark, d).crypto_fills.select("trade_id").distinct(), "trade_id", "left_semi")
    assert counts and old.exceptAll(same_days.select(*old.columns)).count() == 0 and old.count() == same_days.count()
    assert sum(r.rows_after for r in counts) == got.count() and sum(r.inserted for r in counts) == got.count() - old.count()


def test_rules_for_a_new_kind_of_file(spark):
    rules = [conform.ColumnRule("fees/", "Fee", "fee", "decimal", required=True), conform.ColumnRule("fees/", "day", "day", "date"),
             conform.ColumnRule("fees/", "desk", "desk", "text", longest=3, default="spot")]
    lines = [("fees/a.csv", 1, " DAY ,fee"), ("fees/a.csv", 2, '2026-02-30,"1.5"'), ("fees/a.csv", 3, "2026-02-03,2"), ("fees/a.csv", 3, "2026-02-03,2"),
             ("fees/a.csv", 4, "2026-02-03"), ("fees/b.csv", 1, "fee,FEE,desk"), ("fees/b.csv", 2, "1,2,long"), ("fees/c.csv", 2, "1"), ("x/d.csv", 2, "1")]
    checked = conform.checked_lines(spark.createDataFrame(lines, "file_path string, line_no int, line string"), rules)
    got = {(r.file_path[5], r.line_no, r.column): (r.value, r.error) for r in conform.field_report(checked, rules).collect()}
    assert got == {
        ("a", 2, "fee"): ("1.5", None), ("a", 2, "day"): ("2026-02-30", "type"), ("a", 2, "desk"): ("spot", "length"),
        ("a", 3, "fee"): ("2", None), ("a", 3, "day"): ("2026-02-03", None), ("a", 3, "desk"): ("spot", "length"),
        ("a", 4, "fee"): ("", "required"), ("a", 4, "day"): ("2026-02-03", None), ("a", 4, "desk"): ("spot", "length"),
        ("b", 2, "fee"): ("", "header"), ("b", 2, "day"): ("", None), ("b", 2, "desk"): ("long", "length"),
        ("c", 2, "fee"): ("", "header"), ("c", 2, "day"): ("", "header"), ("c", 2, "desk"): ("", "header")}
    typed = conform.typed_rows(conform.checked_lines(spark.createDataFrame(lines, "file_path string, line_no int, line string"), rules[:2]), rules[:2])
    assert [(float(r.fee), r.day) for r in typed.collect()] == [(2.0, dt.date(2026, 2, 3))]
    with pytest.raises(ValueError):
        conform.checked_lines(typed, [rules[0], rules[1]._replace(column="FEE")])


def test_a_typed_table_per_kind_of_file(spark):
    paths = jobs.write_conformed_files(spark, data_dir("odd"), tempfile.mkdtemp(prefix="deskbook-tests-"))
    report = jobs.conform_landed_files(spark, data_dir("odd"))
    for prefix, path in paths.items():
        lines = report.where(F.startswith("file_path", F.lit(prefix))).groupBy("file_path", "line_no").agg(F.max("error").alias("e"))
        assert spark.read.parquet(path).count() == lines.where("e IS NULL").count() > 0
        assert spark.read.parquet(f"{path}-quarantine").select("file_path", "line_no").distinct().count() == lines.where("e IS NOT NULL").count()
