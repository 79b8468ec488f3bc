"""Source and sink helpers: JDBC reads (against an in-memory database inside the test's own
JVM, no server), parameterised SQL over views, report round trips and data status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from deskbook.plans import daily
from deskbook.sources import landed
from deskbook.sources.reports import adhoc_query, read_jdbc, read_report_csv, write_by_date, written_dates
from deskbook.sources.tables import read_table

DERBY = "jdbc:derby:memory:deskbook_tests;create=true"
DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_jdbc_partitioned_read_round_trip(spark):
    fills = read_table(spark, data_dir("sf0.001"), "futures_fills").select("fill_id", "account", "quantity", "price")
    fills.write.format("jdbc").option("url", DERBY).option("dbtable", "FILLS").options(**DRIVER).mode("overwrite").save()
    lo, hi = fills.agg(F.min("fill_id"), F.max("fill_id")).first()
    back = read_jdbc(spark, DERBY, table="FILLS", partition_column="FILL_ID", lower_bound=lo, upper_bound=hi,
                     num_partitions=4, properties=DRIVER)
    assert back.rdd.getNumPartitions() == 4
    assert_same_rows(back.select(*[F.col(c.upper()).alias(c) for c in fills.columns]), fills.toPandas())
    pushed = read_jdbc(spark, DERBY, query='SELECT COUNT(*) AS N, SUM("quantity") AS Q FROM FILLS',
                       properties=DRIVER)
    row = pushed.first()
    assert (row.N, row.Q) == (fills.count(), fills.agg(F.sum("quantity")).first()[0])


def test_adhoc_query_with_parameters(spark):
    marks = read_table(spark, data_dir("sf0.001"), "daily_marks")
    out = adhoc_query(spark, "SELECT count(*) AS n FROM marks WHERE source = :src", {"marks": marks}, {"src": "close"})
    assert out.first().n == marks.where("source = 'close'").count()


def test_report_csv_round_trip_keeps_types(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2026, 1, 2), "a", 1.5, dt.datetime(2026, 1, 2, 3, 4, 5)),
                                (dt.date(2026, 1, 3), None, None, None)],
                               "as_of date, name string, value double, at timestamp")
    path = str(tmp_path / "rep")
    write_by_date(df, path, "as_of", "csv")
    back = read_report_csv(spark, path, df.schema)
    assert [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in df.schema.fields]
    assert_same_rows(back, df.toPandas())


def test_source_freshness_counts_rows(spark):
    d = data_dir("sf0.001")
    got = {r.source: r for r in daily.source_freshness(spark, d).collect()}
    assert got["ticks"].row_count == read_table(spark, d, "ticks").count()
    assert got["ledger"].latest_ts is None and got["ledger"].latest_date is not None


def test_rerun_empties_covered_dates_without_rows(spark, tmp_path):
    path, days = str(tmp_path / "rep"), [dt.date(2026, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "as_of date, n int")
    write_by_date(df, path)
    write_by_date(df.where("n = 0").withColumn("n", F.lit(7)), path, dates=(days[0], days[1]))
    assert sorted((r.as_of, r.n) for r in spark.read.parquet(path).collect()) == [(days[0], 7), (days[2], 2)]


def test_landed_lines_with_impossible_dates_are_reported_not_fatal(spark):
    lines = [("landing/broker/B1/statement_20260230.csv", 2, "M,B1,USD,5,0,0"), ("landing/broker/B1/statement_20260227.csv", 2, "M,B1,USD,7,0,0"),
             ("landing/curves/C/20260105.csv", 2, "Deposit,n/a,0.03"), ("landing/curves/C/20260105.csv", 3, "Deposit,2026-04-05,0.03")]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    assert [r.total_equity for r in landed.broker_statements(df).collect()] == [7.0]
    assert [r.quote_no for r in landed.curve_quotes(df).collect()] == [3]
    assert sorted((r.line_no, r.reason) for r in landed.unreadable_dates(df).collect()) == [(2, "file date"), (2, "maturity")]
