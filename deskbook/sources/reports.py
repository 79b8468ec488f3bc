"""Report sinks and readers: date-partitioned outputs that a re-run replaces date by date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def write_by_date(df: DataFrame, path: str, date_col: str = "as_of", fmt: str = "parquet",
                  dates: tuple[dt.date, dt.date] | None = None) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing the earlier output of its dates.

    Dynamic partition overwrite leaves every other date as it was. ``dates`` is the first and
    last date that the run covers: dates among them that have no rows any more are emptied.

    Rows are gathered by date before they are written; with adaptive execution a large date is
    spread over several tasks by its size, and small dates share one."""
    spark = df.sparkSession
    before = _files_by_date(spark, path, date_col, fmt, dates) if dates else {}
    _writer(df.hint("rebalance", date_col), fmt).option("partitionOverwriteMode", "dynamic").partitionBy(date_col).save(path)
    if before:
        after = _files_by_date(spark, path, date_col, fmt, dates)
        nothing = spark.createDataFrame([], df.drop(date_col).schema)
        for day in (d for d, files in before.items() if after.get(d) == files):
            _writer(nothing, fmt).save(f"{path}/{date_col}={day.isoformat()}")


def _writer(df: DataFrame, fmt: str):
    writer = df.write.mode("overwrite").format(fmt)
    return writer.option("header", True) if fmt == "csv" else writer


def _files_by_date(spark: SparkSession, path: str, date_col: str, fmt: str,
                   dates: tuple[dt.date, dt.date]) -> dict[dt.date, set[str]]:
    """Files with rows per date of an output, for the dates from the first to the last given."""
    try:
        written = spark.read.format(fmt).load(path)
    except AnalysisException:
        return {}
    if date_col not in written.columns:
        return {}
    day = F.col(date_col).cast("date")
    rows = written.where(day.between(F.lit(dates[0]), F.lit(dates[1]))).select(
        day.alias("day"), F.col("_metadata.file_path").alias("file")).distinct().collect()
    found: dict[dt.date, set[str]] = {}
    for row in rows:
        found.setdefault(row["day"], set()).add(row["file"])
    return found


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType, date_col: str = "as_of") -> DataFrame:
    """Reload a written CSV report with a fixed schema (the partition column comes from the path)."""
    fields = [f for f in schema.fields if f.name != date_col]
    df = (spark.read.schema(T.StructType(fields + [T.StructField(date_col, T.DateType())]))
          .option("header", True).csv(path))
    return df.select(*[f.name for f in schema.fields])


def written_dates(spark: SparkSession, path: str, date_col: str = "as_of") -> DataFrame:
    """Distinct dates already present in a date-partitioned output (empty when none)."""
    try:
        return spark.read.parquet(path).select(date_col).distinct()
    except AnalysisException:
        return spark.createDataFrame([], f"{date_col} date")


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a relational table or query through Spark's JDBC source.

    A table read can be split into ``num_partitions`` parallel range reads on a numeric or
    date column; a pushed-down query is read by a single task, so large reads should name
    a table (or a view) and a partition column."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def adhoc_query(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over DataFrames registered as temporary views."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
