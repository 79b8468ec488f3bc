"""Landed text files, stored one line per row (file_path, line_no, line).

Three kinds of file land there: broker statements, trade uploads and yield-curve
quotes. Each reader selects its files by path, splits lines into CSV fields with a
quote-aware regular expression and returns typed rows - all JVM-side expressions
over a distributed scan; no file is read on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.functions.columns import roll_to_weekday
from deskbook.functions.cutoffs import date_range, request_frame
from deskbook.functions.timeparse import parse_instant
from deskbook.operators.pointintime import pick_min

BROKER_PATH = r"^landing/broker/([^/]+)/statement_(\d{8})\.csv$"
UPLOAD_PATH = r"^landing/uploads/"
CURVE_PATH = r"^landing/curves/([^/]+)/(\d{8})\.csv$"
# A comma outside double quotes separates two CSV fields.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
UPLOAD_COLUMNS = ("trade_id", "account", "symbol", "side", "quantity", "price", "traded_at", "note")


def csv_fields(line) -> F.Column:
    """Fields of one CSV line; a quoted field loses its quotes and '""' becomes '"'."""
    parts = F.split(line, FIELD_SPLIT, -1)
    return F.transform(parts, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), '""', '"'),
    ).otherwise(f))


def path_date(pattern: str) -> F.Column:
    """The date in a file's name (the pattern's second group); NULL when there is no such day."""
    text = F.regexp_extract("file_path", pattern, 2)
    return F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)).try_cast("date")


def unreadable_dates(landed_lines: DataFrame) -> DataFrame:
    """Landed lines that the readers skip for a date that does not exist: a statement or curve
    file named for no such day, or a curve quote whose maturity is no date."""
    broker, curve = F.col("file_path").rlike(BROKER_PATH), F.col("file_path").rlike(CURVE_PATH)
    maturity = F.trim(F.get(csv_fields("line"), 1))
    reason = (F.when(broker & path_date(BROKER_PATH).isNull(), "file date")
              .when(curve & path_date(CURVE_PATH).isNull(), "file date")
              .when(curve & (F.col("line_no") > 1) & maturity.try_cast("date").isNull(), "maturity"))
    return landed_lines.select("file_path", "line_no", reason.alias("reason")).where("reason is not null")


def broker_statements(landed_lines: DataFrame) -> DataFrame:
    """Total equity per broker statement file: the first 'M' row whose total_equity is a number.
    Files named for a day that does not exist are skipped (see ``unreadable_dates``)."""
    rows = (landed_lines.where(F.col("file_path").rlike(BROKER_PATH) & (F.col("line_no") > 1))
            .select("file_path", "line_no",
                    F.regexp_extract("file_path", BROKER_PATH, 1).alias("account"),
                    path_date(BROKER_PATH).alias("file_date"),
                    csv_fields("line").alias("f"))
            .select("file_path", "line_no", "account", "file_date",
                    F.trim(F.get(F.col("f"), 0)).alias("label"),
                    F.trim(F.get(F.col("f"), 3)).cast("string").alias("_eq")))
    rows = rows.withColumn("total_equity", F.col("_eq").try_cast("double")).where(
        (F.col("label") == "M") & F.col("total_equity").isNotNull() & F.col("file_date").isNotNull())
    first = pick_min(rows, ["file_path"], ["line_no"], ["account", "file_date", "total_equity"])
    return first.select("account", "file_date", "total_equity")


def broker_cash_by_day(landed_lines: DataFrame, spark: SparkSession, start="2026-01-01",
                       end="2026-03-31") -> DataFrame:
    """Broker total equity per account and calendar day. Weekends roll back to Friday;
    a day without a file takes the latest earlier file. Accounts are those named in any
    broker file path; a day before an account's first file has no row."""
    files = broker_statements(landed_lines)
    first_day, last_day = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    lookback_floor = first_day - dt.timedelta(days=3)
    # Each file is valid from its date until the day before the account's next file.
    w = Window.partitionBy("account").orderBy("file_date")
    valid = files.withColumn("_next", F.lead("file_date").over(w))
    span_end = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(last_day)), F.lit(last_day))
    span_start = F.greatest(F.col("file_date"), F.lit(lookback_floor))
    days = (valid.where(span_start <= span_end)
            .select("account", "total_equity", F.col("file_date").alias("source_date"),
                    F.explode(F.sequence(span_start, span_end)).alias("_day")))
    request = request_frame(spark, [(d,) for d in date_range(first_day, last_day)], "as_of date").withColumn(
        "_day", roll_to_weekday("as_of"))
    return days.join(request, "_day").select("as_of", "account", "total_equity", "source_date")


def upload_rows(landed_lines: DataFrame) -> DataFrame:
    """Data lines of trade-upload files split into their eight text fields (as typed).

    ``n_fields`` counts the fields found; text is kept as typed, empty stays empty."""
    rows = landed_lines.where(F.col("file_path").rlike(UPLOAD_PATH) & (F.col("line_no") > 1)).select(
        "file_path", "line_no", csv_fields("line").alias("_f"))
    return rows.select("file_path", "line_no", F.size("_f").alias("n_fields"),
                       *[F.get(F.col("_f"), i).alias(c) for i, c in enumerate(UPLOAD_COLUMNS)])


def upload_times(landed_lines: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    """traded_at text of every upload row, its UTC instant, and whether it parsed."""
    rows = upload_rows(landed_lines)
    return rows.select("file_path", "line_no", "traded_at",
                       parse_instant("traded_at", zone).alias("ts")).withColumn(
        "is_valid", F.col("ts").isNotNull())


def curve_quotes(landed_lines: DataFrame) -> DataFrame:
    """Deposit and bond quotes of each landed curve file: curve_id and as_of come from the path.
    Quotes without a readable date are skipped (see ``unreadable_dates``)."""
    return (landed_lines.where(F.col("file_path").rlike(CURVE_PATH) & (F.col("line_no") > 1))
            .select(F.regexp_extract("file_path", CURVE_PATH, 1).alias("curve_id"),
                    path_date(CURVE_PATH).alias("as_of"),
                    F.col("line_no").alias("quote_no"), csv_fields("line").alias("_f"))
            .select("curve_id", "as_of", "quote_no", F.trim(F.get(F.col("_f"), 0)).alias("kind"),
                    F.trim(F.get(F.col("_f"), 1)).try_cast("date").alias("maturity"),
                    F.trim(F.get(F.col("_f"), 2)).try_cast("double").alias("yield"))
            .where("as_of is not null and maturity is not null"))
