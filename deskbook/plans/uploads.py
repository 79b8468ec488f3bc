"""Trade-upload jobs: time parsing, validation, and loading / updating / deleting / counting fills
by trade id. ``run_fill_upload`` is the restartable load that writes its outputs."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from deskbook.operators import conform, keyed
from deskbook.operators import uploads as up
from deskbook.session import scratch_path, written
from deskbook.sources import landed
from deskbook.sources.reports import write_by_date
from deskbook.sources.tables import Tables


def _checked(t: Tables) -> DataFrame:
    return up.checked_uploads(landed.upload_rows(t.landed_lines))


def normalize_upload_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade times of the uploads as UTC instants, with a validity flag."""
    return landed.upload_times(Tables(spark, data_dir).landed_lines)


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected upload rows with every reason."""
    return up.rejected_uploads(_checked(Tables(spark, data_dir)))


def fill_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill table after loading every landed upload: new trade ids appended."""
    t = Tables(spark, data_dir)
    return up.load_new_fills(t.crypto_fills, up.valid_fills(_checked(t)))


def update_fills_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill table with matching trades overwritten by their latest upload."""
    t = Tables(spark, data_dir)
    return up.update_fills(t.crypto_fills, up.valid_fills(_checked(t)))


def delete_fills_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill table without the trades that have a valid upload."""
    t = Tables(spark, data_dir)
    return up.delete_fills(t.crypto_fills, up.valid_fills(_checked(t)))


def count_fills_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded trade id, the number of fill rows carrying it."""
    t = Tables(spark, data_dir)
    return up.count_fills(t.crypto_fills, up.valid_fills(_checked(t)))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_fill_upload(spark: SparkSession, fills: DataFrame, landed_lines: DataFrame, state_dir: str,
                    out_dir: str) -> dict:
    """Load the upload files not yet processed into the fill table.

    * Files listed in ``state_dir/processed`` are skipped, so a re-run adds nothing and
      a run stopped part-way resumes with the files it had not finished.
    * Invalid rows go to ``state_dir/quarantine`` with file, line and reasons.
    * The new fill table (old rows plus new trade ids) is written to a new folder under
      ``out_dir``; the processed-file list is appended only after that write succeeds,
      and trade ids already present are never inserted twice.

    Returns the paths written and the number of files processed.
    """
    processed_path = f"{state_dir}/processed"
    done = _read_or_empty(spark, processed_path, "file_path string")
    uploads = landed_lines.where(F.col("file_path").rlike(landed.UPLOAD_PATH)).join(done, "file_path", "left_anti")
    checked = up.checked_uploads(landed.upload_rows(uploads)).cache()
    try:
        up.rejected_uploads(checked).withColumn("run_id", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(
            f"{state_dir}/quarantine")
        table = up.load_new_fills(fills, up.valid_fills(checked))
        target = f"{out_dir.rstrip('/')}/crypto_fills-{uuid.uuid4().hex[:12]}"
        table.write.mode("errorifexists").parquet(target)
        files = uploads.select("file_path").distinct()
        files.write.mode("append").parquet(processed_path)
        return {"table": target, "files": files.count()}
    finally:
        checked.unpersist()



def write_new_table(df: DataFrame, out_dir: str, name: str = "crypto_fills") -> str:
    """Write a maintained table to a new folder under ``out_dir`` (never over an existing one)."""
    target = f"{out_dir.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def run_update_fills(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Apply the valid uploads to the fill table by trade id and write the result to a new location."""
    return write_new_table(update_fills_by_key(spark, data_dir), out_dir)


def run_delete_fills(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Remove the fills whose trade id has a valid upload and write the result to a new location."""
    return write_new_table(delete_fills_by_key(spark, data_dir), out_dir)


def _replace_dates(table: DataFrame, path: str, days: list, change) -> None:
    """Write ``change(rows)`` for the rows of some dates and leave the files of all others alone.

    The new rows are complete in a table of their own before a date's old files go."""
    if not days:
        return
    rows = written(change(table.where(F.col("as_of").isin(days))), "replaced-dates")
    write_by_date(rows, path)
    left = {row["as_of"] for row in rows.select("as_of").distinct().collect()}
    for day in set(days) - left:
        write_by_date(rows.limit(0), path, dates=(day, day))


def correct_dated_fills(fills: DataFrame, landed_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Bring a fill table up to date with all valid uploads, rewriting only the dates they change.

    ``fills`` are the rows so far and ``table_path`` the table by date that takes the new ones, most
    often the folder that ``fills`` was read from. The first pass keeps only rows that change; the
    dates they stand on are then read and written whole. Invalid uploads go to ``quarantine_path``
    with their reasons. Returns a row per changed date with its numbers of rows. A second run with
    the same files changes nothing."""
    checked = up.checked_uploads(landed.upload_rows(landed_lines))
    up.rejected_uploads(checked).write.mode("overwrite").parquet(quarantine_path)
    valid = written(up.valid_fills(checked), "valid-uploads")
    changes = written(up.changed_fills(fills, valid), "changed-fills")
    counts = changes.groupBy("as_of").agg(F.count_if(F.col("change") == "updated").alias("updated"),
                                          F.count_if(F.col("change") == "inserted").alias("inserted"))
    days = [row["as_of"] for row in counts.select("as_of").collect()]  # no more than the calendar has
    before = written(fills.where(F.col("as_of").isin(days)).groupBy("as_of").agg(F.count(F.lit(1)).alias("rows_before")), "rows-before")
    added = changes.where("change = 'inserted'").drop("change")
    _replace_dates(fills, table_path, days, lambda rows: up.update_fills(rows, valid).unionByName(added))
    rows_before = F.coalesce("rows_before", F.lit(0))
    return counts.join(before, "as_of", "left").select(
        "as_of", rows_before.alias("rows_before"), "updated", "inserted", (rows_before + F.col("inserted")).alias("rows_after"))


def delete_dated_fills(fills: DataFrame, table_path: str, trades: DataFrame) -> list:
    """Remove trades from a fill table by date, rewriting only the dates that hold them; returns those dates."""
    held = fills.join(trades.select("trade_id").distinct(), "trade_id", "left_semi")
    days = sorted(row["as_of"] for row in held.select("as_of").distinct().collect())
    _replace_dates(fills, table_path, days, lambda rows: keyed.delete_by_key(rows, trades, ["trade_id"]))
    return days


def merge_fill_corrections(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply all uploaded trades to the fill table and write the changed dates, by default to a new folder."""
    t = Tables(spark, data_dir)
    path = table_path or scratch_path(spark, "corrected-fills")
    return correct_dated_fills(t.crypto_fills, t.landed_lines, path, f"{path}-rejected")


def conform_landed_files(spark: SparkSession, data_dir: str, rules=conform.LANDED_RULES) -> DataFrame:
    """Each field of the landed files that a rule covers, with the first rule it breaks."""
    lines = Tables(spark, data_dir).landed_lines
    reports = [conform.field_report(conform.checked_lines(lines, own), own) for own in conform.by_kind(rules).values()]
    return reduce(DataFrame.unionByName, reports)


def write_conformed_files(spark: SparkSession, data_dir: str, out_dir: str, rules=conform.LANDED_RULES) -> dict[str, str]:
    """Write a typed table for each kind of landed file, and its lines with an error to a quarantine of the same kind."""
    lines, paths = Tables(spark, data_dir).landed_lines, {}
    for prefix, own in conform.by_kind(rules).items():
        kind = prefix.strip("/").replace("/", "-")
        checked = written(conform.checked_lines(lines, own), kind)
        paths[prefix] = f"{out_dir.rstrip('/')}/{kind}"
        conform.typed_rows(checked, own).write.mode("overwrite").parquet(paths[prefix])
        broken = conform.field_report(checked, own).where("error IS NOT NULL").select("file_path", "line_no", "column", "error")
        broken.join(lines, ["file_path", "line_no"]).distinct().write.mode("overwrite").parquet(f"{paths[prefix]}-quarantine")
    return paths


CONFORM_LANDED_FILES_SQL = r"""
WITH rules(prefix, header, col, type, required, longest, dflt) AS (VALUES
  ('landing/broker/', 'total_equity', 'equity', 'decimal', true, NULL, ''), ('landing/uploads/', 'trade_id', 'trade_id', 'long', true, NULL, ''),
  ('landing/uploads/', 'account', 'account', 'text', true, 64, ''), ('landing/uploads/', 'origin', 'origin', 'text', false, NULL, 'upload'),
  ('landing/curves/', 'maturity', 'maturity', 'date', true, NULL, ''), ('landing/curves/', 'yield', 'rate', 'decimal', true, NULL, '')),
l AS (SELECT DISTINCT file_path, line_no, line FROM landed_lines),
h AS (SELECT file_path, list_transform(string_split(line, ','), lambda n: lower(trim(n))) AS names FROM l WHERE line_no = 1),
f AS (SELECT file_path, line_no, regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1) AS fields FROM l WHERE line_no > 1),
v AS (SELECT f.file_path, f.line_no, r.*, h.names IS NULL OR len(list_filter(h.names, lambda n: n = r.header)) > 1 AS clash,
             CASE WHEN h.names IS NULL OR len(list_filter(h.names, lambda n: n = r.header)) > 1 THEN ''
                  WHEN NOT list_contains(h.names, r.header) THEN r.dflt
                  ELSE coalesce(trim(replace(regexp_replace(f.fields[list_position(h.names, r.header)], '^"(.*)"$', '\1'), '""', '"')), '') END AS value
      FROM f JOIN rules r ON starts_with(f.file_path, r.prefix) LEFT JOIN h ON h.file_path = f.file_path)
SELECT file_path, line_no, col AS "column", value,
       CASE WHEN clash THEN 'header' WHEN required AND value = '' THEN 'required'
            WHEN value <> '' AND type = 'decimal' AND NOT regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'type'
            WHEN value <> '' AND type = 'long' AND TRY_CAST(value AS DECIMAL(38,9)) IS NULL THEN 'type'
            WHEN value <> '' AND type = 'date' AND (NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(value AS DATE) IS NULL) THEN 'type'
            WHEN length(value) > longest THEN 'length' END AS error
FROM v"""
