"""Trade-upload parsing and validation against a plain-Python version of the same rules,
plus the keyed load / update / delete / count jobs on the landed files."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation
from zoneinfo import ZoneInfo

import pytest

from conftest import data_dir
from deskbook.functions.timeparse import parse_instant
from deskbook.operators import uploads as up
from deskbook.plans import uploads as jobs
from deskbook.sources import landed
from deskbook.sources.tables import SCHEMAS, read_table

UTC = dt.timezone.utc
CHI = ZoneInfo("America/Chicago")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,9})?Z$")
LOCAL = re.compile(r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})(\.\d{1,9})?$")
PLAIN = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def py_instant(text):
    s = (text or "").strip()
    for rx, local in ((ISO, False), (LOCAL, True)):
        m = rx.match(s)
        if m:
            try:
                base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None
            frac = (m.group(3) or ".")[1:7].ljust(6, "0")
            base = base.replace(microsecond=int(frac))
            if not local:
                return base.replace(tzinfo=UTC)
            early = base.replace(tzinfo=CHI, fold=0).astimezone(UTC)
            late = base.replace(tzinfo=CHI, fold=1).astimezone(UTC)
            back = late.astimezone(CHI).replace(tzinfo=None)
            return late if (late != early and back == base) else early
    if re.fullmatch(r"\d{16}", s):
        v = int(s)
        if 1_230_768_000_000_000 <= v < 4_133_980_800_000_000:
            return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=v)
    return None


def py_reasons(line):
    f = next(csv.reader([line]))
    if len(f) != 8:
        return ["columns"]
    tid, acct, sym, side, qty, price, at, _ = f
    out = []
    try:
        d = Decimal(tid.strip())
        ok = d.is_finite() and -(2 ** 63) <= int(d) <= 2 ** 63 - 1
    except (InvalidOperation, ValueError):
        ok = False
    if not ok:
        out.append("trade_id")
    if not acct.strip() or len(acct) > 64:
        out.append("account")
    if not sym.strip():
        out.append("symbol")
    if side.strip().upper() not in ("B", "S"):
        out.append("side")
    if not PLAIN.match(qty.strip()):
        out.append("quantity")
    if not PLAIN.match(price.strip()):
        out.append("price")
    if py_instant(at) is None:
        out.append("traded_at")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_python_rules(spark, folder):
    lines = read_table(spark, data_dir(folder), "landed_lines")
    got = {(r.file_path, r.line_no): list(r.reasons) for r in jobs.validate_uploads(spark, data_dir(folder)).collect()}
    rows = lines.where("file_path like 'landing/uploads/%' and line_no > 1").collect()
    want = {}
    for r in rows:
        reasons = py_reasons(r.line)
        if reasons:
            want[(r.file_path, r.line_no)] = reasons
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upload_times_match_python_parser(spark, folder):
    got = {(r.file_path, r.line_no): r.ts for r in jobs.normalize_upload_times(spark, data_dir(folder)).collect()}
    lines = read_table(spark, data_dir(folder), "landed_lines").where(
        "file_path like 'landing/uploads/%' and line_no > 1").collect()
    for r in lines:
        f = next(csv.reader([r.line]))
        want = py_instant(f[6]) if len(f) > 6 else None
        have = got[(r.file_path, r.line_no)]
        have = have.replace(tzinfo=UTC) if have is not None else None
        assert have == want, (r.line, have, want)


def test_time_forms(spark):
    # Made-up timestamp texts covering each accepted form and some rejects.
    texts = ["2026-02-01T22:41:54.267895Z", " 2026-03-06 09:56:37.918 ", "2026-11-01 01:30:00",
             "1769311573554644", "2026-02-30 10:00:00", "999999999999999", "junk", "2026-02-01T22:41:54Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_instant("t").alias("ts")).collect()]
    want = [py_instant(t) for t in texts]
    assert [g.replace(tzinfo=UTC) if g else None for g in got] == want
    # The repeated autumn hour resolves to the later (standard-time) instant.
    assert want[2] == dt.datetime(2026, 11, 1, 7, 30, tzinfo=UTC)


def test_csv_fields_handle_quotes(spark):
    # Made-up upload lines: quoted note with a comma and escaped quotes, and a short line.
    lines = ['1,ACC,SYM,B,1.5,10,2026-01-01T00:00:00Z,"a, ""b"""', "2,ACC,SYM"]
    df = spark.createDataFrame([("landing/uploads/x.csv", i + 2, t) for i, t in enumerate(lines)],
                               SCHEMAS["landed_lines"])
    rows = landed.upload_rows(df).orderBy("line_no").collect()
    assert rows[0].n_fields == 8 and rows[0].note == 'a, "b"'
    assert rows[1].n_fields == 3


def test_keyed_jobs_are_consistent(spark):
    d = data_dir("sf0.01")
    fills = read_table(spark, d, "crypto_fills")
    n = fills.count()
    valid = up.valid_fills(up.checked_uploads(landed.upload_rows(read_table(spark, d, "landed_lines"))))
    counts = {r.trade_id: r.matches for r in jobs.count_fills_by_key(spark, d).collect()}
    removed = sum(counts.values())
    assert jobs.delete_fills_by_key(spark, d).count() == n - removed
    assert jobs.update_fills_by_key(spark, d).count() == n
    new_ids = valid.where(valid.trade_id.isin([k for k, v in counts.items() if v == 0]))
    assert jobs.fill_upload_load(spark, d).count() == n + new_ids.count()


def test_run_fill_upload_is_idempotent(spark, tmp_path):
    d = data_dir("sf0.001")
    fills = read_table(spark, d, "crypto_fills")
    landed_lines = read_table(spark, d, "landed_lines")
    first = jobs.run_fill_upload(spark, fills, landed_lines, str(tmp_path / "state"), str(tmp_path / "out"))
    table1 = spark.read.parquet(first["table"])
    second = jobs.run_fill_upload(spark, table1, landed_lines, str(tmp_path / "state"), str(tmp_path / "out"))
    assert first["files"] > 0 and second["files"] == 0
    assert spark.read.parquet(second["table"]).count() == table1.count()
    assert table1.count() == jobs.fill_upload_load(spark, d).count()
