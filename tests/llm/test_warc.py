"""Pages come back from normalised archives as they went in."""

import gzip
import hashlib

import pytest
from deskbook.llm import warc


def roundtrip(spark, pages, folder, per_file=50_000):
    warc.write_archives(pages, f"{folder}/crawl", per_file=per_file)
    index = warc.normalise(spark, f"{folder}/crawl", f"{folder}/archive")
    return index, warc.read_records(index)


@pytest.mark.parametrize("per_file", [3, 1000])
def test_round_trip(spark, tmp_path, per_file):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 2000
    html = [None, "", "short", "short", long, long, long, "y" * 999, "y" * 999, "z" * 1000, "z" * 1000, "ü" * 3_000_000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i} x\r\n", h, "z") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    index, records = roundtrip(spark, pages, str(tmp_path), per_file)
    got = {r.page_id: r for r in records.collect()}
    assert sorted(got) == list(range(len(html)))
    for i, h in enumerate(html):
        data, r = (h or "").encode(), got[i]
        largest = max(j for j, other in enumerate(html) if other == h)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if len(data) < 1000 or i == largest else ("revisit", largest))
        assert r.payload == (data if r.record_type == "response" else None)
    at = index.collect()[0]
    with open(at.archive.removeprefix("file://"), "rb") as archive:
        archive.seek(at.start)
        assert gzip.decompress(archive.read(at.length)).startswith(b"WARC/1.1\r\n")


def test_empty_table_and_repeated_rows(spark, tmp_path):
    schema = "page_id long, url string, html string"
    _, none = roundtrip(spark, spark.createDataFrame([], schema), str(tmp_path / "a"))
    assert none.count() == 0
    twice = spark.createDataFrame([(1, "u", "p" * 1500)] * 2 + [(None, None, "p" * 1500)], schema)
    _, rows = roundtrip(spark, twice, str(tmp_path / "b"))
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in rows.collect()) == \
        [(0, "revisit", 1), (1, "response", None), (1, "response", None)]
