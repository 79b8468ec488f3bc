"""Web archives: write pages as WARC records, make whole-stream gzip archives seekable, read by offset.

A crawler's archive is often one gzip stream: to read its last record, everything before it must be
inflated. The normaliser reads such a file once from start to end, writes every record again as a
gzip member of its own, and puts a sidecar index of offsets beside the archive. From then on any
record can be read alone, and one archive by many tasks.

Archives are handled by the tasks, one per file, as streams: memory holds a block, not a file. A file
gets its final name when it is complete, so a repeated task replaces what a lost one left.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.columns import small_side
from deskbook.session import written

END = "\r\n"
BLOCK = 1 << 20
LEAST_REVISIT = 1000
BROADCAST_PAYLOADS = 500_000
INDEX = "archive string, start long, length long"
HTTP_HEAD = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"


def write_archives(pages: DataFrame, folder: str, crawled: str = "1970-01-01T00:00:00Z", per_file: int = 50_000) -> None:
    """Write one WARC record per page, in whole-stream gzip files of at most ``per_file`` records.

    ``pages`` needs page_id, url and html; a null html is an empty payload. Of equal payloads of at
    least 1000 bytes the page with the largest page_id is the response, and the others are revisit
    records that name it and hold no payload. Rows that share the largest page_id all stay responses.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    repeated = written(rows.where(F.col("bytes") >= LEAST_REVISIT).groupBy(F.col("digest").alias("_digest"))
                       .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(small_side(repeated, repeated.count(), BROADCAST_PAYLOADS), F.col("digest") == F.col("_digest"), "left") \
        .withColumn("revisit", F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False)))

    block = F.concat(F.lit(HTTP_HEAD), F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    head = [("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
            ("WARC-Record-ID", _page_urn("page_id")), ("WARC-Date", F.lit(crawled)),
            ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
            ("WARC-Refers-To", F.when(F.col("revisit"), _page_urn("first"))),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Payload-Length", F.col("bytes").cast("string")),
            ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block).cast("string"))]
    record = F.concat(F.lit("WARC/1.1" + END), *[F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit(END)), F.lit("")) for k, v in head],
                      F.lit(END), block)
    rows.select(record).write.option("compression", "gzip").option("lineSep", END + END) \
        .option("maxRecordsPerFile", per_file).text(folder)


def _page_urn(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def normalise(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Rewrite every gzip archive of a folder with one member per record, and index it.

    Writes NAME.warc.gz and NAME.idx to the target folder and returns the index: archive, start and
    length of each member. Accepts files with one gzip stream, with many, or mixed. A file that ends
    inside a record stops the job.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "length")
    count = max(1, files.count())

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"index": [_rewrite(path, target) for path in batch["path"]]})

    done = written(files.repartition(count, "path").mapInPandas(rewrite, "index string"), "archives")
    if done.count() == 0:
        return spark.createDataFrame([], INDEX)
    return spark.read.schema(INDEX).option("sep", "\t").option("pathGlobFilter", "*.idx").csv(target)


def _open_store(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri if ":" in uri else f"file://{uri}"))


def _rewrite(source: str, target: str) -> str:
    """Rewrite one archive; returns the path of its index."""
    store, path = _open_store(source)
    out, folder = _open_store(target)
    out.create_dir(folder, recursive=True)
    name = f"{folder}/{re.sub(r'([.]txt|[.]warc)?[.]gz$', '', path.rsplit('/', 1)[-1])}"
    part = f".{uuid.uuid4().hex}"
    with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, \
            out.open_output_stream(f"{name}.warc.gz{part}", compression=None) as archive, \
            out.open_output_stream(f"{name}.idx{part}", compression=None) as index:
        while head := _read_head(stream):
            start = archive.tell()
            with gzip.GzipFile(fileobj=archive, mode="wb", mtime=0) as member:
                member.write(head)
                left = int(_fields(head)["content-length"]) + 2 * len(END)
                while left:
                    block = stream.read(min(left, BLOCK))
                    if not block:
                        raise EOFError(f"{source} ends inside a record")
                    member.write(block)
                    left -= len(block)
            index.write(f"{target}/{name.rsplit('/', 1)[-1]}.warc.gz\t{start}\t{archive.tell() - start}\n".encode())
    for kind in ("warc.gz", "idx"):  # the index comes last: where it exists, its archive is complete
        out.move(f"{name}.{kind}{part}", f"{name}.{kind}")
    return f"{name}.idx"


def _read_head(stream: BinaryIO) -> bytes:
    """A record's header with the empty line after it; empty at the end of the stream."""
    lines = []
    while line := stream.readline():
        lines.append(line)
        if line == END.encode():
            break
    return b"".join(lines)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split(END)[1:] if ":" in line)
    return {k.lower(): v.strip() for k, v in pairs}


def read_records(index: DataFrame) -> DataFrame:
    """Read archive members by their offsets.

    Returns page_id, url, record_type, refers_to (the page that holds a revisit's payload), the
    length and the SHA-1 of the full payload, and the payload itself, null for revisits.
    """
    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, name = None, None
        for batch in batches:
            for rows in (batch.iloc[i:i + 500] for i in range(0, len(batch), 500)):
                out = []
                for at in rows.itertuples():
                    if at.archive != name:
                        store, path = _open_store(at.archive)
                        opened, name = store.open_input_file(path), at.archive
                    opened.seek(at.start)
                    head, block = gzip.decompress(opened.read(at.length)).split(2 * END.encode(), 1)
                    field = _fields(head)
                    revisit = field["warc-type"] == "revisit"
                    payload = block[:int(field["content-length"])].split(2 * END.encode(), 1)[1]
                    out.append((page(field["warc-record-id"]), field.get("warc-target-uri"), field["warc-type"],
                                page(field.get("warc-refers-to")), int(field["warc-payload-length"]),
                                field["warc-payload-digest"].removeprefix("sha1:"), None if revisit else payload))
                yield pd.DataFrame(out, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]) \
                    .astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, "page_id long, url string, record_type string, refers_to long, "
                                   "payload_bytes long, payload_digest string, payload binary")
