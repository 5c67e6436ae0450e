"""WARC archives: written from pages, read back, and salvaged where damaged."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.storage import stored

FILE_BYTES = 64 << 20  # payloads of an archive before compression, on average
RECORD_BYTES = 512  # about what the headers of a record take
GZIP_START = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/\d\.\d\r?\n")
HEADER_END = re.compile(rb"\r?\n\r?\n")
# Spark's text writer ends every row with a separator: here a gzip member without content.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_CHUNK = 1 << 16
READ_SCHEMA = "path string, at long, bytes long, problem string, headers map<string,string>, payload binary"


class Found(NamedTuple):
    """A record, or a gap with the ``problem`` that made it; ``at`` and ``size`` are bytes of the file."""

    at: int
    size: int
    problem: str | None
    headers: dict[str, str] | None
    payload: bytes | None


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a text or binary column in upper-case base 32: 5 hexadecimal digits make 4 of those."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _plain_records(data: bytes) -> Iterator[Found]:
    """Records of uncompressed ``data``; after one that doesn't hold up, from the next version line on."""
    at = 0
    while at < len(data):
        problem = None
        if not (start := VERSION_LINE.match(data, at)):
            problem = "no version line"
        elif not (end := HEADER_END.search(data, start.end())):
            problem = "no end of headers"
        elif VERSION_LINE.search(data, start.end(), end.start()):
            problem = "cut off within its headers"
        else:
            lines = data[start.end() : end.start()].decode("utf-8", "replace").splitlines()
            headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            length = headers.get("content-length", "")
            stop = end.end() + int(length) if length.isascii() and length.isdigit() else -1
            if stop < 0 or data[stop : stop + 4] != b"\r\n\r\n":
                problem = "wrong length"
            else:
                yield Found(at, stop + 4 - at, None, headers, data[end.end() : stop])
                at = stop + 4
                continue
        later = VERSION_LINE.search(data, at + 1)
        stop = later.start() if later else len(data)
        yield Found(at, stop - at, problem, None, None)
        at = stop


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and where it ends; ``zlib.error`` if it's damaged."""
    reader, content = zlib.decompressobj(31), []
    while not reader.eof:
        if at >= len(data):
            raise zlib.error("the member isn't complete")
        part = data[at : at + _CHUNK]
        content.append(reader.decompress(part))
        at += len(part) - len(reader.unused_data)
    return b"".join(content), at


def read_archive(data: bytes) -> Iterator[Found]:
    """Every record of an archive, compressed or not, and every gap between them."""
    if not data.startswith(GZIP_START) and (VERSION_LINE.match(data) or GZIP_START not in data):
        yield from _plain_records(data)
        return
    at = gap = 0
    problem = ""
    while at < len(data):
        try:
            if not data.startswith(GZIP_START, at):
                raise zlib.error("no gzip member")
            content, end = _member(data, at)
        except zlib.error as error:
            problem = problem or str(error)
            later = data.find(GZIP_START, at + 1)
            at = later if later >= 0 else len(data)
            continue
        if gap < at:
            yield Found(gap, at - gap, problem, None, None)
            problem = ""
        for found in _plain_records(content):
            yield found._replace(at=at, size=end - at)
        at = gap = end
    if gap < at:
        yield Found(gap, at - gap, problem, None, None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``, one row each.

    A record has ``headers`` (names in lower case) and ``payload``; a gap has a
    ``problem`` instead. ``at`` and ``bytes`` say where in the file it lies,
    with the whole gzip member for records of compressed archives. One file at
    a time is held in memory, so files must be below 2 GB.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("path", pa.string()),
                ("at", pa.int64()),
                ("bytes", pa.int64()),
                ("problem", pa.string()),
                ("headers", pa.map_(pa.string(), pa.string())),
                ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                waiting, held = [], 0
                for f in read_archive(content.as_py()):
                    headers = list(f.headers.items()) if f.headers is not None else None
                    waiting.append((path.as_py(), f.at, f.size, f.problem, headers, f.payload))
                    held += len(f.payload or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*waiting), schema)], schema=schema)
                        waiting, held = [], 0
                if waiting:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*waiting), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(rows, READ_SCHEMA)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One gzip member for each page or revisit."""
    for batch in batches:
        members = []
        for row in batch.to_pylist():
            revisit = row["payload"] is None
            payload = b"" if revisit else row["payload"].encode()
            fields = {
                "WARC-Type": "revisit" if revisit else "response",
                "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
                "WARC-Target-URI": re.sub(r"\s", "%20", row["url"] or ""),
                "WARC-Date": row["date"],
                "WARC-Payload-Digest": f"sha1:{row['digest']}",
                "X-Payload-Length": row["size"],
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            }
            if revisit:
                fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                fields["WARC-Refers-To"] = f"<urn:page:{row['leader']}>"
            head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
            members.append(gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n", 6, mtime=0))
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` to compressed archives in the new folder ``path``.

    Of rows with equal payloads, that with the largest ``page_id`` is written in
    full and the others revisit it. A null page is empty; a null ``page_id``
    counts as the smallest. Rows that repeat the largest id and its payload are
    all written in full. An empty table gives a folder without records. A file gets
    as many records as take about ``file_bytes`` at the mean size of a payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("order", F.coalesce("page_id", F.lit(-(2**63)))).withColumn("digest", sha1_base32(F.col("payload")))
    narrow = stored(pages.withColumn("size", F.octet_length("payload")).drop("payload"), "page-digests")
    leaders = stored(narrow.groupBy("digest").agg(F.max("order").alias("leader"), F.max("size").alias("full_size")), "page-leaders")
    mean_size = leaders.agg(F.avg("full_size")).first()[0] or 0
    revisits = narrow.join(leaders.drop("full_size"), "digest").where(F.col("order") != F.col("leader")).withColumn("payload", F.lit(None).cast("string"))
    # Only payloads written in full move, and by page, so copies of one don't meet in a task.
    first = leaders.select("digest", F.col("leader").alias("order")).hint("shuffle_hash")
    full = pages.join(first, ["order", "digest"], "left_semi").withColumn("size", F.octet_length("payload")).withColumn("leader", F.col("order"))
    columns = ["page_id", "url", "digest", "size", "leader", "payload"]
    records = full.select(*columns).union(revisits.select(*columns))
    records = records.withColumn("date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX"))
    (
        records.mapInArrow(_members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", max(1, int(file_bytes / (mean_size + RECORD_BYTES))))
        .text(path)
    )


def _page_columns() -> dict[str, Column]:
    def page(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], r"<urn:page:(-?\d+)>", 1).try_cast("long")

    revisit = F.col("headers")["warc-type"] == "revisit"
    own_digest = sha1_base32(F.col("payload"))
    return {
        "page_id": page("warc-record-id"),
        "payload_bytes": F.when(revisit, F.col("headers")["x-payload-length"].cast("long")).otherwise(F.octet_length("payload")),
        "payload_digest": F.when(revisit, F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).otherwise(own_digest),
        "record_type": F.col("headers")["warc-type"],
        "refers_to": F.when(revisit, page("warc-refers-to")),
    }


def archived_pages(archives: DataFrame, gaps_path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the records that :func:`read_archives` found.

    Size and digest of a payload in the archive are taken from the payload
    itself, those of a revisit from its headers. The gaps go to the new table
    ``gaps_path`` with ``path``, ``at``, ``bytes`` and ``problem``, so that damaged
    bytes can be looked at or fetched again; without damage it has no rows. The
    archives are read once for both.
    """
    pages = _page_columns()
    found = stored(archives.select("path", "at", "bytes", "problem", *[c.alias(name) for name, c in pages.items()]), "archive-contents")
    found.where("problem IS NOT NULL").select("path", "at", "bytes", "problem").write.parquet(gaps_path)
    return found.where("problem IS NULL").select(*pages)
