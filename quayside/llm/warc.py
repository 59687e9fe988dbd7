"""Web archives of captured pages and one globally ordered index of their captures.

Pages are written as WARC files by Spark's text writer: a record ends with two line ends, which
is exactly the writer's line separator here. Equal payloads are stored once; later captures are
revisit records. Each file is read back as a run of index lines sorted by URL key and time. The
runs are dealt out by ranges of that key, and a loser tree merges the runs of each range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.common import broadcast_if_small, whole_text

RECORDS_PER_FILE = 2_000
"""Records per archive file. A file is read back whole, so this bounds a reading task's memory."""
LINES_PER_RANGE = 1_000_000
"""About how many index lines a task merges."""

INDEX = T.StructType(
    [
        T.StructField("url_key", T.StringType()),
        T.StructField("captured", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("refers_to", T.LongType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("length", T.LongType()),
    ]
)
"""An index line: where a capture's record stands in which file, and what it holds."""

_ORDER = ("url_key", "captured", "page_id")
_LINE = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the UTF-8 payload in upper-case base 32, as archives write it."""
    digits = F.sha1(F.encode(payload, "UTF-8"))
    # Ten hexadecimal digits are 40 bits, which are eight digits of base 32.
    groups = (F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, captured: Column, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzipped WARC files in ``path``.

    Of pages with equal payloads, the one with the smallest id is a response and the others
    revisit it. A null page text is an empty payload, and white space is removed from addresses. Rows
    repeated with the same id are written as often as they occur. A page without an id is never revisited.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(whole_text("url"), r"[\x00-\x20]", "").alias("url"),
        whole_text("html").alias("html"),
        captured.alias("captured"),
    ).withColumn("digest", payload_digest(F.col("html")))
    # Grouping combines copies before the shuffle. Only payloads that occur again are looked up.
    repeated = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    path_of_repeated = f"{path}/repeated"
    repeated.write.parquet(path_of_repeated)
    repeated = rows.sparkSession.read.parquet(path_of_repeated)
    rows = rows.join(broadcast_if_small(repeated, 200_000), "digest", "left")
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
        F.octet_length("html"),
        F.lit(_LINE * 2),
    )
    block = F.concat(http, F.when(revisits, "").otherwise(F.col("html")))
    refers = F.concat(
        F.lit(f"{_LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_LINE}WARC-Refers-To: <urn:page:"),
        "first",
        F.lit(">"),
    )
    record = F.concat(
        F.lit(f"WARC/1.1{_LINE}WARC-Type: "),
        F.when(revisits, "revisit").otherwise("response"),
        F.lit(f"{_LINE}WARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("unnamed")),
        F.lit(f">{_LINE}WARC-Date: "),
        F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{_LINE}WARC-Target-URI: "),
        "url",
        F.lit(f"{_LINE}WARC-Payload-Digest: sha1:"),
        "digest",
        F.when(revisits, refers).otherwise(""),
        F.lit(f"{_LINE}Content-Type: application/http; msgtype=response{_LINE}Content-Length: "),
        F.octet_length("block"),
        F.lit(_LINE * 2),
        "block",
    )
    (
        rows.withColumn("block", block)
        .select(record.alias("value"))
        .write.option("lineSep", _LINE * 2)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", "gzip")
        .text(f"{path}/records")
    )


def url_key(url: str) -> str:
    """Sortable key of an address: host labels reversed, then port, path and query, in lower case."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    query = f"?{parts.query}" if parts.query else ""
    return f"{labels}{f':{port}' if port else ''}){parts.path or '/'}{query}".lower()


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields and block of every record of an unpacked archive file."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body].decode("utf-8").split(_LINE)
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        end = body + int(fields["Content-Length"])
        yield at, end + 4 - at, fields, data[body:end]
        at = end + 4


def _number(name: str | None) -> int | None:
    digits = re.search(r"-?\d+", name or "")
    return int(digits[0]) if digits else None


def place(line: tuple) -> tuple:
    """What orders an index line: URL key, time and page; lines of pages without an id come first."""
    return line[0], line[1], line[2] is not None, line[2] or 0


def index_run(file: str, content: bytes) -> list[tuple]:
    """The index lines of one archive file, in order.

    Size and digest of a response are taken from its stored payload, and a digest other than the declared
    one is an error. A revisit has no payload of its own, so it keeps what it declares.
    """
    lines = []
    for offset, length, fields, block in read_records(gzip.decompress(content)):
        http, payload = block.split(b"\r\n\r\n", 1)
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.decode().rsplit("Content-Length: ", 1)[1])
        if fields["WARC-Type"] == "response":
            stored = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if stored != digest:
                raise ValueError(f"Damaged record at {offset} of {file}: its payload is not the declared one")
            size = len(payload)
        key = url_key(fields.get("WARC-Target-URI", ""))
        ids = _number(fields["WARC-Record-ID"]), fields["WARC-Type"], _number(fields.get("WARC-Refers-To"))
        lines.append((key, fields["WARC-Date"], *ids, digest, size, file, offset, length))
    return sorted(lines, key=place)


def merge_runs(runs: Iterable[Iterable], key: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: each next item costs one comparison per tree level.

    Inner nodes hold the run that lost there; the overall winner stands above the root. Equal keys
    keep the order of their runs.
    """
    sources = [iter(run) for run in runs]
    count = len(sources)
    if not count:
        return
    heads: list = [None] * count
    ranks: list = [None] * count

    def advance(run: int) -> None:
        heads[run] = next(sources[run], None)
        ranks[run] = (1,) if heads[run] is None else (0, key(heads[run]), run)

    for run in range(count):
        advance(run)
    winners = [0] * count + list(range(count))
    losers = [0] * count
    for node in range(count - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if ranks[left] <= ranks[right] else (right, left)
    winner = winners[1] if count > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        advance(winner)
        node = (winner + count) // 2
        while node:
            if ranks[losers[node]] < ranks[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def index_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index lines of all archive files in ``path``, one sorted run per file."""
    files = spark.read.format("binaryFile").load(f"{path}/records").where(F.col("length") > 0).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                yield _lines(index_run(file, content.as_py()))

    return files.mapInArrow(read, INDEX)


def _lines(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64() if isinstance(field.dataType, T.LongType) else pa.string() for field in INDEX]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], INDEX.names)


def merge_index(runs: DataFrame, ranges: int) -> DataFrame:
    """All index lines in global order by URL key, time and page.

    Partitions hold consecutive ranges of the whole key, so that even the captures of one address
    can be spread over tasks; a task merges its pieces of all runs. Stored as files, the partitions
    in turn are the complete capture history.
    """
    pieces = runs.repartitionByRange(ranges, *_ORDER).sortWithinPartitions("file", *_ORDER)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_file: dict[str, list[tuple]] = {}
        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                by_file.setdefault(line[7], []).append(line)
        merged = merge_runs(by_file.values(), key=place)
        while part := list(itertools.islice(merged, 10_000)):
            yield _lines(part)

    return pieces.mapInArrow(merge, INDEX)


def archive_index(pages: DataFrame, captured: Column, path: str) -> DataFrame:
    """Write ``pages`` as archives in ``path`` and return the merged index read back from them."""
    write_archive(pages, captured, path)
    least = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return merge_index(index_runs(pages.sparkSession, path), max(least, -(-pages.count() // LINES_PER_RANGE)))
