"""WARC archives of web pages, and one ordered index over all of them.

Writing: each page becomes a record.  A payload captured before is not stored again; its record
refers to the one that holds it.  Spark's text writer produces the files, since a record ends
with a line feed like any line.

Reading: each archive file yields a run of index entries, sorted by URL key, capture time and
page.  The key space is cut into ranges, every run is split along them, and each range merges
its pieces of all runs with a loser tree.  The ranges in order give every URL's capture history,
whatever file a capture is in.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import time
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.session import stage

#: Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 1000

#: Records per archive file; a file is read whole by one task.
RECORDS_PER_FILE = 5_000

#: Payloads over this size go to files of their own, with so few records that they stay below ``LARGE_FILE_BYTES``.
LARGE_PAYLOAD_BYTES = 100_000
LARGE_FILE_BYTES = 500_000_000

#: Index entries per range of the merge.
ENTRIES_PER_RANGE = 50_000

_CRLF = "\r\n"


def _header(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_CRLF))


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: Column | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row of ``pages`` to uncompressed WARC files under ``path``.

    Of records with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one with the
    largest page id is a response and the others are revisits of it.  Null html is an empty
    payload; a null URL is written as ``about:blank``.  ``captured_at`` is the capture time of each
    page, by default the time of this call; it must not change between two readings of a row.
    Rows without a page id are left out, and rows that share one each get a record.  Other
    columns of ``pages`` are not read.
    """
    if captured_at is None:
        captured_at = F.timestamp_seconds(F.lit(int(time.time())))
    captures = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(url_column, F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce(html_column, F.lit("")).alias("html"),
        F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).where("page_id is not null")
    captures = captures.withColumns(
        {"digest": F.sha1(F.encode("html", "utf-8")), "size": F.octet_length("html").cast("long")}
    )
    # Written first, so that its size is known: Spark then sends a small table to the pages
    # instead of shuffling them.
    holders = stage(
        captures.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest", "size")
        .agg(F.max(F.struct("page_id", "url", "date")).alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "shared-payloads",
    )
    revisit = F.col("holder.page_id") != F.col("page_id")
    # The length of a revisit's HTTP header is that of the payload it stands for.
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}"),
        _header("Content-Type", "text/html; charset=utf-8"),
        _header("Content-Length", F.col("size").cast("string")),
        F.lit(_CRLF),
    )
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    refers = F.concat(
        _header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        _header("WARC-Refers-To", record_id(F.col("holder.page_id"))),
        _header("WARC-Refers-To-Target-URI", F.col("holder.url")),
        _header("WARC-Refers-To-Date", F.col("holder.date")),
    )
    record = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", record_id(F.col("page_id"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, refers).otherwise(""),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(_CRLF),
        "block",
        F.lit("\r\n\r"),  # the writer adds the last line feed
    )

    def write(part: DataFrame, records_per_file: int, mode: str) -> None:
        (
            part.join(holders, ["digest", "size"], "left")
            .withColumn("block", F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
            .select(record.alias("value"))
            .write.mode(mode)
            .option("maxRecordsPerFile", records_per_file)
            .text(path, lineSep="\n")
        )

    large = F.col("size") > LARGE_PAYLOAD_BYTES
    write(captures.where(~large), RECORDS_PER_FILE, "error")
    largest = captures.where(large).agg(F.max("size")).first()[0]
    if largest:
        write(captures.where(large), max(1, min(RECORDS_PER_FILE, LARGE_FILE_BYTES // largest)), "append")


def url_key(url: str) -> str:
    """The URL with its host reversed, so that a site's captures sort together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


_FIELD = re.compile(rb"([^:\r\n]+): *([^\r\n]*)\r\n")


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields and block of every record of an archive, found by their lengths.

    Raises ``ValueError`` where the data is not a record.
    """
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/1.", at) or end < 0:
            raise ValueError(f"no record at byte {at}")
        fields = {k.decode().lower(): v.decode() for k, v in _FIELD.findall(data, data.index(b"\n", at) + 1, end + 2)}
        begin, size = end + 4, int(fields["content-length"])
        after = begin + size + 4
        if data[begin + size : after] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where it says")
        yield at, after - at, fields, data[begin : begin + size]
        at = after


#: The columns of the index; the first three are its order.
_COLUMNS = {
    "url_key": "string",
    "captured": "string",
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "refers_to": "long",
    "file": "string",
    "offset": "long",
    "length": "long",
}
_ENTRY = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in _COLUMNS.items()])


def _order(entry: tuple) -> tuple:
    return entry[:3]


def _entry(file: str, offset: int, length: int, fields: dict[str, str], block: bytes) -> tuple:
    """One index entry; size and digest of a stored payload are taken from its bytes."""
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    http, _, payload = block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest, refers = fields["warc-payload-digest"].removeprefix("sha1:"), page("warc-refers-to")
    else:
        size, digest, refers = len(payload), hashlib.sha1(payload).hexdigest(), None
    url = fields["warc-target-uri"]
    return (url_key(url), fields["warc-date"], page("warc-record-id"), url, fields["warc-type"], size, digest, refers,
            file, offset, length)


def _entries(batch: pa.RecordBatch) -> Iterator[list[tuple]]:
    """The sorted entries of each archive file."""
    for file, data in zip(batch["path"].to_pylist(), batch["content"]):
        yield sorted((_entry(file, *record) for record in read_records(data.as_buffer().to_pybytes())), key=_order)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in _entries(batch):
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[k] for e in run], _ENTRY.types[k]) for k in range(3)], names=_ENTRY.names[:3]
            )


def _sorted_runs(cuts: list[tuple]):
    """Per archive file, its sorted entries cut into the ranges between ``cuts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in _entries(batch):
                bounds = [0, *(bisect.bisect_left(entries, cut, key=_order) for cut in cuts), len(entries)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    if a < b:
                        piece = pa.array([dict(zip(_ENTRY.names, e)) for e in entries[a:b]], pa.struct(list(_ENTRY)))
                        lists = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), piece)
                        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), lists], names=["range", "entries"])

    return run


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from leaf to root.

    Inner nodes remember the run that lost there; the overall winner stands at the top.
    """
    size = max(1, len(runs))
    at = [0] * size
    losers = [-1] * size

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller next entry; a finished run loses."""
        if at[b] >= len(runs[b]):
            return True
        return at[a] < len(runs[a]) and _order(runs[a][at[a]]) <= _order(runs[b][at[b]])

    def replay(run: int) -> int:
        node = (run + size) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(len(runs)):
        winner = max(winner, replay(run))
    while runs and at[winner] < len(runs[winner]):
        yield runs[winner][at[winner]]
        at[winner] += 1
        winner = replay(winner)


def _merge_range(pieces: pa.Table) -> pa.Table:
    """The merged entries of one range, numbered in order."""
    runs = [[tuple(e.values()) for e in run] for run in pieces["entries"].to_pylist()]
    merged = [dict(zip(_ENTRY.names, e)) for e in merge_runs(runs)]
    table = pa.Table.from_pylist(merged, _ENTRY)
    order = pa.array([pieces["range"][0].as_py()] * len(merged), pa.int32())
    return table.append_column("range", order).append_column("place", pa.array(range(len(merged)), pa.int64()))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The ordered index of all archives under ``path``, one row per record.

    Rows are in order of ``range, place``: by URL key, then capture time, then page id.  ``file``,
    ``offset`` and ``length`` say where the record is.  Payload sizes and digests are those of the
    full payload, also for revisits, whose ``refers_to`` is the page that stores it.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    keys = stage(archives.mapInArrow(_keys, "url_key string, captured string, page_id long"), "archive-keys")
    ranges = keys.count() // ENTRIES_PER_RANGE + 1
    cuts: list[tuple] = []
    if ranges > 1:
        # Ranges need only be roughly even, so a bounded number of keys decides where to cut.
        some = sorted(map(tuple, keys.orderBy(F.xxhash64("page_id")).limit(min(100 * ranges, 100_000)).collect()))
        cuts = [some[k * len(some) // ranges] for k in range(1, ranges)]
    columns = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
    nested = ", ".join(f"{name}: {kind}" for name, kind in _COLUMNS.items())
    runs = archives.mapInArrow(_sorted_runs(cuts), f"range int, entries array<struct<{nested}>>")
    return runs.groupBy("range").applyInArrow(_merge_range, f"{columns}, range int, place long")
