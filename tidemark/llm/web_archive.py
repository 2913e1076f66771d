"""Web archives of crawled pages, and one ordered index over all of their captures.

Pages are written as WARC records. A payload of at least ``REVISIT_BYTES`` that several pages
share is stored once, with the page of the smallest id; the others become revisit records that
refer to it. The archives are then read back. Each archive yields a run of index entries sorted
by URL key and time, the runs are stored, and every range of URL keys merges its parts of all
runs with a tree of losers, which gives each URL's captures in order across all archives.

Spark's text writer writes the records, with a record's closing blank lines as line separator,
so archives can lie in any store that Spark can reach. Each archive is one gzip stream.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored
from tidemark.session import new_work_dir

REVISIT_BYTES = 100
#: Records in one archive at most; a task reads one archive at a time.
ARCHIVE_RECORDS = 10_000
BREAK = "\r\n"
ENTRY = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long,"
    "payload_bytes long, payload_digest string, archive string, record_offset long"
)
COLUMNS = [part.split()[0] for part in ENTRY.split(",")]


def _record(page: DataFrame, captured_at: str) -> DataFrame:
    """Text of each page's record. The HTTP header keeps the payload's full length in revisits."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(BREAK * 2),
    )
    block = F.concat("http", F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")))
    name = lambda number: F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))
    return page.withColumns({"http": http, "revisit": revisit}).select(
        F.concat(
            F.lit(f"WARC/1.1{BREAK}WARC-Type: "),
            F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response")),
            F.lit(BREAK),
            line("WARC-Record-ID", name(F.col("page_id"))),
            F.lit(f"WARC-Date: {captured_at}{BREAK}"),
            # A control character or space in a header would end it early.
            line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
            F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
            line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            line("WARC-Refers-To", name(F.col("refers_to"))),
            F.lit("Content-Length: "),
            F.octet_length(block).cast("string"),
            F.lit(BREAK * 2),
            block,
        ).alias("value")
    )


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    shared = stored(
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "shared-payloads",
    )
    refers = F.when(F.coalesce(F.col("page_id") != F.col("first_page"), F.lit(True)), F.col("first_page"))
    placed = rows.join(shared, "digest", "left").withColumn("refers_to", refers)
    _record(placed, captured_at).write.options(
        lineSep=BREAK * 2, compression="gzip", maxRecordsPerFile=ARCHIVE_RECORDS
    ).text(path)


def url_key(url: str | None) -> str:
    """Sort key that keeps a host's pages together: reversed host, then path and query."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:  # not a valid address; it sorts as it is
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){parts.path.lower() or '/'}{query}"


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes, bytes]]:
    """Offset, headers, HTTP header and payload of each record of an unpacked archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split(BREAK)
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start, size = end + 4, int(headers["Content-Length"])
        body = archive.index(b"\r\n\r\n", start) + 4
        yield at, headers, archive[start:body], archive[body : start + size]
        at = start + size + 4


def _page(name: str | None) -> int | None:
    return int(name[len("<urn:page:") : -1]) if name else None


def index_archive(name: str, archive: bytes) -> list[tuple]:
    """Sorted index entries of one archive. A response's payload must match its digest."""
    entries = []
    for offset, headers, http, payload in read_records(archive):
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        kind = headers["WARC-Type"]
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{name}: the record at {offset} is damaged")
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        entries.append((
            url_key(headers.get("WARC-Target-URI")),
            headers["WARC-Date"],
            _page(headers.get("WARC-Record-ID")),
            kind,
            _page(headers.get("WARC-Refers-To")),
            size,
            digest,
            name,
            offset,
        ))
    return sorted(entries, key=entry_order)


def entry_order(entry: tuple) -> tuple:
    """Order of captures: URL key, time, then page and place, with missing pages first."""
    return entry[0].encode(), entry[1], -1 if entry[2] is None else entry[2], entry[7], entry[8]


def merge_runs(runs: list[list], key=lambda x: x) -> Iterator:
    """Merge sorted runs with a tree of losers: one comparison per level for each entry."""
    runs = [r for r in runs if r]
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads = [(0, key(r[0]), i) for i, r in enumerate(runs)] + [(1,)] * (width - len(runs))
    places = [0] * len(runs)
    # Play the first tournament from the leaves: losers stay at their node, winners go up.
    losers, winners = [(1,)] * width, [(1,)] * width + heads
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    best = winners[1] if runs else (1,)
    while not best[0]:
        i = best[2]
        yield runs[i][places[i]]
        places[i] += 1
        best = (0, key(runs[i][places[i]]), i) if places[i] < len(runs[i]) else (1,)
        node = (width + i) // 2
        while node:
            if losers[node] < best:
                losers[node], best = best, losers[node]
            node //= 2


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string() if part.split()[1] == "string" else pa.int64() for part in ENTRY.split(",")]
    columns = zip(*entries) if entries else [()] * len(COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], COLUMNS)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Entries of all archives below ``path``, in order of URL key and capture time."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                yield _batch(index_archive(name.as_py().rsplit("/", 1)[1], gzip.decompress(content.as_buffer())))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entries arrive as parts of sorted runs; a part ends wherever the order breaks.
        parts, last = [], None
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                order = entry_order(entry)
                if last is None or order < last:
                    parts.append([])
                parts[-1].append(entry)
                last = order
        held = []
        for entry in merge_runs(parts, entry_order):
            held.append(entry)
            if len(held) == 10_000:
                yield _batch(held)
                held = []
        yield _batch(held)

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    entries = stored(archives.mapInArrow(runs, ENTRY), "capture-runs")
    ordered = entries.repartitionByRange("url_key", "captured_at", F.coalesce("page_id", F.lit(-1)), "archive", "record_offset")
    return ordered.mapInArrow(merged, ENTRY)


def archive_pages(pages: DataFrame, captured_at: str) -> DataFrame:
    """Write ``pages`` to archives and return the ordered index of their captures.

    A null html is an empty payload, a null url sorts first, and a null page id stays null.
    Repeated rows get a record each. An empty table gives an empty index. Other columns are ignored.
    """
    path = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, captured_at)
    return capture_index(pages.sparkSession, path)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's capture, from the archives written of them."""
    index = archive_pages(read_table(spark, folder, "pages"), "2026-03-02T00:00:00Z")
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in COLUMNS if c not in first])
