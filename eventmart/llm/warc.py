"""Write web pages to compressed WARC archives and read such archives in parallel.

The reader needs no index and can split files of any size. Each task scans its byte range for the
gzip magic bytes, validates a candidate offset by decoding it, and reads the records that start
inside the range.
"""

import hashlib
import string
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from eventmart.llm import task_files, warc_format, workers
from eventmart.llm.columns import sanitize_text
from eventmart.llm.task_files import CorruptFileError
from eventmart.sources import scratch

# The standard WARC profile for revisit records whose payload was deduplicated by digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_URL = "about:blank"

_MIN_SPLIT_BYTES = 2**18
_MAX_SPLIT_BYTES = 2**27
_SPLITS_PER_CORE = 4

_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, page_id long,"
    " refers_to long, payload binary, payload_bytes long, payload_digest string"
)


class _Page(NamedTuple):
    """A page to write and, for a duplicate, a reference to the original that stores its payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


def write_pages(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a ``response`` and the others as ``revisit`` records that refer to it. Each task
    writes one file, and the Parquet table ``_manifest`` lists the files once all are complete.
    ``captured_at`` defaults to the current time.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Characters not allowed
    in a URI are percent-encoded. A null id sorts lowest. Rows that tie for the largest id, such as
    duplicate rows, are all written as responses. Other columns are ignored. Empty input produces no
    archives.
    """
    folder = task_files.prepare_output_folder(pages.sparkSession, location)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    with scratch.scope():
        # Keep one row per duplicated payload. Partial aggregation runs before the shuffle.
        originals = scratch.materialize(
            hashed.filter(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "url")).alias("original"),
                count("*").alias("copies"),
            )
            .filter(col("copies") > 1)
        )
        is_original = col("page_id").eqNullSafe(col("original.page_id"))
        original = when(~is_original, col("original"))
        rows = hashed.join(originals, "content", "left").select(
            "page_id", "url", "payload", original["page_id"], original["url"]
        )
        write_partition = partial(_write_archive, folder, date)
        manifest = workers.map_rows(
            rows.toDF(*_Page._fields), write_partition, "name string, n_pages long"
        )
        manifest.write.parquet(f"{folder}/_manifest")


def read_records(
    spark: SparkSession, location: str, split_bytes: int | None = None
) -> DataFrame:
    """Read one row per record from the ``*.warc.gz`` files in a folder or matching a glob pattern.

    ``payload`` is the body for HTTP messages and the record block otherwise. It is null for a
    revisit, whose ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the omitted
    payload. ``page_id`` and ``refers_to`` are null in archives not written by :func:`write_pages`.

    ``split_bytes`` is the input split size, derived from the total size by default; it does not
    affect the result. A corrupt file raises an error. A folder without archives returns no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    archives, metrics = scratch.materialize_with_metrics(
        listing.select("path", "length").coalesce(
            spark.sparkContext.defaultParallelism
        ),
        size=zeroifnull(F.sum("length")),
    )
    if split_bytes is None:
        target_bytes = metrics["size"] // (
            _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        split_bytes = min(max(target_bytes, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES)
    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    num_partitions = metrics["size"] // max(split_bytes, _MIN_SPLIT_BYTES) + 1
    ranges = archives.withColumn("start", explode(starts)).repartition(num_partitions)
    return workers.map_rows(ranges, partial(_read_ranges, split_bytes), _RECORD_SCHEMA)


def _write_archive(folder: str, date: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Write one partition's pages to an archive and yield its manifest row, unless it is empty."""
    if (first_row := next(rows, None)) is None:
        return
    name = f"{task_files.part_file_name(0)}.warc.gz"
    n_pages = 0
    with task_files.creating(f"{folder}/{name}") as archive:
        for row in chain([first_row], rows):
            archive.write(_encode_page(_Page(*row), date))
            n_pages += 1
    yield name, n_pages


def _encode_page(page: _Page, date: str) -> bytes:
    digest = _payload_digest(page.payload)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    http_header = warc_format.head("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page.page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _to_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if page.original_id is None:
        return warc_format.encode_gzip_member(fields, http_header + page.payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(date, page.original_id, digest),
        "WARC-Refers-To-Target-URI": _to_uri(page.original_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page.original_id,
    }
    return warc_format.encode_gzip_member(fields, http_header)


def _payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{date} {page_id} {digest}').urn}>"


def _to_uri(url: str | None) -> str:
    return quote(url or _UNKNOWN_URL, safe=string.punctuation)


def _read_ranges(split_bytes: int, ranges: Iterable[tuple]) -> Iterator[tuple]:
    for path, file_size, start in ranges:
        end = min(start + split_bytes, file_size)
        with task_files.open_buffered_reader(path) as stream:
            try:
                for record in warc_format.read_records_in_range(
                    stream, file_size, start, end
                ):
                    yield _record_to_row(path, record)
            except CorruptFileError as error:
                raise CorruptFileError(f"{path}: {error}") from None


def _record_to_row(path: str, record: warc_format.Record) -> tuple:
    fields = record.fields
    http_fields = {}
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = warc_format.split_header(record.block)
    if fields["warc-type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        payload_values = (
            None,
            _parse_int(http_fields.get("content-length")),
            digest or None,
        )
    else:
        payload_values = payload, len(payload), _payload_digest(payload)
    header_values = (
        fields["warc-type"],
        fields["warc-record-id"],
        fields.get("warc-target-uri"),
    )
    page_ids = _parse_int(fields.get("page-id")), _parse_int(
        fields.get("refers-to-page-id")
    )
    return path, record.offset, *header_values, *page_ids, *payload_values


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
