import gzip
import io
import random

import pyarrow as pa
import pytest

from eventmart.llm import queries, warc, warc_format
from eventmart.llm.queries_sql import ARCHIVE_PAGES_SQL
from eventmart.llm.task_files import CorruptFileError
from tests.llm import corpora
from tests.rows import collect_rows

# Synthetic pages; one URL attempts header injection, and one body looks like a WARC record.
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", "<p>same</p>"),
    (5, "http://example.org/ü x\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, None),
    (-4, "http://example.org/empty", ""),
    (6, "http://example.org/long", corpora.generate_text(1, 100_000)),
    (
        7,
        "http://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né\r\n\r\n",
    ),
]


def make_pages_table(rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def resource(block):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return warc_format.encode_gzip_member(fields, block)


def read_blocks_by_range(archive, step):
    stream, size = io.BytesIO(archive), len(archive)
    return [
        record.block
        for start in range(0, size, step)
        for record in warc_format.read_records_in_range(
            stream, size, start, min(start + step, size)
        )
    ]


@pytest.mark.parametrize("step", [1, 2, 97, 5_000, 70_000, 10**6])
def test_range_reads_yield_each_record_once_and_skip_nested_records(step):
    rng = random.Random(1)
    nested = b"".join(resource(rng.randbytes(3_000)) for _ in range(40))
    blocks = [
        b"",
        warc_format.GZIP_MAGIC * 50,
        nested,
        gzip.compress(b"other"),
        b"last",
    ]
    # At compression level 0, the nested gzip members appear verbatim in the outer file.
    uncompressed = [
        gzip.compress(gzip.decompress(resource(block)), 0) for block in blocks
    ]
    assert nested[:10_000] in uncompressed[2]
    archive = b"".join([*uncompressed, *map(resource, blocks)])
    assert read_blocks_by_range(archive, step) == blocks * 2


@pytest.mark.parametrize("step", [1_000, 50_000, 10**6])
def test_corruption_is_detected_for_any_range_size(step):
    rng = random.Random(2)
    archive = b"".join(resource(rng.randbytes(10_000)) for _ in range(20))
    for offset in (1, 100_000, len(archive) - 2):
        flipped = (
            archive[:offset] + bytes([archive[offset] ^ 255]) + archive[offset + 1 :]
        )
        for corrupted in (flipped, archive[:offset]):
            with pytest.raises(CorruptFileError):
                read_blocks_by_range(corrupted, step)


def test_edge_case_pages_round_trip_for_any_split_size(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        (None, "http://example.org/b", "<p>same</p>"),
        EDGE_CASE_PAGES[1],
    ]
    pages = corpora.with_conflicting_columns(
        spark.createDataFrame(make_pages_table(rows))
    )
    warc.write_pages(pages.coalesce(2), str(tmp_path), min_revisit_bytes=1)
    for split_bytes in (None, 300):
        records = warc.read_records(spark, str(tmp_path), split_bytes)
        assert collect_rows(
            records, "page_id", "record_type", "refers_to", "payload"
        ) == [
            (None, "revisit", 5, None),
            (-4, "response", None, b""),
            (1, "revisit", 5, None),
            (3, "response", None, b""),
            (5, "response", None, b"<p>same</p>"),
            (5, "response", None, b"<p>same</p>"),
            *(
                (page_id, "response", None, html.encode())
                for page_id, _, html in EDGE_CASE_PAGES[4:]
            ),
        ]
    urls = dict(collect_rows(records, "page_id", "url"))
    assert urls[3] == "about:blank"
    assert urls[5] == "http://example.org/%C3%BC%20x%0D%0AWARC-Type:%20forged"

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    original_id = dict(collect_rows(records, "page_id", "record_id"))[5]
    assert decompressed.count(f"WARC-Refers-To: {original_id}\r\n".encode()) == 2
    with pytest.raises(FileExistsError):
        warc.write_pages(pages, str(tmp_path))


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_query_matches_reference_sql(spark, tmp_path, rows):
    folder = corpora.write_corpus(tmp_path, pages=make_pages_table(rows))
    result = queries.archive_pages(spark, folder)
    corpora.assert_matches_sql(result, folder, "pages", ARCHIVE_PAGES_SQL)


def test_query_matches_reference_sql_on_crawl(spark, shop_data):
    result = queries.archive_pages(spark, shop_data)
    corpora.assert_matches_sql(result, shop_data, "pages", ARCHIVE_PAGES_SQL)
