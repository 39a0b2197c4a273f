import io
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from eventmart.llm import queries, token_records
from eventmart.llm.task_files import CorruptFileError
from eventmart.llm.tokenizing import DocumentEncoder, pack_ids
from tests.llm import corpora
from tests.rows import collect_rows, settings, collect_values

VOCABULARY_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(vocabulary_path):
    return DocumentEncoder(vocabulary_path(VOCABULARY_FILE), end_id=2)


@pytest.fixture(scope="module")
def odd_records(spark, encoder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("records") / "with space"
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.EDGE_CASE_ROWS)
    )
    token_records.write_records(docs, str(folder), encoder, shard_bytes=500)
    return folder


def test_corrupted_or_truncated_record_raises():
    record = token_records.encode_record(b"payload")
    assert token_records.read_payload(io.BytesIO(record)) == b"payload"
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(CorruptFileError):
                token_records.read_payload(io.BytesIO(corrupted))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_records, library_encoder):
    records = token_records.read_records(spark, str(odd_records))
    starts, doc_ids, sizes, tokens = zip(
        *collect_rows(records, "start", "doc_id", "n_tokens", "tokens")
    )
    encode = library_encoder(VOCABULARY_FILE, 2)
    assert len(list(odd_records.glob("*.rec"))) > 3
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(starts) == [0, *accumulate(sizes[:-1])]
    assert Counter(zip(doc_ids, tokens)) == Counter(
        (doc_id, pack_ids(encode(text))) for doc_id, text in corpora.EDGE_CASE_ROWS
    )


def test_shuffled_read_returns_each_record_once_in_seeded_order(spark, odd_records):
    first, same_seed, other_seed = (
        token_records.read_shuffled(spark, str(odd_records), seed).collect()
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert Counter(first) == Counter(
        token_records.read_records(spark, str(odd_records)).collect()
    )


def test_duplicate_rows_are_spread_across_write_tasks(spark, encoder, tmp_path):
    duplicates = spark.range(0, 800, 1, 8).select(
        lit(1).alias("doc_id"), lit("a").alias("text")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_records.write_records(duplicates, str(tmp_path), encoder)
    assert max(pq.read_table(tmp_path / "manifest")["n_records"].to_pylist()) <= 200
    records = token_records.read_records(spark, str(tmp_path))
    assert collect_values(records, "start") == list(range(0, 1_600, 2))


def test_existing_output_is_never_overwritten(spark, odd_records, encoder):
    with pytest.raises(FileExistsError):
        token_records.write_records(
            corpora.documents(spark, []), str(odd_records), encoder
        )


def test_large_token_ids_round_trip_and_truncated_shard_raises(
    spark, vocabulary_path, tmp_path
):
    large_id_encoder = DocumentEncoder(vocabulary_path(VOCABULARY_FILE), end_id=70_000)
    token_records.write_records(
        corpora.documents(spark, [(1, "a")]), str(tmp_path), large_id_encoder
    )
    records = token_records.read_records(spark, str(tmp_path))
    assert collect_rows(records, "tokens") == [(pack_ids([64, 70_000]),)]
    (shard,) = tmp_path.glob("*.rec")
    shard.write_bytes(b"")
    with pytest.raises(PythonException, match="cut off"):
        records.collect()


def test_empty_input_produces_no_records(spark, encoder, tmp_path):
    token_records.write_records(corpora.documents(spark, []), str(tmp_path), encoder)
    assert collect_rows(token_records.read_records(spark, str(tmp_path))) == []


def test_query_round_trips_every_document(spark, shop_data, library_encoder):
    docs = pq.read_table(f"{shop_data}/documents.parquet").sort_by("doc_id")
    ids = list(map(library_encoder(VOCABULARY_FILE, 2), docs["text"].to_pylist()))
    starts = accumulate(map(len, ids), initial=0)
    checksums = map(zlib.crc32, map(pack_ids, ids))
    expected = zip(docs["doc_id"].to_pylist(), starts, map(len, ids), checksums)
    assert collect_rows(queries.store_token_records(spark, shop_data)) == list(expected)
