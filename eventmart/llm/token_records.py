"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

An output folder contains ``part-*.rec`` shards, one ``part-*.idx`` index per shard, and a Parquet
``manifest`` that lists the shards in order. The manifest is written last and serves as the success
marker. All numbers are little-endian, and the sizes below are in bytes.

* Record: payload length (8), masked CRC-32 of the length (4), payload, masked CRC-32 of the
  payload (4). The separate checksum detects a corrupt length before it is used.
* Payload: document id (8), flag for a non-null id (1), bytes per token (1), tokens.
* Index entry: record offset (8), number of preceding tokens in the shard (8).
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    spark_partition_id,
    xxhash64,
)

from eventmart.llm import task_files, workers
from eventmart.llm.columns import sanitize_text
from eventmart.llm.task_files import CorruptFileError
from eventmart.llm.tokenizing import ID_DTYPE, DocumentEncoder
from eventmart.operators.ordered import add_preceding_sum
from eventmart.sources import files, scratch

SHARD_BYTES = 128 * 2**20

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_PAYLOAD_HEADER_STRUCT = struct.Struct("<q?B")
_INDEX_ENTRY_STRUCT = struct.Struct("<QQ")
# Added to the rotated CRC. Formats such as TFRecord use the same constant.
_CRC_MASK_DELTA = 0xA282EAD8

_SHARD_SCHEMA = "shard string, n_records long, n_tokens long"
_RECORD_SCHEMA = "doc_id long, start long, n_tokens long, tokens binary"
_MAX_OPEN_SHARDS = 128


def write_records(
    docs: DataFrame,
    location: str,
    encoder: DocumentEncoder,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write one record per row, in ascending ``doc_id`` order, to a new or empty folder.

    Tokens take two bytes if the vocabulary allows, otherwise four. A shard is closed once it
    reaches ``shard_bytes``, so even a very long text is never split across records. A null or empty
    text produces a record with only the end token. Duplicate rows are kept, ties on the id are
    broken by a hash of the text, and null ids sort last. Other columns are ignored. Empty input
    produces no shards.
    """
    folder = task_files.prepare_output_folder(docs.sparkSession, location)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Duplicate rows can go in any order, so the source partition id serves as a salt that lets a
    # range boundary fall between them.
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(_write_shards, folder, encoder, shard_bytes)
    with scratch.scope():
        shards = scratch.materialize(
            workers.map_rows(sorted_docs, write_partition, _SHARD_SCHEMA)
        )
        manifest = add_preceding_sum(shards, [], ["shard"], col("n_tokens"), "start")
        manifest.write.parquet(f"{folder}/manifest")


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read each record's ``doc_id``, packed ``tokens``, ``n_tokens`` and ``start``.

    ``start`` is the record's global token offset. Each task scans one shard. A checksum mismatch or
    a missing record raises an error.
    """
    return workers.map_rows(
        _read_shard_manifest(spark, location), _scan_shards, _RECORD_SCHEMA
    )


def read_shuffled(spark: SparkSession, location: str, seed: int) -> DataFrame:
    """Return the rows of :func:`read_records` in seeded random order, e.g. for a training epoch.

    Only the index entries are shuffled. Each task then fetches its records by offset.
    """
    schema = "shard string, offset long, start long"
    entries = workers.map_rows(
        _read_shard_manifest(spark, location), _scan_indexes, schema
    )
    shuffled = entries.orderBy(xxhash64("start", lit(seed)), "start")
    return workers.map_rows(shuffled, _fetch_records, _RECORD_SCHEMA)


def encode_record(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and checksums."""
    length = _LENGTH_STRUCT.pack(len(payload))
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def read_payload(stream: BinaryIO) -> bytes:
    """Read and verify the record at the current stream position, and return its payload."""
    (length,) = _LENGTH_STRUCT.unpack(_read_and_verify(stream, _LENGTH_STRUCT.size))
    return _read_and_verify(stream, length)


def _masked_crc(data: bytes) -> bytes:
    """Return a masked CRC-32. Unmasked, the CRC of any data ending in its own CRC is constant."""
    crc = zlib.crc32(data)
    return _CHECKSUM_STRUCT.pack(
        ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    block = stream.read(size + _CHECKSUM_STRUCT.size)
    data = block[:size]
    if block[size:] != _masked_crc(data):
        raise CorruptFileError(
            f"a record is damaged or cut off before byte {stream.tell()}"
        )
    return data


def _write_shards(
    folder: str, encoder: DocumentEncoder, shard_bytes: int, docs: Iterator[tuple]
) -> Iterator[tuple]:
    """Write one partition's documents and yield a manifest row for each shard."""
    token_width = 2 if encoder.highest_id < 2**16 else 4
    encoded_docs = encoder(docs)
    for shard_number, first_doc in enumerate(encoded_docs):
        name = task_files.part_file_name(shard_number)
        offset = n_records = n_tokens = 0
        with (
            task_files.creating(f"{folder}/{name}.idx") as index,
            task_files.creating(f"{folder}/{name}.rec") as shard,
        ):
            for doc_id, tokens in chain([first_doc], encoded_docs):
                ids = np.frombuffer(tokens, ID_DTYPE)
                header = _PAYLOAD_HEADER_STRUCT.pack(
                    doc_id or 0, doc_id is not None, token_width
                )
                index.write(_INDEX_ENTRY_STRUCT.pack(offset, n_tokens))
                offset += shard.write(
                    encode_record(header + ids.astype(f"<u{token_width}").tobytes())
                )
                n_records += 1
                n_tokens += len(ids)
                if offset >= shard_bytes:
                    break
        yield name, n_records, n_tokens


def _read_shard_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return each shard's full path, record count and ``start``, with one partition per shard."""
    folder = files.qualify_path(spark, location)
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    path = concat(lit(f"{folder}/"), "shard").alias("shard")
    return manifest.select(path, "n_records", "start").repartition(
        max(1, manifest.count())
    )


def _read_record(stream: BinaryIO, shard: str, start: int) -> tuple:
    try:
        payload = read_payload(stream)
    except CorruptFileError as error:
        raise CorruptFileError(f"{shard}.rec: {error}") from None
    doc_id, has_id, token_width = _PAYLOAD_HEADER_STRUCT.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{token_width}", offset=_PAYLOAD_HEADER_STRUCT.size)
    return doc_id if has_id else None, start, len(ids), ids.astype(ID_DTYPE).tobytes()


def _scan_shards(shards: Iterable[tuple]) -> Iterator[tuple]:
    for shard, n_records, start in shards:
        with task_files.open_buffered_reader(f"{shard}.rec") as stream:
            for _ in range(n_records):
                _, _, n_tokens, _ = record = _read_record(stream, shard, start)
                start += n_tokens
                yield record


def _scan_indexes(shards: Iterable[tuple]) -> Iterator[tuple]:
    for shard, n_records, start in shards:
        with task_files.open_buffered_reader(f"{shard}.idx") as stream:
            entries = stream.read()
        if len(entries) != n_records * _INDEX_ENTRY_STRUCT.size:
            raise CorruptFileError(f"{shard}.idx does not have {n_records} entries")
        for offset, token_offset in _INDEX_ENTRY_STRUCT.iter_unpack(entries):
            yield shard, offset, start + token_offset


def _fetch_records(entries: Iterable[tuple]) -> Iterator[tuple]:
    open_shard = lru_cache(_MAX_OPEN_SHARDS)(task_files.open_for_seeking)
    for shard, offset, start in entries:
        stream = open_shard(f"{shard}.rec")
        stream.seek(offset)
        yield _read_record(stream, shard, start)
