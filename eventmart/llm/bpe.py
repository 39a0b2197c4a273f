"""Byte-level BPE encoding and decoding with a two-tier lookup.

A regex splits text into pre-tokens. Pre-tokens that are in the vocabulary are looked up with a
minimal perfect hash. The rest start as a linked list of bytes, and a heap yields the adjacent pairs
to merge, lowest rank first, so even a pre-token of a million bytes takes only O(n log n) steps.

The operators run in a single pass with no shuffle. Rows are processed independently, so ids may be
null or duplicated. Output columns overwrite input columns with the same names, and all others are
passed through. Empty input produces no rows.
"""

from base64 import b64decode
from collections.abc import Iterable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventmart.llm import workers
from eventmart.llm.columns import sanitize_text, with_struct_fields
from eventmart.llm.perfect_hash import MinimalPerfectHash
from eventmart.llm.tokenizing import ID_BYTES, pack_ids
from eventmart.llm.word_memory import WordCache

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """BPE tokens and their ranks. A rank is both the token's id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for the bytes {missing}"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._hash = MinimalPerfectHash(ranks)
        self._slots = [
            (token, pack_ids([ranks[token]]))
            for token in sorted(ranks, key=self._hash.slot)
        ]
        self._byte_ranks = [ranks[bytes([byte])] for byte in range(256)]
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Encode each text to packed token ids, without special tokens."""
        pretokenized = map(self._pattern.findall, texts)
        return [
            b"".join(map(self._encode_piece, map(str.encode, pieces)))
            for pieces in pretokenized
        ]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_known, flat_ids, None))
        offsets = _offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        token, packed_id = self._slots[self._hash.slot(piece)]
        return packed_id if token == piece else pack_ids(self._merge(piece))

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent parts, lowest rank and then leftmost first, until no pair forms a token.

        Parts are indexed by the offset of their first byte. Each heap entry holds the span of a
        candidate merge, and is stale once that span no longer consists of exactly two parts.
        """
        get_rank, size = self._ranks.get, len(piece)
        ids: list[int | None] = [self._byte_ranks[byte] for byte in piece]
        next_start = [*range(1, size + 2)]
        prev_start = [*range(-1, size)]
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            rank, start, end = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != end or ids[start] is None:
                continue
            ids[start], ids[middle] = rank, None
            next_start[start], prev_start[end] = end, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        return [rank for rank in ids if rank is not None]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation. Null or empty text has no tokens."""
    encode_fn = partial(_encode_batch, WordCache(vocabulary.encode))
    ids = workers.map_values(
        docs.sparkSession, encode_fn, sanitize_text(), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is null if any id is null or unknown.

    The output is binary because a slice of a document's ids may end inside a multi-byte character.
    """
    ids = col("token_ids").cast("array<long>")
    decoded = workers.map_values(df.sparkSession, vocabulary.decode, ids, "binary")
    return df.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` then :func:`decode` without serializing the ids to Spark in between."""
    round_trip_fn = partial(_round_trip_batch, vocabulary, WordCache(vocabulary.encode))
    schema = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        docs,
        workers.map_values(docs.sparkSession, round_trip_fn, sanitize_text(), schema),
    )


def _encode_batch(memory: WordCache, texts: pa.Array) -> pa.ListArray:
    packed_ids = memory(texts.to_pylist())
    offsets = _offsets([len(ids) // ID_BYTES for ids in packed_ids])
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed_ids), "<i4"))


def _round_trip_batch(
    vocabulary: Vocabulary, memory: WordCache, texts: pa.Array
) -> pa.StructArray:
    ids = _encode_batch(memory, texts)
    return pa.StructArray.from_arrays(
        [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
    )


def _offsets(lengths: list[int] | np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
