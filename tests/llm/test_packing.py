import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from eventmart.llm import packing, queries
from eventmart.llm.packing import Piece, SumOfSquaresPacker
from eventmart.llm.tokenizing import DocumentEncoder, pack_ids
from tests.llm import corpora
from tests.rows import collect_rows

VOCABULARY_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(vocabulary_path):
    return DocumentEncoder(vocabulary_path(VOCABULARY_FILE), end_id=1)


def make_document(doc_id, size):
    return Piece(doc_id, size, 0, pack_ids(range(size)))


def test_each_placement_minimises_the_sum_of_squares():
    rng, capacity = random.Random(1), 20
    packer = SumOfSquaresPacker(capacity)

    def sum_of_squares_after(level, size):
        counts = packer.levels.tolist()
        counts[level] -= 1
        counts[level + size] += 1
        return sum(count**2 for count in counts[1:capacity])

    for doc_id in range(500):
        size = rng.randint(1, capacity)
        candidates = [
            level
            for level in range(capacity - size + 1)
            if level == 0 or packer.levels[level]
        ]
        best = min(
            candidates, key=lambda level: (sum_of_squares_after(level, size), -level)
        )
        assert packer.best_level(size) == best
        list(packer.add(make_document(doc_id, size)))


def test_most_windows_fill_without_splitting_documents():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(100)
    docs = [make_document(doc_id, rng.randint(1, 60)) for doc_id in range(5_000)]
    full = [window for doc in docs for window in packer.add(doc)]
    remaining = list(packer.finish(max_padding=100))
    assert len(remaining) < 0.02 * len(full)
    assert Counter(piece for window in full + remaining for piece in window) == Counter(
        docs
    )


def test_finish_splits_documents_to_fill_partial_windows():
    packer = SumOfSquaresPacker(100)
    assert not [
        window
        for doc_id in range(100)
        for window in packer.add(make_document(doc_id, 51))
    ]
    assert [sum(map(len, window)) for window in packer.finish(max_padding=0)] == [
        100
    ] * 51


def test_edge_case_packing_is_lossless_and_order_independent(
    spark, encoder, library_encoder
):
    def pack_rows(rows):
        docs = corpora.with_conflicting_columns(
            corpora.documents(spark, rows)
        ).coalesce(1)
        return packing.pack(docs, encoder, length=100).toArrow().to_pylist()

    sequences = pack_rows(corpora.EDGE_CASE_ROWS)
    encode = library_encoder(VOCABULARY_FILE, 1)
    packed_tokens = Counter(
        (piece["doc_id"], piece["start"] + i, sequence["tokens"][4 * pos : 4 * pos + 4])
        for sequence in sequences
        for piece in sequence["pieces"]
        for i, pos in enumerate(
            range(piece["offset"], piece["offset"] + piece["length"])
        )
    )
    assert packed_tokens == Counter(
        (doc_id, i, pack_ids([token]))
        for doc_id, text in corpora.EDGE_CASE_ROWS
        for i, token in enumerate(encode(text))
    )
    assert sequences == pack_rows(reversed(corpora.EDGE_CASE_ROWS))


@pytest.mark.parametrize(("texts", "padding"), [(0, []), (3, [(7,)]), (4, [(0,)])])
def test_partial_window_is_padded_unless_length_is_power_of_two(
    spark, encoder, texts, padding
):
    docs = corpora.documents(spark, [(1, None)] * texts).coalesce(1)
    assert collect_rows(packing.pack(docs, encoder, length=10), "padding") == padding


def test_query_packs_every_token_once_with_little_padding(
    spark, shop_data, library_encoder
):
    encode = library_encoder(VOCABULARY_FILE, 1)
    docs = pq.read_table(f"{shop_data}/documents.parquet").to_pylist()
    ids_by_doc = {doc["doc_id"]: encode(doc["text"]) for doc in docs}
    pieces = collect_rows(queries.pack_documents(spark, shop_data))

    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (
            doc_lengths[doc_id],
            len(ids_by_doc[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            pack_ids(ids_by_doc[doc_id][start : start + length])
        )
        doc_lengths[doc_id] += length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for sequence_id, offset, length in sorted(
        (*piece[5:], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
