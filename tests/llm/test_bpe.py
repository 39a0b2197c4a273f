from base64 import b64decode
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from eventmart.llm import bpe, queries
from eventmart.llm.perfect_hash import MinimalPerfectHash
from eventmart.llm.tokenizing import DocumentEncoder, pack_ids
from eventmart.llm.word_memory import WordCache
from tests.llm import corpora
from tests.rows import collect_rows

EDGE_CASE_TEXTS = st.lists(
    st.text(" \n\t\r \u0085\x1c 'stlldve aAbΣ12²é́漢😀.,!-", max_size=40)
)


@pytest.fixture(scope="module")
def vocabulary(vocabulary_path):
    return bpe.Vocabulary.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(vocabulary_path):
    lines = Path(vocabulary_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@given(st.sets(st.binary(max_size=4), max_size=200))
@settings(deadline=None, database=None)
def test_hash_is_minimal_and_perfect(keys):
    perfect_hash = MinimalPerfectHash(keys)
    assert sorted(map(perfect_hash.slot, keys)) == list(range(len(keys)))
    assert 0 <= perfect_hash.slot(b"a stranger") < max(1, len(keys))


@given(EDGE_CASE_TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    cache = WordCache(vocabulary.encode)
    assert (
        cache(texts) == cache(texts) == [pack_ids(expected_ids(text)) for text in texts]
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizers_library(
    vocabulary_path, library_encoder, name
):
    encoder = DocumentEncoder(vocabulary_path(name), 7)
    reference_encoder = library_encoder(name, 7)

    @given(EDGE_CASE_TEXTS)
    @example(
        [f" {char} {char}{char}. É{char}b{char}," for char in map(chr, range(0x600))]
    )
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_reference(texts):
        ids = [pack_ids(reference_encoder(text)) for text in texts]
        assert list(encoder(enumerate(texts))) == list(enumerate(ids))

    assert_matches_reference()


def test_cached_words_are_not_reencoded_until_cache_overflows():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [word.encode() for word in words]

    cache = WordCache(encode, capacity=1_000)
    long_word = " " + "long" * 6
    texts = [f"a b, b b\x00{long_word}1{long_word}2", "", "a"]
    assert cache(texts) == cache(texts) == [text.encode() for text in texts]
    assert cache_misses == [
        "a",
        " b",
        ",",
        " b\x00",
        *[f"{long_word}1", f"{long_word}2"] * 2,
    ]
    cache([corpora.generate_text(1, 100)])
    assert cache.size == 0


def test_exact_token_match_is_used_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 257}
    exact_match, merged = bpe.Vocabulary(ranks).encode(["abc", "aaabc"])
    assert (exact_match, merged) == (pack_ids([256]), pack_ids([257, *b"abc"]))


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="bytes"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.EDGE_CASE_ROWS)
    )
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    rows = collect_rows(result_df, "doc_id", "text", "token_ids", "decoded")
    assert Counter(row[:2] for row in rows) == Counter(corpora.EDGE_CASE_ROWS)
    for _, text, ids, decoded in rows:
        assert (ids, decoded) == (expected_ids(text), (text or "").encode())
    corpora.assert_columns_preserved(result_df, replaced=["token_ids", "decoded"])


def test_null_and_unknown_ids_decode_to_null(vocabulary):
    ids = pa.array([[64], None, [64, None], [-1], [10**6], []], pa.list_(pa.int64()))
    assert vocabulary.decode(ids).to_pylist() == [b"a", None, None, None, None, b""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert collect_rows(bpe.round_trip(corpora.documents(spark, []), vocabulary)) == []


def test_query_returns_checksums_for_every_document(spark, shop_data, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc["text"])
        contents = " ".join(map(str, ids)), doc["text"] or ""
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in contents),
        )

    docs = pq.read_table(f"{shop_data}/documents.parquet").to_pylist()
    assert collect_rows(queries.bpe_round_trip(spark, shop_data)) == sorted(
        map(build_expected_row, docs)
    )
