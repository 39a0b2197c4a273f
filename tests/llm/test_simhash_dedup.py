import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from eventmart.llm import queries, simhash_dedup
from eventmart.llm.groups import UnionFind
from tests.llm import corpora
from tests.llm.corpora import make_near_duplicate, generate_text
from tests.rows import collect_rows

# Clusters of near-duplicates with Hamming distances both within and beyond the radius.
NEAR_DUPLICATE_TEXTS = [
    make_near_duplicate(generate_text(cluster, 150), seed, edits=1 + seed % 3)
    for cluster, size in enumerate([200, *[4] * 50])
    for seed in range(size)
]


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_simhash_groups(texts, radius=3):
    fingerprints = list(map(plain_fingerprint, texts))
    return fingerprints, corpora.brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= radius
    )


def test_simhash_matches_reference_implementation():
    for text in [*corpora.EDGE_CASE_TEXTS, "a b c d", "a b " * 40_000]:
        assert simhash_dedup.compute_simhash(
            (text or "").encode()
        ) % 2**64 == plain_fingerprint(text)


def test_union_find_returns_connected_components_of_random_edges():
    pairs = np.random.default_rng(1).integers(100, size=(3, 30, 2))
    union_find = UnionFind(100)
    edges = set(map(frozenset, pairs.reshape(-1, 2).tolist()))
    for batch in pairs:
        union_find.join(*batch.T)
    expected = corpora.brute_force_components(
        range(100), lambda *pair: frozenset(pair) in edges
    )
    assert union_find.roots.tolist() == expected


@pytest.mark.parametrize(
    ("radius", "rows_per_cell"), [(3, 10**6), (3, 120), (2, 10**6)]
)
def test_groups_match_brute_force_for_any_cell_size(spark, radius, rows_per_cell):
    docs = corpora.documents(spark, enumerate(NEAR_DUPLICATE_TEXTS))
    groups = simhash_dedup.near_duplicate_groups(docs, 3, radius, rows_per_cell)
    fingerprints, expected = brute_force_simhash_groups(NEAR_DUPLICATE_TEXTS, radius)
    assert 51 < len(set(expected)) < len(set(fingerprints)) - 20
    assert collect_rows(groups, "doc_id", "component_id") == list(enumerate(expected))


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    rows = [
        *corpora.EDGE_CASE_ROWS,
        (None, generate_text(5).upper().replace("Ä", "ä").replace("É", "é")),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    groups = Counter(
        collect_rows(
            simhash_dedup.near_duplicate_groups(docs), "doc_id", "component_id"
        )
    )
    duplicates = {pair for pair in groups if pair[0] != pair[1]}
    assert duplicates == {(1, 0), (2, 0), (None, 0), (None, 50)}
    assert groups.total() == len(rows)

    deduplicated = simhash_dedup.drop_near_duplicates(docs)
    expected = set(corpora.EDGE_CASE_ROWS) - {
        *corpora.EDGE_CASE_ROWS[1:3],
        (None, None),
    }
    assert Counter(collect_rows(deduplicated, "doc_id", "text")) == Counter(expected)
    assert deduplicated.dtypes == docs.dtypes
    corpora.assert_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(simhash_dedup.near_duplicate_groups(corpora.documents(spark, [])))
        == []
    )


def test_query_matches_brute_force_on_corpus(spark, shop_data):
    docs = pq.read_table(f"{shop_data}/documents.parquet").sort_by("doc_id").to_pydict()
    ids = docs["doc_id"]
    assert collect_rows(queries.group_by_simhash(spark, shop_data)) == [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(
            ids, *brute_force_simhash_groups(docs["text"])
        )
    ]
