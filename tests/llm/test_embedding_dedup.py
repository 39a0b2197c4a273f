import math

import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm import binary_codes, embedding_dedup, queries
from eventmart.llm.queries_sql import GROUP_EMBEDDINGS_SQL
from tests.llm import corpora
from tests.rows import collect_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, centers, cosine):
    """Sample a random unit vector at the given cosine similarity to each unit-length center."""
    noise = rng.standard_normal(centers.shape)
    orthogonal = l2_normalize(
        noise - centers * (noise * centers).sum(axis=1, keepdims=True)
    )
    return cosine * centers + np.sqrt(1 - cosine**2) * orthogonal


def quantize_and_reconstruct(vectors, side):
    return binary_codes.reconstruct(
        *binary_codes.quantize(vectors, side), vectors.shape[1], side
    )


def make_embeddings_table(rows, element_type=pa.float32()):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return pa.Table.from_pylist(records, schema)


@pytest.fixture(scope="module")
def planted():
    """Generate unrelated vectors, pairs around the threshold, two clusters and duplicates."""
    rng = np.random.default_rng(1)
    unrelated = l2_normalize(rng.standard_normal((200, 64)))
    borderline = sample_vectors_at_cosine(
        rng, unrelated[:100], rng.uniform(0.895, 0.905, (100, 1))
    )
    tight_cluster = sample_vectors_at_cosine(
        rng, unrelated[[100] * 150], rng.uniform(0.96, 1, (150, 1))
    )
    loose_cluster = sample_vectors_at_cosine(rng, unrelated[[101] * 100], 0.945)
    vectors = np.concatenate(
        [
            unrelated,
            borderline,
            7 * tight_cluster,
            loose_cluster,
            tight_cluster[:5],
            unrelated[[0] * 9],
        ]
    )
    return rng.permutation(vectors).astype(np.float32)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimensions):
    rng = np.random.default_rng(2)
    left = l2_normalize(rng.standard_normal((2_000, dimensions)))
    estimates = quantize_and_reconstruct(left, "left"), quantize_and_reconstruct(
        sample_vectors_at_cosine(rng, left, 0.9), "right"
    )
    assert np.einsum("ij,ij->i", *estimates).mean() == pytest.approx(0.9, abs=0.003)
    assert (
        binary_codes.may_reach_threshold(*estimates, 0.9, deviations=5).diagonal().all()
    )
    assert (
        0.95
        < binary_codes.may_reach_threshold(*estimates, 0.9, deviations=2)
        .diagonal()
        .mean()
        < 0.995
    )


def test_binary_codes_prune_nearly_all_unrelated_pairs():
    left, right = l2_normalize(np.random.default_rng(3).standard_normal((2, 1_000, 64)))
    is_candidate = binary_codes.may_reach_threshold(
        quantize_and_reconstruct(left, "left"),
        quantize_and_reconstruct(right, "right"),
        0.9,
        5,
    )
    assert is_candidate.mean() < 1e-4


@pytest.mark.parametrize("bits", [4, 12, 20])
def test_lsh_recall_holds_across_band_sizes(bits):
    rng = np.random.default_rng(4)
    left = l2_normalize(rng.standard_normal((3_000, 64)))
    pairs = left, sample_vectors_at_cosine(rng, left, 0.9)
    codes = [binary_codes.quantize(vectors, "left")[0] for vectors in pairs]
    masks = binary_codes.build_band_masks(bits, 0.9, miss_rate=0.01)
    missed = ((codes[0] ^ codes[1])[:, None] & masks).any(axis=2).all(axis=1)
    assert missed.mean() < 0.02


def test_skewed_buckets_match_brute_force(spark, planted, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BANDS_PER_JOB", 6)
    embeddings_df = spark.createDataFrame(make_embeddings_table(enumerate(planted)))
    result_df = embedding_dedup.find_near_duplicate_groups(embeddings_df, chunk_rows=48)
    unit_vectors = l2_normalize(planted.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = corpora.brute_force_components(
        range(len(unit_vectors)), lambda *pair: adjacency[pair]
    )
    assert collect_rows(result_df) == [
        (i, adjacency[i].sum() - 1, component, i == component)
        for i, component in enumerate(components)
    ]


def test_edge_case_rows_match_documented_behavior(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1, 1]),
        (11, [1e300, 1e300]),
        (None, [1e-300, 1.1e-300]),
        (12, [-1, -1]),
        (13, [1, 1, 0]),
        (13, [1, 1, 0]),
        (14, [5]),
        (15, [2]),
        (None, [1] * 1_000),
    ]
    embeddings_df = spark.createDataFrame(make_embeddings_table(rows, pa.float64()))
    result_df = embedding_dedup.find_near_duplicate_groups(
        corpora.with_conflicting_columns(embeddings_df)
    )
    assert collect_rows(result_df) == [
        (None, 0, None, True),
        (None, 2, 10, False),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 0, 12, True),
        (13, 1, 13, True),
        (13, 1, 13, True),
        (14, 1, 14, True),
        (15, 1, 14, False),
    ]


@pytest.mark.parametrize("is_empty", [False, True])
def test_query_matches_reference_sql(spark, tmp_path, planted, is_empty):
    vectors = [] if is_empty else [*planted, None, [0.0] * 64, [math.nan] * 64]
    data_dir = corpora.write_corpus(
        tmp_path, embeddings=make_embeddings_table(enumerate(vectors))
    )
    result_df = queries.group_embeddings(spark, data_dir)
    corpora.assert_matches_sql(result_df, data_dir, "embeddings", GROUP_EMBEDDINGS_SQL)
