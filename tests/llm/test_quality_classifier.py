import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventmart.llm import quality_classifier, queries, spans
from eventmart.llm.examples import SampleLimits, sample_examples
from eventmart.llm.quality_classifier import Hyperparameters
from tests.llm import corpora
from tests.llm.corpora import generate_text
from tests.rows import collect_rows


def test_span_hash_is_position_independent():
    (buffer,) = spans.iter_text_buffers(
        ["über alles", "", "x\talles\nüber"], str.isalnum
    )
    first, second, third, *repeated = buffer.hashes(buffer.starts, buffer.ends)
    assert repeated == [second, first] and len({first, second, third}) == 3
    assert buffer.rows[buffer.starts].tolist() == [0, 0, 2, 2, 2]
    assert buffer.sliding_hashes(4)[buffer.starts[0]] == first


def test_ngrams_include_unigrams_bigrams_and_subwords():
    texts = ["ab cdef", "", generate_text(1, 40_000)]
    ngrams = quality_classifier.iter_ngrams(texts, Hyperparameters(gram_lengths=(3, 5)))
    counts = np.bincount(np.concatenate([rows for rows, _ in ngrams]))
    words = texts[2].split()
    n_subwords = sum(len(word) + max(0, len(word) - 2) for word in words)
    assert counts[:2].tolist() == [2 + 1 + (2 + 4) + (0 + 2), 0]
    assert counts[2] == pytest.approx(2 * len(words) + n_subwords, abs=5)


def test_sample_is_bounded_and_weighted_to_match_corpus(spark):
    docs = corpora.documents(
        spark, [*((doc_id, "x" * 10) for doc_id in range(100)), (0, "x" * 10)] * 2
    )
    label_rows = [(doc_id, int(doc_id < 10)) for doc_id in range(200)] + [
        (0, 0),
        (None, 1),
        (1, None),
    ]
    labels = corpora.labels(spark, ["rare"], label_rows)
    sample = sample_examples(docs, labels, ["rare"], SampleLimits(20, text_bytes=255))
    assert sample.texts == ["x" * 10] * 25
    assert np.average(sample.labels["rare"], weights=sample.weights) == pytest.approx(
        0.1
    )


def test_edge_case_scores_depend_only_on_text(spark):
    # Synthetic training data in which uppercase text is labelled low quality.
    train_rows = [
        (i, generate_text(i) if i % 2 else generate_text(i).upper())
        for i in range(100, 140)
    ]
    rows = [
        *train_rows,
        *corpora.EDGE_CASE_ROWS,
        (70, f"{generate_text(8, 2_000)} {generate_text(9, 30_000).upper()}"),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id, _ in train_rows),
        (0, 0),
        (None, 1),
        (3, None),
    ]
    labels = corpora.with_conflicting_columns(
        corpora.labels(spark, ["quality"], label_rows)
    )
    scored = quality_classifier.train(
        docs, labels, settings=Hyperparameters(steps=500)
    ).score(docs)

    actual = collect_rows(scored, "doc_id", "text", "score")
    assert Counter(row[:2] for row in actual) == Counter(rows)
    scores = {text or "": score for _, text, score in actual}
    assert all(
        0 <= score <= 1 and score == scores[text or ""] for _, text, score in actual
    )
    assert scores[rows[-1][1]] < 0.5 < scores[corpora.EDGE_CASE_TEXTS[-1]]
    corpora.assert_columns_preserved(scored, replaced=["score"])


def test_empty_training_set_gives_neutral_scores(spark):
    empty = corpora.documents(spark, [])
    model = quality_classifier.train(empty, corpora.labels(spark, ["quality"], []))
    assert collect_rows(
        model.score(corpora.documents(spark, [(1, "text")])), "score"
    ) == [(0.5,)]
    assert collect_rows(model.score(empty)) == []


def test_query_is_accurate_on_held_out_labels(spark, shop_data, tmp_path):
    labels = pq.read_table(f"{shop_data}/labels.parquet").to_pylist()
    test_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    # Flip the held-out labels to detect leakage: a model trained on them would get them wrong.
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in test_labels)}
        for row in labels
    ]
    folder = corpora.write_corpus(
        tmp_path,
        documents=pq.read_table(f"{shop_data}/documents.parquet"),
        labels=pa.Table.from_pylist(flipped_labels),
    )
    scored = [
        row
        for row in collect_rows(queries.score_quality(spark, folder))
        if row[0] in test_labels
    ]
    assert all(
        held_out and predicted == (score >= 0.5)
        for _, held_out, score, predicted in scored
    )
    assert sum(
        predicted == test_labels[doc_id] for doc_id, *_, predicted in scored
    ) >= 0.97 * len(test_labels)
