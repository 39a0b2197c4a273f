from collections import Counter

import numpy as np
from pyspark.sql.functions import col, crc32

from eventmart.llm import chains, queries, toxicity
from eventmart.llm.dataset import read_table
from eventmart.llm.examples import TrainingExamples
from tests.llm import corpora
from tests.llm.corpora import generate_text
from tests.rows import collect_rows

# Synthetic toxic terms with varying suffixes: "grobnak" is an insult and "zwixt" is a threat.
CATEGORIES = ["insult", "threat", "toxic"]
TRAINING_LABELS = [
    (i, i % 5 == 0, i % 7 == 0, i % 5 == 0 or i % 7 == 0) for i in range(100, 400)
]
TRAINING_DOCS = [
    (
        doc_id,
        generate_text(doc_id)
        + f" grobnak{doc_id}" * insult
        + f" Zwixt{doc_id}!" * threat,
    )
    for doc_id, insult, threat, _ in TRAINING_LABELS
]


def make_training_examples():
    labels = dict(zip(CATEGORIES, np.array(TRAINING_LABELS, bool).T[1:]))
    return TrainingExamples(
        [text for _, text in TRAINING_DOCS], labels, np.ones(len(TRAINING_LABELS))
    )


def test_chained_classifiers_use_earlier_probabilities():
    model = toxicity.fit(make_training_examples())
    assert [len(classifier.context_weights) for classifier in model.links.values()] == [
        2,
        3,
        4,
    ]
    features = toxicity.extract_term_features([generate_text(1)] * 3)
    neither, insult, threat = model.links["toxic"].predict(
        features, list(np.eye(3)[1:])
    )
    assert min(insult, threat) > 2 * neither


def test_out_of_fold_prediction_does_not_depend_on_own_label():
    examples = make_training_examples()
    features = toxicity.extract_term_features(examples.texts)
    true_labels = examples.labels["insult"]
    in_first_fold = np.arange(len(true_labels)) % 3 == 0
    baseline_probs, flipped_probs = (
        chains.predict_out_of_fold(features, [], labels, examples.weights, folds=3)
        for labels in (true_labels, true_labels ^ in_first_fold)
    )
    assert np.array_equal(baseline_probs[in_first_fold], flipped_probs[in_first_fold])
    assert not np.array_equal(baseline_probs, flipped_probs)
    assert np.array_equal(baseline_probs > 0.5, true_labels)


def test_keyword_labels_apply_only_to_toxic_examples():
    # Synthetic sentences.
    texts = ["You Fool!", "an april fool", "foolproof"]
    examples = TrainingExamples(
        texts, {"toxic": np.array([True, False, True])}, np.ones(3)
    )
    labels = toxicity.add_keyword_labels(examples, {"insult": ["fool"]}).labels
    assert list(labels) == ["insult", "toxic"]
    assert labels["insult"].tolist() == [True, False, False]


def test_term_counts_cover_entire_long_text():
    features = toxicity.extract_term_features(["ab", "ab " * 100_000])
    assert features.lengths.tolist() == [1, 100_000]
    assert features.values[features.rows == 1].max() == np.float32(1 + np.log(100_000))


def test_detects_unseen_toxic_terms_and_keeps_edge_case_rows(spark):
    toxic_rows = [
        (70, f"{generate_text(8)} GROBNAKS"),
        (71, generate_text(9, 30_000) + " zwixted grobnaks" * 200),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, [*corpora.EDGE_CASE_ROWS, *toxic_rows])
    )
    label_rows = [
        *(map(int, row) for row in TRAINING_LABELS),
        (None, 1, 1, 1),
        (100, None, None, None),
    ]
    labels = corpora.labels(spark, CATEGORIES, label_rows)
    model = toxicity.train(
        corpora.documents(spark, TRAINING_DOCS), labels, CATEGORIES, cues={}
    )

    filtered = model.drop_toxic(docs)
    assert Counter(collect_rows(filtered, "doc_id", "text")) == Counter(
        corpora.EDGE_CASE_ROWS
    )
    assert filtered.dtypes == docs.dtypes
    corpora.assert_columns_preserved(filtered)
    scored = model.score(docs)
    ((insult, threat),) = collect_rows(
        scored.filter("doc_id = 70"), "insult_score", "threat_score"
    )
    assert threat < 0.5 < insult
    corpora.assert_columns_preserved(scored, replaced=["is_toxic", "toxic_score"])


def test_empty_training_set_flags_nothing_as_toxic(spark):
    empty = corpora.documents(spark, [])
    model = toxicity.train(empty, corpora.labels(spark, ["toxic"], []))
    assert collect_rows(
        model.score(corpora.documents(spark, [(1, "text")])), "is_toxic"
    ) == [(False,)]
    assert collect_rows(model.drop_toxic(empty)) == []


def test_held_out_recall_and_false_positive_rate(spark, shop_data):
    docs, labels = (
        read_table(spark, shop_data, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.train(docs, labels.filter(~held_out)).score(docs)
    confusion_matrix = Counter(
        collect_rows(
            scored.join(labels.filter(held_out), "doc_id"), "toxic", "is_toxic"
        )
    )
    assert confusion_matrix[1, True] >= 2 * confusion_matrix[1, False]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_query_scores_every_document(spark, shop_data):
    scored = collect_rows(queries.score_toxicity(spark, shop_data))
    assert len(scored) == read_table(spark, shop_data, "documents").count()
    assert all(is_toxic == (score > 0.5) for _, is_toxic, score, *_ in scored)
