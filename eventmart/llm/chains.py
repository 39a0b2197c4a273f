"""Classifier chains of sparse logistic models (Read et al., 2011).

Each category has one linear model whose features are the terms of a text and the predicted
probabilities of all earlier categories. Training uses out-of-fold probabilities, so later models
weight them according to how well they generalise to unseen texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from eventmart.llm.examples import sigmoid

# Feature selection thresholds: a term's frequency in positive relative to negative examples, the
# number of positive examples that contain it, and its z-score against chance.
_MIN_LIFT = 8
_MIN_DOC_FREQUENCY = 3
_MIN_Z_SCORE = 4

_NUM_ITERATIONS = 200
_LEARNING_RATE = 0.3
_L1_PENALTY = 0.1
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class Terms:
    """A sparse document-term matrix of hashed terms, in coordinate (COO) format.

    Attributes:
        rows, buckets, values: The matrix entries; each (row, bucket) pair is unique.
        lengths: The number of words in each text.
    """

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def only(self, buckets: np.ndarray) -> "Terms":
        """Select the columns for ``buckets`` (sorted ascending) and reindex them from 0."""
        indices = np.flatnonzero(np.isin(self.buckets, buckets, kind="table"))
        columns = np.searchsorted(buckets, self.buckets[indices])
        return Terms(
            self.rows[indices].astype(np.intp),
            columns,
            self.values[indices],
            self.lengths,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, giving the weighted sum of each text's terms."""
        return np.bincount(
            self.rows, self.values * weights[self.buckets], len(self.lengths)
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """A binary logistic classifier for one category.

    Attributes:
        buckets, term_weights: The selected term buckets and their non-negative weights.
        context_weights: Weights for the intercept, text length and each earlier probability.
    """

    buckets: np.ndarray
    term_weights: np.ndarray
    context_weights: np.ndarray

    def predict(self, terms: Terms, previous_probs: list[np.ndarray]) -> np.ndarray:
        """Predict the probability of the category for each text."""
        term_scores = terms.only(self.buckets).times(self.term_weights)
        return sigmoid(
            term_scores
            + _build_context_features(terms, previous_probs) @ self.context_weights
        )


def predict_chain(
    classifiers: Mapping[str, CategoryClassifier], terms: Terms
) -> dict[str, np.ndarray]:
    """Predict the probabilities of all categories in chain order."""
    probabilities: dict[str, np.ndarray] = {}
    for category, classifier in classifiers.items():
        probabilities[category] = classifier.predict(
            terms, list(probabilities.values())
        )
    return probabilities


def fit_chain(
    terms: Terms,
    labels: Mapping[str, np.ndarray],
    sample_weights: np.ndarray,
    folds: int,
) -> dict[str, CategoryClassifier]:
    """Fit one classifier per category, in ``labels`` order. The texts must be in random order."""
    classifiers, previous_probs = {}, []
    for category, targets in labels.items():
        classifiers[category] = _fit_category_classifier(
            terms, previous_probs, targets, sample_weights
        )
        if len(classifiers) < len(labels):
            previous_probs.append(
                predict_out_of_fold(
                    terms, previous_probs, targets, sample_weights, folds
                )
            )
    return classifiers


def predict_out_of_fold(
    terms: Terms,
    previous_probs: list[np.ndarray],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    folds: int,
) -> np.ndarray:
    """Predict each text's probability with a classifier fitted on the other folds."""
    probabilities = np.empty(len(targets))
    for fold in range(folds):
        held_out = np.arange(len(targets)) % folds == fold
        classifier = _fit_category_classifier(
            terms, previous_probs, targets, np.where(held_out, 0, sample_weights)
        )
        probabilities[held_out] = classifier.predict(terms, previous_probs)[held_out]
    return probabilities


def _build_context_features(
    terms: Terms, previous_probs: list[np.ndarray]
) -> np.ndarray:
    """Stack the intercept, text length and earlier probabilities into a feature matrix.

    Long texts contain more predictive terms by chance, which the length feature can offset.
    """
    return np.column_stack(
        [np.ones(len(terms.lengths)), np.sqrt(terms.lengths / 1000), *previous_probs]
    )


def _fit_category_classifier(
    terms: Terms,
    previous_probs: list[np.ndarray],
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> CategoryClassifier:
    """Fit an elastic-net logistic regression with Adam. Texts with zero weight have no effect.

    Term weights are constrained to be non-negative, so benign words cannot offset harmful ones.
    """
    buckets = _select_predictive_buckets(terms, targets, sample_weights > 0)
    selected_terms = terms.only(buckets)
    context = _build_context_features(terms, previous_probs)
    parameters, first_moment, second_moment = np.zeros(
        (3, len(buckets) + context.shape[1])
    )
    classifier = CategoryClassifier(buckets, *np.split(parameters, [len(buckets)]))
    for step in range(1, _NUM_ITERATIONS + 1):
        log_odds = (
            selected_terms.times(classifier.term_weights)
            + context @ classifier.context_weights
        )
        errors = sample_weights * (sigmoid(log_odds) - targets)
        term_gradient = np.bincount(
            selected_terms.buckets,
            selected_terms.values * errors[selected_terms.rows],
            len(buckets),
        )
        gradient = (
            np.append(term_gradient + _L1_PENALTY, errors @ context)
            + _L2_PENALTY * parameters
        )
        first_moment += (gradient - first_moment) / min(step, 10)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        classifier.term_weights.clip(min=0, out=classifier.term_weights)
    return classifier


def _select_predictive_buckets(
    terms: Terms, targets: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Select the term buckets that are far more frequent in positive than in negative examples."""
    num_positive = (train_mask & targets).sum()
    num_negative = (train_mask & ~targets).sum()
    if not num_positive or not num_negative:
        return np.empty(0, np.intp)
    pos_doc_freq = np.bincount(terms.buckets[(train_mask & targets)[terms.rows]])
    neg_doc_freq = np.bincount(
        terms.buckets[(train_mask & ~targets)[terms.rows]], minlength=len(pos_doc_freq)
    )
    buckets = np.flatnonzero(pos_doc_freq >= _MIN_DOC_FREQUENCY)
    pos_counts = pos_doc_freq[buckets]
    neg_counts = neg_doc_freq[buckets]
    prior = num_positive / (num_positive + num_negative)
    z_scores = (pos_counts - prior * (pos_counts + neg_counts)) / np.sqrt(
        (pos_counts + neg_counts) * prior * (1 - prior)
    )
    has_min_lift = pos_counts * num_negative >= _MIN_LIFT * neg_counts * num_positive
    return buckets[has_min_lift & (z_scores >= _MIN_Z_SCORE)]
