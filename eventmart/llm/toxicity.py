"""Toxicity detection with a classifier chain: abuse categories first, then overall toxicity.

The chain is fitted on a bounded sample and scores the corpus in one pass without a shuffle. Its
features are words and word prefixes, so it generalizes to unseen inflections in any language.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from eventmart.llm import workers
from eventmart.llm.chains import CategoryClassifier, Terms, fit_chain, predict_chain
from eventmart.llm.columns import sanitize_text, with_struct_fields
from eventmart.llm.examples import TrainingExamples, SampleLimits, sample_examples
from eventmart.llm.spans import HASH_BITS, iter_text_buffers
from eventmart.tables import to_ddl

# Common English keywords for two abuse categories. They only assign categories to examples that
# annotators labelled toxic; toxicity itself is learned from the labels.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
NUM_FOLDS = 3
THRESHOLD = 0.5

_BUCKET_BITS = 22
_STEM_LENGTHS = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain whose last classifier predicts overall toxicity.

    The model's size is bounded by the size of its training sample.
    """

    links: dict[str, CategoryClassifier]

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``<category>_score`` column for each classifier, and an ``is_toxic`` flag.

        A row is toxic if its last score is strictly greater than ``threshold``. Scores depend only
        on the row's full text, so ids may be null or duplicated. A null or empty text has no terms
        and is scored at the base rates. Existing columns with the output names are replaced and
        all others pass through. Empty input returns no rows.
        """
        score_cols = [f"{category}_score" for category in self.links]
        schema = to_ddl(dict.fromkeys(score_cols, "double"))
        scores = workers.map_values(
            docs.sparkSession, self._scores, sanitize_text(), schema
        )
        return with_struct_fields(docs, scores).withColumn(
            "is_toxic", col(score_cols[-1]) > threshold
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter out the rows that :meth:`score` flags as toxic, preserving the input columns."""
        wrapped = docs.select(struct("*").alias("row")).withColumn(
            "text", col("row.text")
        )
        return self.score(wrapped, threshold).filter(~col("is_toxic")).select("row.*")

    def predict(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        """Return the probability of each category for each text."""
        return predict_chain(self.links, extract_term_features(texts, self._is_used))

    def _scores(self, texts: pa.Array) -> pa.Array:
        scores = self.predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            scores.values(), [f"{name}_score" for name in scores]
        )

    @cached_property
    def _is_used(self) -> np.ndarray:
        bucket_mask = np.zeros(2**_BUCKET_BITS, bool)
        for classifier in self.links.values():
            bucket_mask[classifier.buckets[classifier.term_weights > 0]] = True
        return bucket_mask


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    num_folds: int = NUM_FOLDS,
    sample_limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a classifier chain on a sample of the labelled documents.

    Args:
        docs: Texts keyed by ``doc_id``.
        labels: Binary labels per ``doc_id`` and category. Rows containing a null are ignored. With
            no training examples, no text is classified as toxic.
        categories: The columns of ``labels`` in chain order, with overall toxicity last.
        cues: Keywords for categories missing from ``labels``, which go first in the chain. An
            example belongs to such a category if it is toxic and contains one of its keywords.
            Pass an empty mapping if ``labels`` already has annotated categories.
        num_folds: Number of folds for out-of-fold predictions.
        sample_limits: Limits on the size of the training sample.
    """
    return fit(
        add_keyword_labels(
            sample_examples(docs, labels, categories, sample_limits), cues
        ),
        num_folds,
    )


def fit(examples: TrainingExamples, num_folds: int = NUM_FOLDS) -> ToxicityModel:
    """Fit a chain with one classifier per label in ``examples``."""
    if num_folds < 2:
        raise ValueError("out-of-fold predictions need two folds at least")
    terms = extract_term_features(examples.texts)
    return ToxicityModel(fit_chain(terms, examples.labels, examples.weights, num_folds))


def add_keyword_labels(
    examples: TrainingExamples, cues: Mapping[str, Sequence[str]]
) -> TrainingExamples:
    """Prepend a keyword-derived label for each category in ``cues`` that the examples lack."""
    *_, toxic = examples.labels.values()
    keyword_labels = {
        name: np.zeros_like(toxic) for name in cues if name not in examples.labels
    }
    for row in np.flatnonzero(toxic):
        words = set(re.findall(r"\w+", examples.texts[row].lower()))
        for name, labels in keyword_labels.items():
            labels[row] = not words.isdisjoint(cues[name])
    return replace(examples, labels=keyword_labels | examples.labels)


def extract_term_features(
    texts: Sequence[str], bucket_mask: np.ndarray | None = None
) -> Terms:
    """Compute log-scaled term frequencies of each text's hashed words and stems.

    If ``bucket_mask`` is given, only the hash buckets it selects are kept.
    """
    lengths = np.zeros(len(texts))
    blocks = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
    # A buffer's last text may continue in the next buffer, so its terms are carried over.
    pending_keys = np.empty(0, np.int64)
    for buffer in iter_text_buffers([text.lower() for text in texts], str.isalnum):
        rows = buffer.rows[buffer.starts]
        lengths += np.bincount(rows, minlength=len(texts))
        # Hash whole words with their trailing space to distinguish them from identical stems.
        spans = [(buffer.starts, buffer.ends + 1)]
        for length in _STEM_LENGTHS:
            starts = buffer.starts.take(
                np.flatnonzero(buffer.ends - buffer.starts >= length)
            )
            spans.append((starts, starts + length))
        starts, ends = map(np.concatenate, zip(*spans))
        buckets = buffer.hashes(starts, ends) >> (HASH_BITS - _BUCKET_BITS)
        if bucket_mask is not None:
            selected = np.flatnonzero(bucket_mask.take(buckets))
            starts = starts[selected]
            buckets = buckets[selected]
        keys = np.append(pending_keys, buffer.rows[starts] << _BUCKET_BITS | buckets)
        in_last_text = keys >> _BUCKET_BITS == buffer.rows[-1]
        blocks.append(_compute_log_tf(keys[~in_last_text]))
        pending_keys = keys[in_last_text]
    return Terms(
        *map(np.concatenate, zip(*blocks, _compute_log_tf(pending_keys))), lengths
    )


def _compute_log_tf(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(keys, return_counts=True)
    rows = keys >> _BUCKET_BITS
    buckets = keys & (2**_BUCKET_BITS - 1)
    return (
        rows.astype(np.int32),
        buckets.astype(np.int32),
        1 + np.log(counts, dtype=np.float32),
    )
