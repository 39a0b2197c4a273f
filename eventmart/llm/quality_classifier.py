"""A fastText-style quality classifier using supervised subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words,
word bigrams and character n-grams are hashed to learned embeddings, which are averaged and passed
to a softmax layer. The model is trained with stochastic gradient descent on a bounded sample, then
scores the corpus in a single pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm import workers
from eventmart.llm.columns import sanitize_text
from eventmart.llm.examples import (
    TrainingExamples,
    SampleLimits,
    sample_examples,
    sigmoid,
)
from eventmart.llm.spans import HASH_BITS, TextBuffer, iter_text_buffers

# Every repeat of a word bigram within a text maps to this bucket. Otherwise, the mean embedding
# could not distinguish repetitive text from non-repetitive text.
_REPEATED_BIGRAM_BUCKET = 0


@dataclass(frozen=True)
class Hyperparameters:
    """Model architecture and training settings.

    Attributes:
        bucket_bits: N-grams are hashed into ``2**bucket_bits`` buckets.
        dimensions: Embedding dimension.
        gram_lengths: Character n-gram lengths. N-grams include word boundaries.
        steps: Number of SGD steps; a smaller sample is trained for more epochs.
        learning_rate: Initial learning rate, which decays linearly to 0.
        seed: Random seed for embedding initialization and example shuffling.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (3, 4, 5)
    steps: int = 10_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A trained classifier whose size depends only on its hyperparameters.

    Attributes:
        vectors: One embedding per bucket.
        output, bias: Weights and bias of the softmax layer over labels 0 and 1.
    """

    settings: Hyperparameters
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's full text has label 1.

        The score depends only on the text, so identical texts score the same regardless of id. Null
        or empty text gets the score of the zero vector. An existing ``score`` column is replaced,
        other columns pass through, and empty input returns no rows.
        """
        # Averaging and the output layer are both linear, and a two-class softmax depends only on
        # the logit difference, so tasks need one scalar per bucket instead of a full embedding.
        log_odds = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        score_batch = partial(
            _scores, self.settings, log_odds, float(self.bias[1] - self.bias[0])
        )
        return docs.withColumn(
            "score",
            workers.map_values(
                docs.sparkSession, score_batch, sanitize_text(), "double"
            ),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: Hyperparameters = Hyperparameters(),
    limits: SampleLimits = SampleLimits(),
) -> QualityClassifier:
    """Train a classifier for the binary column ``label`` on a sample bounded by ``limits``.

    Rows with a null id or label are ignored. With no training examples, every text scores 0.5.
    """
    return fit(sample_examples(docs, labels, [label], limits), label, settings)


def fit(
    examples: TrainingExamples,
    label: str,
    settings: Hyperparameters = Hyperparameters(),
) -> QualityClassifier:
    """Fit a classifier by minimizing cross-entropy loss with per-example SGD."""
    rng = np.random.default_rng(settings.seed)
    shape = (2**settings.bucket_bits, settings.dimensions)
    model = QualityClassifier(
        settings,
        vectors=(rng.uniform(-1, 1, shape) / settings.dimensions).astype(np.float32),
        output=np.zeros((settings.dimensions, 2), np.float32),
        bias=np.zeros(2, np.float32),
    )
    if not examples.texts:
        return model
    features = [_bag_of_ngrams(text, settings) for text in examples.texts]
    targets = np.eye(2, dtype=np.float32)[examples.labels[label].astype(int)]
    epochs = [
        rng.permutation(len(features)) for _ in range(0, settings.steps, len(features))
    ]
    order = np.concatenate(epochs)
    learning_rates = np.linspace(settings.learning_rate, 0, len(order), endpoint=False)
    for i, learning_rate in zip(
        order, (learning_rates * examples.weights[order]).tolist()
    ):
        _sgd_step(model, *features[i], targets[i], learning_rate)
    return model


def iter_ngrams(
    texts: Sequence[str], settings: Hyperparameters
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of all texts in batches of (text indices, hash buckets)."""
    for buffer in iter_text_buffers(texts, _is_non_whitespace):
        word_rows = buffer.rows[buffer.starts]
        word_hashes = buffer.hashes(buffer.starts, buffer.ends)
        subwords = (_char_ngrams(buffer, length) for length in settings.gram_lengths)
        for rows, hashes in (
            (word_rows, word_hashes),
            _word_bigrams(word_rows, word_hashes),
            *subwords,
        ):
            yield rows, hashes >> (HASH_BITS - settings.bucket_bits)


def _is_non_whitespace(character: str) -> bool:
    return not character.isspace()


def _word_bigrams(
    rows: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bigram_hashes = word_hashes[:-1] * (word_hashes[:-1] >> 7 | 1) + word_hashes[1:]
    keys = np.sort((rows[1:] << HASH_BITS | bigram_hashes)[rows[1:] == rows[:-1]])
    hashes = keys.astype(np.uint32)
    hashes[1:][keys[1:] == keys[:-1]] = _REPEATED_BIGRAM_BUCKET
    return keys >> HASH_BITS, hashes


def _char_ngrams(buffer: TextBuffer, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes of ``length``-character n-grams with no inner whitespace."""
    hashes = buffer.sliding_hashes(length)
    within_word = np.ones(len(hashes), bool)
    for offset in range(1, length - 1):
        within_word &= buffer.in_word[offset : offset + len(hashes)]
    starts = np.flatnonzero(within_word)
    return buffer.rows.take(starts), hashes.take(starts)


def _bag_of_ngrams(
    text: str, settings: Hyperparameters
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram buckets and their relative frequencies."""
    all_buckets = np.concatenate(
        [buckets for _, buckets in iter_ngrams([text], settings)]
    )
    buckets, counts = np.unique(all_buckets, return_counts=True)
    return buckets, counts.astype(np.float32) / len(all_buckets)


def _sgd_step(
    model: QualityClassifier,
    buckets: np.ndarray,
    weights: np.ndarray,
    target: np.ndarray,
    learning_rate: float,
) -> None:
    """Update the model in place with one gradient descent step on a single example."""
    vectors = model.vectors.take(buckets, axis=0)
    mean_embedding = weights @ vectors
    logits = mean_embedding @ model.output + model.bias
    exp_logits = np.exp(logits - logits.max())
    step = learning_rate * (target - exp_logits / exp_logits.sum())
    # Each embedding's gradient is proportional to its weight. Normalize the update so that the mean
    # embedding moves equally far for long and short texts.
    vectors += np.dot(
        (weights / (weights @ weights))[:, None], (model.output @ step)[None]
    )
    model.vectors[buckets] = vectors
    model.output[:] += np.outer(mean_embedding, step)
    model.bias[:] += step


def _scores(
    settings: Hyperparameters, log_odds: np.ndarray, bias: float, texts: pa.Array
) -> pa.Array:
    totals = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for rows, buckets in iter_ngrams(texts.to_pylist(), settings):
        totals += np.bincount(rows, log_odds.take(buckets), len(texts))
        counts += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
    return pa.array(sigmoid(totals / np.maximum(counts, 1) + bias))
