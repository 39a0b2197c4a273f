"""Bounded sampling of labelled documents for classifier training."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    element_at,
    forall,
    isnotnull,
    octet_length,
    xxhash64,
)

from eventmart.llm.columns import sanitize_text
from eventmart.operators.merge import first_per_key
from eventmart.sources import scratch


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the training data collected to the driver.

    Attributes:
        rows_per_class: The maximum number of documents in each class, positive and negative.
        text_bytes: The maximum total text size. Texts that do not fit are skipped, never truncated.
    """

    rows_per_class: int = 2_500
    text_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled texts in a deterministic pseudorandom order.

    Attributes:
        texts: The untruncated texts.
        labels: Maps each label name to a boolean array with one value per text.
        weights: Sample weights that restore the labelled corpus's class proportions; mean 1.
    """

    texts: list[str]
    labels: dict[str, np.ndarray]
    weights: np.ndarray


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], limits: SampleLimits
) -> TrainingExamples:
    """Sample documents that have all ``label_cols`` set in ``labels``, joined on ``doc_id``.

    The sample is stratified by the last label, with the same row limit for both classes, since the
    class of interest is usually rare. Documents are selected by id, so only sampled texts are
    shuffled. Null labels and ids are dropped, a label above 0 overrides a 0 for the same id, and
    duplicate ids yield one example.
    """
    label_flags = array(*(F.max(col(name).cast("int")) > 0 for name in label_cols))
    is_positive = element_at("labels", -1)
    with scratch.scope():
        labelled, class_counts = scratch.materialize_with_metrics(
            labels.groupBy("doc_id")
            .agg(label_flags.alias("labels"))
            .filter(forall("labels", isnotnull))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .withColumn("rank", xxhash64("doc_id")),
            negative=count_if(~is_positive),
            positive=count_if(is_positive),
        )
        negative, positive = (
            labelled.filter(in_class).orderBy("rank").limit(limits.rows_per_class)
            for in_class in (~is_positive, is_positive)
        )
        selected = docs.select("doc_id", "text").join(
            broadcast(negative.union(positive)), "doc_id"
        )
        deduped = first_per_key(
            selected.withColumn("text", sanitize_text()), ["doc_id"], ["text"]
        )
        sample = (
            _limit_by_text_bytes(scratch.materialize(deduped), limits.text_bytes)
            .toArrow()
            .sort_by("rank")
        )

    label_matrix = np.array(sample["labels"].to_pylist(), bool).reshape(
        -1, len(label_cols)
    )
    classes = label_matrix[:, -1].astype(int)
    corpus_counts = np.array([class_counts["negative"], class_counts["positive"]])
    weights = (
        corpus_counts[classes]
        / np.bincount(classes)[classes]
        * len(classes)
        / corpus_counts.sum()
    )
    return TrainingExamples(
        sample["text"].to_pylist(), dict(zip(label_cols, label_matrix.T)), weights
    )


def _limit_by_text_bytes(sample: DataFrame, byte_budget: int) -> DataFrame:
    """Select rows of a bounded sample by rank, skipping any that exceed the remaining budget."""
    skipped_ranks = []
    for rank, size in sorted(sample.select("rank", octet_length("text")).collect()):
        if size <= byte_budget:
            byte_budget -= size
        else:
            skipped_ranks.append(rank)
    return sample.filter(~col("rank").isin(skipped_ranks))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
