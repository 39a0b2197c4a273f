"""Text quality metrics, each implemented as a column expression over a single text."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventmart.llm.columns import evaluate_once

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters typical of markup, tables and spam.
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class TextMeasures:
    """A text column and its words, with ``MEASURES`` accessible by name.

    A measure is recomputed on each use unless ``known`` holds a precomputed column for it.
    """

    text: Column
    words: Column
    known: dict[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else MEASURES[name](self).cast("long")
        )


def with_text_measures(
    text: Column, build_expr: Callable[[TextMeasures], Column]
) -> Column:
    """Split a text into words once and share them across all measures used by ``build_expr``."""

    def split_words(text_col: Column) -> Column:
        words = regexp_extract_all(text_col, lit(WORD_PATTERN), 0)
        return evaluate_once(
            words, lambda words_col: build_expr(TextMeasures(text_col, words_col))
        )

    return evaluate_once(text, split_words)


def _count_duplicate_lines(doc: TextMeasures) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank = F.filter(split(doc.text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        non_blank, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(doc: TextMeasures) -> Column:
    """Count the words covered by repeated n-grams, including their first occurrences.

    N-grams are compared by 64-bit hash. The hashes are sorted only if they contain duplicates.
    """

    def count_covered(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            evaluate_once(_find_duplicate_positions(hashes), _count_covered_words)
        )

    n_windows = size(doc.words) - WINDOW_WORDS + 1
    hashes = transform(
        sequence(lit(1), n_windows),
        lambda i: xxhash64(F.slice(doc.words, i, WINDOW_WORDS)),
    )
    return when(n_windows > 1, evaluate_once(hashes, count_covered)).otherwise(0)


def _find_duplicate_positions(hashes: Column) -> Column:
    """Return the positions of hashes that occur more than once, in ascending order."""

    def duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_windows, i + step)["hash"] for step in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    indexed = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    return evaluate_once(sort_array(indexed), duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at ``starts``, which must be ascending."""
    increments = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


MEASURES: dict[str, Callable[[TextMeasures], Column]] = {
    "n_words": lambda doc: size(doc.words),
    "word_chars": lambda doc: length(concat_ws("", doc.words)),
    "n_symbols": lambda doc: regexp_count(doc.text, lit(SYMBOL_PATTERN)),
    "n_capitals": lambda doc: regexp_count(doc.text, lit(r"\p{Lu}")),
    "n_digits": lambda doc: regexp_count(doc.text, lit("[0-9]")),
    "n_lines": lambda doc: size(split(doc.text, "\n")),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}
