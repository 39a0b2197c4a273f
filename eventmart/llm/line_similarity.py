"""Line normalisation, word shingling and edit similarity, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    call_function,
    concat,
    decode,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from eventmart.llm.columns import evaluate_once

# A word in a normalised line: a sequence of letters, digits and combining marks.
WORD_PATTERN = r"[\p{LD}\p{M}]+"

# Each word is encoded as one of the 2^20 code points above the Basic Multilingual Plane.
_FIRST_SYMBOL_CODE_POINT = 0x10000
_NUM_SYMBOLS = 2**20
_WORDS_PER_CHUNK = 256
_SMALL_WORD_COUNT = 16
_PREFIX_LENGTH = 4


def has_words(line: Column) -> Column:
    """Return whether a line has a word. A prefix check usually avoids decoding the whole line."""
    return substring(line, 1, _PREFIX_LENGTH).rlike(WORD_PATTERN) | line.rlike(
        WORD_PATTERN
    )


def to_normalized_words(line: Column) -> Column:
    """Tokenise a line into lowercase words, dropping punctuation and whitespace."""
    return regexp_extract_all(lower(line), lit(WORD_PATTERN), 0)


def encode_words(words: Column) -> Column:
    """Hash each word to an integer."""
    return transform(words, lambda word: F.hash(word))


def max_edit_distance(max_length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance of similar lines when the longer has ``max_length`` words."""
    return floor(max_length * (1 - min_similarity) + 1e-9).cast("int")


def shingle_hash_at(
    words: Column, pos: Column, min_similarity: float, offset: int = 0
) -> Column:
    """Hash the shingle centred on ``pos + offset``. Shingles at the ends of a line are shorter."""
    width = _shingle_width(min_similarity)
    return xxhash64(
        *(get(words, pos + (offset + i - width // 2)) for i in range(width))
    )


def min_shared_shingles(size: Column, min_similarity: float) -> Column:
    """Return the minimum number of shingles a line of ``size`` words shares with any similar line.

    An edit changes at most as many shingles as the shingle width. A longer line allows more edits,
    but each inserted word changes one shingle fewer, which compensates.
    """
    return size - max_edit_distance(
        size * _shingle_width(min_similarity), min_similarity
    )


def words_to_symbols(words: Column) -> Column:
    """Encode each word as one character, so that ``levenshtein`` counts word-level edits.

    Two different words collide with a probability of about one in a million.
    """

    def to_hex_code_point(word: Column) -> Column:
        return lpad(
            F.hex(pmod(xxhash64(word), _NUM_SYMBOLS) + _FIRST_SYMBOL_CODE_POINT), 8, "0"
        )

    return decode(unhex(array_join(transform(words, to_hex_code_point), "")), "UTF-32")


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Return whether 1 - edit distance / length of the longer string is >= ``min_similarity``."""
    max_length = greatest(F.length(left), F.length(right))
    return _within_edit_distance(
        left, right, max_edit_distance(max_length, min_similarity)
    )


def are_similar_words(left: Column, right: Column, min_similarity: float) -> Column:
    """Like :func:`are_similar`, but for word arrays, short-circuiting on cheap bounds.

    A common prefix and suffix need no edits, so the expensive steps see only the words in between.
    """
    max_length = greatest(F.size(left), F.size(right))
    max_edits = max_edit_distance(max_length, min_similarity)
    min_length = least(F.size(left), F.size(right))
    length_diff = F.abs(F.size(left) - F.size(right))

    def compare_suffixes(length: Column) -> Column:
        suffixes = (
            F.slice(side, F.size(side) - length + 1, length) for side in (left, right)
        )
        return _elementwise_equal(*suffixes)

    def check_trimmed(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = (
            F.slice(side, prefix_len + 1, F.size(side) - prefix_len - suffix_len)
            for side in (left, right)
        )
        return evaluate_once(
            array(*trimmed),
            lambda pair: _words_within_edit_distance(pair[0], pair[1], max_edits),
        )

    def check_similarity(matches: Column) -> Column:
        # Upper bound: insert or delete words only at the first mismatch, and substitute the rest.
        single_gap_edits = length_diff + F.size(array_remove(matches, True))
        prefix_len = min_length - F.size(matches)
        suffix_len = _common_prefix_length(reverse(matches))
        return (single_gap_edits <= max_edits) | evaluate_once(
            suffix_len, lambda suffix_len: check_trimmed(prefix_len, suffix_len)
        )

    remaining_len = min_length - _common_prefix_length(_elementwise_equal(left, right))
    # Spark generates code for these bounds, but interprets everything inside ``evaluate_once``.
    max_shared = F.size(left) - F.size(array_except(left, right))
    cannot_match = (length_diff > max_edits) | (max_length - max_shared > max_edits)
    return when(cannot_match, False).otherwise(
        evaluate_once(evaluate_once(remaining_len, compare_suffixes), check_similarity)
    )


def _words_within_edit_distance(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Apply :func:`_within_edit_distance` to word arrays, first rejecting low-overlap pairs."""
    max_length = greatest(F.size(left), F.size(right))
    encoded = array(words_to_symbols(left), words_to_symbols(right))

    def check_levenshtein(
        left_symbols: Column, right_symbols: Column, min_edits: Column
    ) -> Column:
        # The cost of ``levenshtein`` is proportional to its threshold, so try a low one first.
        try_low_threshold = (4 * min_edits <= max_edits) & (
            max_length <= 2 * _WORDS_PER_CHUNK
        )
        within_low_threshold = (
            call_function("levenshtein", left_symbols, right_symbols, 2 * min_edits)
            >= 0
        )
        return (try_low_threshold & within_low_threshold) | _within_edit_distance(
            left_symbols, right_symbols, max_edits
        )

    def check_distance(min_edits: Column) -> Column:
        return (min_edits <= max_edits) & evaluate_once(
            encoded, lambda pair: check_levenshtein(pair[0], pair[1], min_edits)
        )

    return evaluate_once(
        max_length
        - least(_max_shared_words(left, right), _max_shared_words(right, left)),
        check_distance,
    )


def _max_shared_words(words: Column, other_words: Column) -> Column:
    """Return an upper bound on the number of ``words`` that also occur in ``other_words``.

    When few distinct words are missing, all their occurrences are subtracted. This tighter bound
    distinguishes lines that repeat one phrase many times.
    """

    def count_shared(missing: Column) -> Column:
        exact_count = F.size(
            F.filter(words, lambda word: ~array_contains(missing, word))
        )
        has_few_missing = F.size(missing) <= _SMALL_WORD_COUNT
        return when(has_few_missing, exact_count).otherwise(
            F.size(words) - F.size(missing)
        )

    return evaluate_once(array_except(words, other_words), count_shared)


def _within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return whether the edit distance between two strings is at most ``max_edits``."""
    max_length = greatest(F.length(left), F.length(right))

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        chunks = (substring(side, start, _WORDS_PER_CHUNK) for side in (left, right))
        return acc + levenshtein(*chunks)

    # The sum of per-chunk distances is an upper bound that takes linear time. Long lines need the
    # exact, quadratic computation only if that bound exceeds the limit.
    chunk_starts = sequence(lit(1), max_length, lit(_WORDS_PER_CHUNK))
    passes_chunked_check = (
        aggregate(chunk_starts, lit(0), add_chunk_distance) <= max_edits
    )
    passes_exact_check = call_function("levenshtein", left, right, max_edits) >= 0
    return (
        (max_length > 2 * _WORDS_PER_CHUNK) & passes_chunked_check
    ) | passes_exact_check


def _common_prefix_length(matches: Column) -> Column:
    """Return the number of matching words before the first mismatch."""
    first_mismatch = array_position(concat(matches, array(lit(False))), False)
    return first_mismatch.cast("int") - 1


def _elementwise_equal(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x.eqNullSafe(y))


def _shingle_width(min_similarity: float) -> int:
    """Return the number of words per shingle.

    Wider shingles repeat less often by chance, but at low similarity the edits could change them all.
    """
    if min_similarity >= 0.8:
        return 4
    return 3 if min_similarity >= 0.7 else 1
