"""Vectorized hashing of words and arbitrary substrings across batches of texts."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np

HASH_BITS = 32

# Texts are concatenated into buffers of at most this many characters to bound memory usage.
TEXT_BUFFER_LENGTH = 2**17
# 2^32 divided by the golden ratio. It is odd, so its powers are invertible modulo 2^32.
_HASH_BASE = 0x9E3779B9
_MAX_BMP_CODE_POINT = 0xFFFF


class TextBuffer:
    """Space-delimited texts with a polynomial rolling hash for constant-time hashing of any span.

    All non-word characters are hashed as spaces. A hash depends only on the characters in its
    span, and its high bits are the best distributed.

    Attributes:
        in_word: Whether each position is part of a word.
        rows: Text index of each position. A separator belongs to the text that follows it.
        starts, ends: Start (inclusive) and end (exclusive) position of each word.
    """

    def __init__(
        self, rows: Sequence[int], texts: Sequence[str], in_word: Callable[[str], bool]
    ):
        joined = f" {' '.join(texts)} "
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.in_word = _build_word_char_table(in_word).take(code_points, mode="clip")
        self.rows = np.repeat(rows, [len(text) + 1 for text in texts])
        boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()

        powers, inverses = _hash_base_powers()
        self._inverses = inverses[: len(code_points)]
        self._sums = np.zeros(len(code_points) + 1, np.uint32)
        terms = (code_points * self.in_word + 1) * powers[: len(code_points)]
        np.cumsum(terms, dtype=np.uint32, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` span."""
        return (self._sums.take(ends) - self._sums.take(starts)) * self._inverses.take(
            starts
        )

    def sliding_hashes(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` characters."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._inverses[: len(window_sums)]


def iter_text_buffers(
    texts: Sequence[str], in_word: Callable[[str], bool]
) -> Iterator[TextBuffer]:
    """Batch texts into buffers, splitting any text that is too long for a single buffer."""
    pending: list[tuple[int, str]] = []
    buffer_length = 1
    for row, text in enumerate(texts):
        for chunk in _split_text(text, TEXT_BUFFER_LENGTH - 2):
            if buffer_length + len(chunk) + 1 > TEXT_BUFFER_LENGTH:
                yield TextBuffer(*zip(*pending), in_word)
                pending, buffer_length = [], 1
            pending.append((row, chunk))
            buffer_length += len(chunk) + 1
    if pending:
        yield TextBuffer(*zip(*pending), in_word)


def _split_text(text: str, max_length: int) -> Iterator[str]:
    """Split text into chunks of at most ``max_length`` characters, after a space if possible."""
    start = 0
    while len(text) - start > max_length:
        end = text.rfind(" ", start, start + max_length) + 1 or start + max_length
        yield text[start:end]
        start = end
    yield text[start:]


@cache
def _hash_base_powers() -> tuple[np.ndarray, np.ndarray]:
    """Return base^(i + 2) and base^-(i + 1) modulo 2^32 for each position i."""
    powers, inverses = (
        np.cumprod(np.full(TEXT_BUFFER_LENGTH + 1, factor, np.uint32), dtype=np.uint32)
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**HASH_BITS))
    )
    return powers[1:], inverses


@cache
def _build_word_char_table(in_word: Callable[[str], bool]) -> np.ndarray:
    """Build a lookup table of ``in_word`` by code point.

    The last entry covers all higher code points, which are treated as word characters.
    """
    return np.array([*map(in_word, map(chr, range(_MAX_BMP_CODE_POINT))), True])
