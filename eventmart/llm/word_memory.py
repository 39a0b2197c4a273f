"""A word-level tokenization cache with vectorized lookups, so each distinct word is encoded once.

About 95% of the words in a corpus are repeats. Batched array lookups cost a fraction of Python
dictionary lookups, and far less than running the tokenizer.
"""

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Enough for about two million words per Python worker.
CACHE_BYTES = 96 * 2**20

# A key is a word's zero-padded bytes followed by its length. Words that do not fit are not cached.
_KEY_BYTES = 24
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=_KEY_BYTES // 8, dtype=np.uint64) | 1
)
_SLOT_BITS = 23
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class WordCache:
    """Encodes texts word by word, calling ``encode`` to get the packed ids of uncached words.

    The cache is cleared when it exceeds ``capacity`` bytes, so it adapts to a changing corpus.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], capacity: int = CACHE_BYTES
    ):
        self._encode = encode
        self._capacity = capacity
        self._table: _HashTable | None = None

    @property
    def size(self) -> int:
        """The size in bytes of the cached words and their ids."""
        return self._table.size if self._table else 0

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        table = self._table or _HashTable()
        data, word_offsets, text_offsets = _split_words(texts)
        keys = _build_keys(data, word_offsets)
        entries = table.find(keys)

        misses = np.flatnonzero(entries == 0)
        words = (
            _to_arrow_array(pa.string(), word_offsets, data)
            .take(misses)
            .dictionary_encode()
        )
        word_codes = words.indices.to_numpy()
        _, first_indices = np.unique(word_codes, return_index=True)
        ids = self._encode(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        entries[misses] = table.add(keys[misses[first_indices]], ids)[word_codes]

        ids_by_text = pa.ListArray.from_arrays(text_offsets, table.values(entries))
        self._table = table if table.size <= self._capacity else None
        return pc.binary_join(ids_by_text, b"").to_pylist()


class _HashTable:
    """A hash table that maps keys to indexed byte strings. Entry index 0 denotes a missing key.

    On a collision the slot keeps its first key, because frequent words tend to appear early.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._keys = bytearray(_KEY_BYTES)
        self._offsets = bytearray(np.zeros(2, np.int32))
        self._values = bytearray()

    @property
    def size(self) -> int:
        return len(self._keys) + len(self._offsets) + len(self._values)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index of each key, or 0 for a miss."""
        entries = self._slots.take(_hash_to_slots(keys))
        stored_keys = np.frombuffer(self._keys, np.uint64).reshape(
            -1, len(_HASH_MULTIPLIERS)
        )
        for is_equal in (stored_keys.take(entries, axis=0) == keys).T:
            entries *= is_equal
        return entries

    def add(self, keys: np.ndarray, values: list[bytes]) -> np.ndarray:
        """Append an entry for each key-value pair and return the new entry indices."""
        entries = len(self._keys) // _KEY_BYTES + np.arange(len(values))
        end_offsets = len(self._values) + np.cumsum([*map(len, values)], dtype=np.int32)
        self._keys += keys.tobytes()
        self._offsets += end_offsets.tobytes()
        self._values += b"".join(values)
        slots = _hash_to_slots(keys)
        is_cacheable = (self._slots[slots] == 0) & (
            keys.view(np.uint8)[:, -1] < _KEY_BYTES
        )
        self._slots[slots[is_cacheable]] = entries[is_cacheable]
        return entries

    def values(self, entries: np.ndarray) -> pa.BinaryArray:
        """Return the byte string stored at each entry index."""
        offsets = np.frombuffer(self._offsets, np.int32)
        return _to_arrow_array(pa.binary(), offsets, self._values).take(entries)


def _split_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, the words' byte offsets and the texts' word offsets.

    Texts are split before each space not followed by whitespace, and between an ASCII letter and a
    period or comma. Common pre-tokenizer patterns never match across either boundary.
    """
    encoded = [text.encode() for text in texts]
    text_bounds = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    data = np.frombuffer(b"".join([*encoded, bytes(_KEY_BYTES)]), np.uint8)
    is_boundary = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces] = ~_build_whitespace_prefix_table().take(
        _windows(data, "<u2")[spaces + 1]
    )
    is_boundary[text_bounds - 1] = False
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
    is_boundary[text_bounds] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return data, word_offsets, np.searchsorted(word_offsets, text_bounds)


def _build_keys(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(word_offsets).clip(max=_KEY_BYTES)
    keys = _windows(data, f"V{_KEY_BYTES}")[word_offsets[:-1], None].view(np.uint64)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return ((keys @ _HASH_MULTIPLIERS) >> (64 - _SLOT_BITS)).view(np.int64)


def _windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one ``dtype`` value starting at each byte."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _to_arrow_array(
    arrow_type: pa.DataType, offsets: np.ndarray, data: np.ndarray | bytearray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


@cache
def _build_whitespace_prefix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs (little-endian uint16) that can start whitespace."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(2**16))):
        table[tuple(space.encode()[:2])] = True
    return table.T.ravel()
