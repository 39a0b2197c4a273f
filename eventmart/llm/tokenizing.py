"""Vocabulary files, and encoding documents with the ``tokenizers`` library.

Ids are passed around *packed*: as bytes that hold little-endian unsigned 32-bit integers.
"""

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from pathlib import Path

from tokenizers import Tokenizer

from eventmart.llm import workers
from eventmart.llm.word_memory import WordCache

ID_BYTES = 4
ID_DTYPE = "<u4"

_WORDS_PER_CALL = 256

# The letters of the Latin, Greek and Cyrillic blocks. No two of them combine into one.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = "It's  a test,\n of 12 345 words \t— naïve ones ! \n\n  The END. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Ids in packed form."""
    return _get_packer(len(ids))(*ids)


class _LibraryEncoder:
    """A tokenizer of the ``tokenizers`` library that neither cuts, pads nor adds special tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        # A task has one core, which the library's own threads would only fight over.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._spellings = self._find_spellings()
        letters = re.escape("".join(map(chr, self._spellings)).strip())
        self._is_plain = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        return [
            pack_ids(encoding.ids)
            for some in batched(texts, _WORDS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
        ]

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Like calling the encoder, but a space and plain letters go straight to the model.

        Such a word is a single pre-token, and finding that out takes twice as long as encoding it.
        """
        is_plain = list(map(bool, map(self._is_plain, words)))
        others = iter(self([word for word, plain in zip(words, is_plain) if not plain]))
        tokenize = self.tokenizer.model.tokenize
        spellings = self._spellings
        return [
            (
                pack_ids([token.id for token in tokenize(word.translate(spellings))])
                if plain
                else next(others)
            )
            for word, plain in zip(words, is_plain)
        ]

    def _find_spellings(self) -> dict[int, str]:
        """How the model gets to see a leading space, and each letter that is safe inside a word."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        if not splitter or not all(token.special for token in added):
            return {}

        def pre_tokens(text: str) -> list[str]:
            normal = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in splitter.pre_tokenize_str(normal)]

        alone = {letter: "".join(pre_tokens(letter)) for letter in _PLAIN_LETTERS}
        space = "".join(pre_tokens(" a")).removesuffix(alone["a"])
        return {ord(" "): space} | {
            ord(letter): spelt
            for letter, spelt in alone.items()
            if pre_tokens(f" {letter}a{letter}") == [space + spelt + alone["a"] + spelt]
        }

    def __reduce__(self) -> tuple:
        """A pickled tokenizer would lose its treatment of special tokens."""
        return type(self), (self._definition,)


class DocumentEncoder:
    """Turns texts into the packed ids of a ``tokenizers`` JSON file, each followed by ``end_id``.

    The names of special tokens are ordinary text, so no document can forge a boundary. The file is
    read once, here; executors do not need it.

    Attributes:
        highest_id: The highest id that can occur.
    """

    def __init__(self, path: str, end_id: int):
        whole = _LibraryEncoder(Path(path).read_text(encoding="utf-8"))
        word_by_word = WordCache(whole.encode_words)([_PROBE_TEXT])
        splits_words = whole.tokenizer.pre_tokenizer and word_by_word == whole(
            [_PROBE_TEXT]
        )
        # A memory gets its table when it is first used, so this one is sent to the tasks empty.
        self._encode = WordCache(whole.encode_words) if splits_words else whole
        self._end = pack_ids([end_id])
        self.highest_id = max(end_id, *whole.tokenizer.get_vocab().values())

    def __call__(self, docs: Iterable[tuple]) -> Iterator[tuple]:
        """Replace the text in each pair of id and text by its ids."""
        for batch in workers.batch_rows(docs):
            doc_ids, texts = zip(*batch)
            yield from zip(doc_ids, (ids + self._end for ids in self._encode(texts)))


@lru_cache(maxsize=256)
def _get_packer(count: int) -> Callable[..., bytes]:
    return struct.Struct(f"<{count}I").pack
