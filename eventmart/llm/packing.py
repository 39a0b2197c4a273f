"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the open windows (bins) at each fill level. Each document is assigned to the
level that minimizes the sum of the squared counts. This keeps windows open at many different
levels, so later documents are likely to fill one exactly.

The algorithm is online, so each task packs its own partition while tokenizing, without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    inline,
    monotonically_increasing_id,
    substring,
    when,
)

from eventmart.llm import workers
from eventmart.llm.columns import document_key, sanitize_text
from eventmart.llm.tokenizing import ID_BYTES, DocumentEncoder

SEQUENCE_LENGTH = 2048
MAX_PADDING = 16

# Flush threshold (64 MB of token ids). Without it, open windows would accumulate indefinitely when
# document lengths never fill them exactly.
_MAX_BUFFERED_TOKENS = 2**24
_INFINITE_COST = np.iinfo(np.int32).max
_SEQUENCE_SCHEMA = (
    "tokens binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True, slots=True)
class Piece:
    """A slice of a document's binary token ids, starting at ``start`` out of ``doc_tokens``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    tokens: bytes

    def __len__(self) -> int:
        return len(self.tokens) // ID_BYTES

    def part(self, begin: int, end: int) -> "Piece":
        """Return the slice of this piece from token ``begin`` to ``end`` (exclusive)."""
        tokens = self.tokens[begin * ID_BYTES : end * ID_BYTES]
        return replace(self, start=self.start + begin, tokens=tokens)


Window = list[Piece]


class SumOfSquaresPacker:
    """An online bin packer that holds one task's partially filled windows.

    Attributes:
        levels: Number of open windows at each fill level, excluding empty and full windows.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def add(self, document: Piece) -> Iterator[Window]:
        """Add a document, splitting it only if it exceeds capacity, and yield any full windows."""
        for begin in range(0, len(document), self._capacity):
            piece = document.part(begin, begin + self._capacity)
            level = self.best_level(len(piece))
            window = [*self._take(level), piece]
            if (new_level := level + len(piece)) == self._capacity:
                yield window
            else:
                self.levels[new_level] += 1
                self._windows[new_level].append(window)

    def best_level(self, size: int) -> int:
        """Return the best fill level to add ``size`` tokens to, or 0 to open a new window.

        Ties go to the higher level. Moving a window from a level with count a to a level with
        count b changes the sum of squares by 2 (b - a + 1).
        """
        source_counts = self.levels[: self._capacity - size + 1]
        target_counts = self.levels[size:]
        cost = np.where(
            source_counts > 0, 2 * (target_counts - source_counts + 1), _INFINITE_COST
        )
        cost[0] = 2 * target_counts[0] + 1
        cost[-1] -= 1
        return len(cost) - 1 - int(cost[::-1].argmin())

    def finish(self, max_padding: int) -> Iterator[Window]:
        """Flush all open windows, filling gaps over ``max_padding`` from the emptiest window."""
        windows = deque(
            window for _, level in sorted(self._windows.items()) for window in level
        )
        self._windows.clear()
        self.levels[:] = 0
        while windows:
            window = windows.pop()
            while (
                windows
                and (gap := self._capacity - sum(map(len, window))) > max_padding
            ):
                piece = windows[0].pop()
                window.append(piece.part(0, gap))
                if len(piece) > gap:
                    windows[0].append(piece.part(gap, len(piece)))
                elif not windows[0]:
                    windows.popleft()
            yield window

    def _take(self, level: int) -> Window:
        if not level:
            return []
        self.levels[level] -= 1
        return self._windows[level].pop()


def pack(
    docs: DataFrame,
    encoder: DocumentEncoder,
    length: int = SEQUENCE_LENGTH,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of at most ``length`` tokens.

    Every token appears in exactly one sequence. The output has a unique ``sequence_id``, the packed
    ``tokens``, their ``pieces`` and the ``padding`` a trainer must add (0 if the sequence length is
    a power of two). At the end of a partition, open windows are filled so that all but one are at
    most ``max_padding`` tokens short. Set it to ``length`` to split only documents that are longer
    than a sequence.

    Null or empty text produces a piece containing only the end token. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input
    returns no rows. The layout depends on the partitioning of ``docs`` but not on row order within
    a partition, so task retries are deterministic.
    """
    if length < 1 or max_padding < 0:
        raise ValueError(
            "sequences need a positive length, and the padding cannot be negative"
        )
    sanitized = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sequences = workers.map_rows(
        sanitized.sortWithinPartitions(document_key()),
        partial(_pack_partition, encoder, length, max_padding),
        _SEQUENCE_SCHEMA,
    )
    num_tokens = (F.length("tokens") / ID_BYTES).cast("long")
    padding = when(bit_count(num_tokens) == 1, 0).otherwise(length - num_tokens)
    return sequences.select(
        monotonically_increasing_id().alias("sequence_id"),
        "*",
        padding.alias("padding"),
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its fields, ``sequence_id`` and slice of ``tokens``."""
    piece_tokens = substring(
        "tokens", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return sequences.select(inline("pieces"), "sequence_id", "tokens").withColumn(
        "tokens", piece_tokens
    )


def _pack_partition(
    encoder: DocumentEncoder, length: int, max_padding: int, docs: Iterable[tuple]
) -> Iterator[tuple]:
    packer = SumOfSquaresPacker(length)
    for doc_id, tokens in encoder(docs):
        yield from map(
            _window_to_row,
            packer.add(Piece(doc_id, len(tokens) // ID_BYTES, 0, tokens)),
        )
        if packer.levels.sum() * length > _MAX_BUFFERED_TOKENS:
            yield from map(_window_to_row, packer.finish(max_padding))
    yield from map(_window_to_row, packer.finish(max_padding))


def _window_to_row(window: Window) -> tuple:
    offsets = accumulate(map(len, window), initial=0)
    pieces = [
        (piece.doc_id, piece.start, len(piece), piece.doc_tokens, offset)
        for piece, offset in zip(window, offsets)
    ]
    return b"".join(piece.tokens for piece in window), pieces
