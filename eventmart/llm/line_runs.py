"""Find lines that share word shingles (*runs*) without shuffling one row per shingle.

There is one shingle per word, and most are unique. Each is therefore shuffled as a single long in
an array, an *entry* with the hash in its high bits and the line id in its low bits. Each *block* of
lines sorts its entries and splits them into hash ranges. A *cell* collects one range from all
blocks and sorts it, which makes equal shingles adjacent. Only repeated shingles become rows.

Lines of very different sizes are never similar, so a large corpus is processed one size *band* at
a time. This reduces peak disk usage without scanning all words in every pass.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from eventmart.llm import line_similarity
from eventmart.operators.skew import HotKeys, get_shuffle_partitions
from eventmart.sources.scratch import materialize

# These tuning constants affect where and when a pair is found, never whether it is found.
# A shingle with at least this many occurrences is treated as a hot bucket.
_HOT_BUCKET_THRESHOLD = 64
# The number of lines sampled to detect shingles that are too frequent for one cell.
_SAMPLE_SIZE = 20_000
# The approximate number of shingles per block or cell.
_RUNS_PER_ARRAY = 250_000
_ARRAYS_PER_TASK = 4
# Entries added to a block per row. Many more would make the generated Java loop too big to compile.
_SHINGLES_PER_ROW = 8

_EMPTY_SENTINEL = -(2**63)

# Binary search step sizes. An array of longs always has fewer than 2^28 elements.
_STRIDES = [2**power for power in reversed(range(28))]
# Lookahead offsets probed for the end of equal shingles, before using the rest of the cell.
_NEIGHBOUR_RADII = [2 * 4**power for power in range(8)]


def find_candidates_by_band(
    lines: DataFrame, id_bound: int, num_passes: int, min_similarity: float
) -> Iterator[DataFrame]:
    """Yield :meth:`SharedShingleIndex.sharers` for each ``band``, in about ``num_passes`` passes.

    ``lines`` must be materialised and also have a ``size``. Any two similar lines share a band.
    """
    size_stats = _count_words_by_line_size(lines, min_similarity)
    words_per_pass = max(
        sum(num_words for _, _, num_words in size_stats) // num_passes, 1
    )
    sample = materialize(_sample_lines(lines.select("line", "words", "size"), id_bound))
    for band, (min_size, max_size, num_words) in enumerate(
        _split_into_size_bands(size_stats, words_per_pass)
    ):
        in_band = col("size").between(min_size, max_size)
        # A band needs several passes only if it has very many lines of about the same size.
        band_passes = max(num_words // words_per_pass, 1)
        shingle_index = SharedShingleIndex(
            lines.filter(in_band),
            id_bound,
            num_words,
            band_passes,
            min_similarity,
            sample.filter(in_band),
        )
        for pass_index in range(band_passes):
            yield shingle_index.sharers(pass_index).withColumn("band", lit(band))


def _count_words_by_line_size(
    lines: DataFrame, min_similarity: float
) -> list[tuple[int, int, int]]:
    """Return sorted (line size, minimum size of a similar line, total word count) tuples.

    The result is small enough to collect, since n distinct sizes require n^2 / 2 words.
    """
    min_similar_size = col("size") - line_similarity.max_edit_distance(
        col("size"), min_similarity
    )
    totals = lines.groupBy("size").agg(F.sum("size").alias("words"))
    return sorted(totals.select("size", min_similar_size, "words").collect()) or [
        (0, 0, 0)
    ]


def _split_into_size_bands(
    size_stats: list[tuple[int, int, int]], target_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (min size, max size, word count) for bands that each own about ``target_words`` words.

    A band also includes the shorter lines that may be similar to its own. It ends only where this
    overlap adds less than 50%, so all bands together hold less than 1.5 times the total words.
    """
    prefix_sums = [0, *accumulate(num_words for _, _, num_words in size_stats)]
    end = len(size_stats)
    for start in reversed(range(end)):
        overlap_start = bisect_left(size_stats, (size_stats[start][1],))
        own_words = prefix_sums[end] - prefix_sums[start]
        overlap_words = prefix_sums[start] - prefix_sums[overlap_start]
        if overlap_start == 0 or (
            own_words >= target_words and 2 * overlap_words < own_words
        ):
            yield size_stats[overlap_start][0], size_stats[end - 1][
                0
            ], own_words + overlap_words
            end = start
        if overlap_start == 0:
            return


def _sample_lines(lines: DataFrame, id_bound: int) -> DataFrame:
    return lines.sample(fraction=_SAMPLE_SIZE / max(id_bound, _SAMPLE_SIZE), seed=0)


class SharedShingleIndex:
    """Finds the repeated shingles in a table of lines.

    Args:
        lines: Materialised lines with a ``line`` id and encoded ``words``.
        id_bound: An exclusive upper bound on the line ids, which must be non-negative.
        num_words: The total number of words in ``lines``.
        num_passes: The number of passes. Shingles are partitioned across them by centre word.
        min_similarity: Determines the shingle width.
        sample: A materialised sample of ``lines``, which avoids a full scan to draw one.
    """

    def __init__(
        self,
        lines: DataFrame,
        id_bound: int,
        num_words: int,
        num_passes: int,
        min_similarity: float,
        sample: DataFrame | None = None,
    ):
        self._lines = lines.select("line", "words")
        self._passes = num_passes
        # The remaining bits hold the hash. A hash collision only adds an extra candidate.
        self._line_bits = id_bound.bit_length()
        self._runs = [
            line_similarity.shingle_hash_at(
                col("words"), col("pos"), min_similarity, offset
            )
            for offset in range(_SHINGLES_PER_ROW)
        ]
        self._arrays = max(math.ceil(num_words / num_passes / _RUNS_PER_ARRAY), 1)
        min_tasks = min(self._arrays, get_shuffle_partitions(lines.sparkSession))
        self._tasks = max(min_tasks, self._arrays // _ARRAYS_PER_TASK)
        sample = _sample_lines(self._lines, id_bound) if sample is None else sample
        shingles = sample.select("words", posexplode("words")).withColumn(
            "run", self._runs[0]
        )
        self._hot_runs = HotKeys(shingles, "run", self._arrays * num_passes).keys

    def sharers(self, pass_index: int) -> DataFrame:
        """Return each list of ``lines`` sharing shingles in a pass, with their count as ``runs``.

        A line is listed once per occurrence of the shingle. Hot shingles are counted per line.
        """
        entries = col("entries")
        line_mask = 2**self._line_bits - 1
        # Fast path: most repeated shingles occur twice, and those can skip the slower lambda.
        pair_ids = array(
            entries[0].bitwiseAND(line_mask), entries[1].bitwiseAND(line_mask)
        )
        all_ids = transform(entries, lambda entry: entry.bitwiseAND(line_mask))
        shared_bucket = array(when(size(entries) == 2, pair_ids).otherwise(all_ids))
        singletons = transform(
            entries, lambda entry: array(entry.bitwiseAND(line_mask))
        )
        is_hot = (size(entries) >= _HOT_BUCKET_THRESHOLD) | (entries[0] < 0)
        return (
            self._repeats(self._cells(self._blocks(pass_index)))
            .select(
                explode(when(is_hot, singletons).otherwise(shared_bucket)).alias(
                    "lines"
                )
            )
            .groupBy("lines")
            .agg(count("*").alias("runs"))
        )

    def _entry(self, offset: int, pass_index: int) -> Column:
        """Return the entry for the shingle at ``pos + offset``, or a sentinel if not in this pass.

        The result is never null, so that Spark sorts primitives instead of boxed objects.
        """
        shingle = col(f"run_{offset}")
        hash_bits = shiftrightunsigned(shingle, self._line_bits + 1)
        hash_bits = when(shingle.isin(self._hot_runs), -1).otherwise(hash_bits)
        entry = shiftleft(hash_bits, self._line_bits).bitwiseOR(zeroifnull("line"))
        in_pass = pmod(get("words", col("pos") + offset), self._passes) == pass_index
        return when(in_pass, entry).otherwise(_EMPTY_SENTINEL)

    def _hash_at(self, index: Column) -> Column:
        return shiftright(get("entries", index), self._line_bits)

    def _blocks(self, pass_index: int) -> DataFrame:
        """Return the sorted ``entries`` of each ``block``. All hot shingles get the hash -1."""
        entries = array(
            *(self._entry(offset, pass_index) for offset in range(_SHINGLES_PER_ROW))
        )
        entries = array_remove(entries, _EMPTY_SENTINEL)
        lines = self._lines.withColumn("block", pmod(xxhash64("line"), self._arrays))
        # Without the second explode, Spark would compute the entries inside the aggregate and copy
        # the whole line into each of its rows.
        return (
            lines.repartition(self._tasks, "block")
            .select("*", posexplode("words"))
            .filter(col("pos") % _SHINGLES_PER_ROW == 0)
            .withColumns(
                {f"run_{offset}": shingle for offset, shingle in enumerate(self._runs)}
            )
            .select("block", explode(array(entries)).alias("entries"))
            .groupBy("block")
            .agg(sort_array(flatten(collect_list("entries"))).alias("entries"))
        )

    def _cells(self, blocks: DataFrame) -> DataFrame:
        """Return the sorted ``entries`` of each cell. A block's hot shingles get their own cell."""
        hashes_per_cell = 2 ** (63 - self._line_bits) // self._arrays + 1

        def find_cell_start(cell: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                is_before = self._hash_at(index + stride - 1) < cell * hashes_per_cell
                return when(is_before, index + stride).otherwise(index)

            return aggregate(lit(_STRIDES), lit(0), advance)

        boundaries = transform(
            sequence(lit(-1), lit(self._arrays).cast("long")), find_cell_start
        )
        length = get("cuts", col("cut") + 1) - col("start")
        return (
            blocks.withColumn("cuts", boundaries)
            .select("*", posexplode_outer("cuts").alias("cut", "start"))
            .filter(length > 0)
            .select(
                when(col("cut") > 0, col("cut")).otherwise(-col("block")).alias("cell"),
                F.slice("entries", col("start") + 1, length).alias("entries"),
            )
            .repartition(self._tasks, "cell")
            .groupBy("cell")
            .agg(sort_array(flatten(collect_list("entries"))).alias("entries"))
        )

    def _repeats(self, cells: DataFrame) -> DataFrame:
        """Return the ``entries`` of each repeated or hot shingle."""
        pos = col("pos")
        shingle_hash = shiftright("col", self._line_bits)

        def differs_at(offset: int) -> Column:
            return ~shingle_hash.eqNullSafe(self._hash_at(pos + offset))

        def has_same_hash(entry: Column) -> Column:
            return shiftright(entry, self._line_bits) == shingle_hash

        lookahead = coalesce(
            *(when(differs_at(offset), offset) for offset in _NEIGHBOUR_RADII),
            size("entries"),
        )
        exact_slice = when(has_same_hash(element_at("ahead", -1)), col("ahead"))
        # The second explode separates the lambda from the preceding steps. Spark then compiles
        # those into one loop over the cell, instead of copying the cell into each row.
        return (
            cells.select("entries", posexplode("entries"))
            .filter(differs_at(-1) & (~differs_at(1) | (shingle_hash < 0)))
            .select(
                "col",
                explode(array(F.slice("entries", pos + 1, lookahead))).alias("ahead"),
            )
            .select(
                exact_slice.otherwise(F.filter("ahead", has_same_hash)).alias("entries")
            )
        )
