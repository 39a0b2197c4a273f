"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some variant is within ceil(r / 2) bit
flips of one and floor(r / 2) of the other. Each fingerprint therefore emits all variants within
half the radius, the variants are shuffled, and colliding fingerprints are verified.

A fingerprint has 2,081 variants at radius 3, so they are shuffled in compressed form. Variants are
partitioned into *cells* by their low bits. All of a fingerprint's variants in one cell share a
single row, which the cell's task expands: 37 rows per fingerprint for 8 bits. Cells use more bits
as the corpus grows, and cells skewed by a large near-duplicate group are split on additional bits.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit, struct, xxhash64
from xxhash import xxh64_digest

from eventmart.llm import workers
from eventmart.llm.columns import document_key, unique_column_name, sanitize_text
from eventmart.llm.groups import UnionFind, with_component_id, with_group
from eventmart.operators.components import connected_components
from eventmart.operators.merge import first_per_key
from eventmart.operators.skew import get_shuffle_partitions
from eventmart.sources import scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
ROWS_PER_CELL = 500_000

_FINGERPRINT_BITS = 64
_SEED = 42
_MIN_CELL_BITS = 8
_MAX_CELL_BITS = 60
_BITS_PER_SPLIT = 8
# Process shingles and variants in blocks of this size so they fit in the CPU cache.
_BLOCK_SIZE = 2**16
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component.
    ``rows_per_cell`` bounds task memory and does not affect the result.

    Texts with no words, including nulls, have fingerprint 0 and are matched normally. Duplicate
    rows are all returned. Rows with a null id are also matched; a group with only null ids has a
    null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    result = scratch.MaterializationSlot()
    with scratch.scope():
        grouped = _assign_groups(docs, shingle_words, max_distance, rows_per_cell)
        labeled = with_component_id(
            grouped.withColumn("doc_id", col("document.doc_id")), "doc_id"
        )
        return result.store(labeled.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    row's values, and only one copy of identical rows is kept.
    """
    result = scratch.MaterializationSlot()
    with scratch.scope():
        grouped = _assign_groups(docs, shingle_words, max_distance, ROWS_PER_CELL)
        canonical_keys = result.store(
            grouped.groupBy("group").agg(F.min("document").alias("document"))
        )
    key = unique_column_name(docs, "document")
    tiebreaker = unique_column_name(docs, "tie")
    keyed = docs.withColumns(
        {key: document_key(), tiebreaker: xxhash64(struct("*").cast("string"))}
    )
    unique_docs = first_per_key(
        keyed.select(key, tiebreaker, struct("*").alias("row")), [key], [tiebreaker]
    )
    deduplicated = unique_docs.join(
        canonical_keys.select(col("document").alias(key)), key, "left_semi"
    )
    return deduplicated.select("row.*").drop(key, tiebreaker)


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and A-Z is lowercased. Text with fewer than ``shingle_words`` words forms a
    single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while block := b"".join(islice(hashes, _BLOCK_SIZE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, rows_per_cell: int
) -> DataFrame:
    """Return the ``document`` key, ``fingerprint`` and ``group`` of each row."""
    if shingle_words < 1 or radius < 0:
        raise ValueError(
            "shingles need a word at least, and the distance cannot be negative"
        )
    hash_batch = partial(_compute_simhash_batch, shingle_words)
    fingerprint = workers.map_values(
        docs.sparkSession, hash_batch, sanitize_text().cast("binary"), "long"
    )
    rows = scratch.materialize(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )
    # Exact duplicates share a fingerprint, so only distinct fingerprints need to be searched.
    fingerprints, metrics = scratch.materialize_with_metrics(
        rows.select("fingerprint").distinct(), size=F.count("*")
    )
    cells = _assign_cells(
        fingerprints, metrics["size"], radius - radius // 2, rows_per_cell
    )
    edges = workers.map_groups(
        cells,
        ["cell_bits", "cell"],
        partial(_find_edges_in_cell, radius),
        "node long, root long",
    )
    return with_group(rows, "fingerprint", connected_components(edges))


def _assign_cells(
    fingerprints: DataFrame, num_fingerprints: int, flips: int, rows_per_cell: int
) -> DataFrame:
    """Return one row per fingerprint and cell in which it has variants."""
    bits = _MIN_CELL_BITS
    while 2 * num_fingerprints * len(_flip_masks(bits, flips)) > rows_per_cell << bits:
        bits += 1
    # Repartition first: the fingerprints fit in a few files, but each one explodes into many rows.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession)
    )
    rows = _split_cells(
        repartitioned.withColumn("cell", lit(0).cast("long")), 0, bits, flips
    )
    finalized = []
    while bits < _MAX_CELL_BITS:
        skewed_cells, metrics = scratch.materialize_with_metrics(
            rows.groupBy("cell").count().filter(col("count") > rows_per_cell),
            cells=F.count("*"),
        )
        if not metrics["cells"]:
            break
        finalized.append(rows.join(skewed_cells, "cell", "left_anti"))
        skewed_rows = scratch.materialize(rows.join(skewed_cells, "cell", "left_semi"))
        new_bits = min(bits + _BITS_PER_SPLIT, _MAX_CELL_BITS)
        rows = _split_cells(skewed_rows, bits, new_bits, flips)
        bits = new_bits
    return reduce(DataFrame.unionByName, finalized, rows)


def _split_cells(rows: DataFrame, bits: int, new_bits: int, flips: int) -> DataFrame:
    """Explode each row into every ``new_bits``-bit subcell reachable with its remaining flips."""
    added_bits_mask = (1 << new_bits) - (1 << bits)
    masks = lit((_flip_masks(new_bits - bits, flips) << bits).astype(np.int64))
    fingerprint = col("fingerprint")
    cell = col("cell").bitwiseOR(
        fingerprint.bitwiseXOR(col("mask")).bitwiseAND(added_bits_mask)
    )
    flipped_bits = fingerprint.bitwiseXOR(col("cell")).bitwiseAND((1 << new_bits) - 1)
    return (
        rows.withColumn("mask", explode(masks))
        .select(lit(new_bits).alias("cell_bits"), cell.alias("cell"), "fingerprint")
        .filter(bit_count(flipped_bits) <= flips)
    )


def _find_edges_in_cell(radius: int, rows: pa.Table) -> pa.Table:
    """Return edges connecting the near-duplicate fingerprints whose variants collide in a cell."""
    cell_bits = rows["cell_bits"][0].as_py()
    cell = rows["cell"][0].as_py()
    nodes = rows["fingerprint"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    union_find = UnionFind(len(nodes))
    for left, right in _iter_colliding_pairs(fingerprints, cell, cell_bits, radius):
        within_radius = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        )
        union_find.join(left[within_radius], right[within_radius])
    roots = nodes[union_find.roots]
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})


def _iter_colliding_pairs(
    fingerprints: np.ndarray, cell: int, cell_bits: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of distinct index pairs whose fingerprints share a variant.

    A fingerprint with a variant in its smaller Hamming ball is within the radius of every other
    fingerprint with that variant. Pairing them all with one such representative therefore gives
    the same connected components as generating all pairs.
    """
    small_balls = list(_iter_variants(fingerprints, cell, cell_bits, radius // 2))
    if not small_balls:
        return
    join_keys, first_indices = np.unique(
        np.concatenate([variants.ravel() for _, variants in small_balls]),
        return_index=True,
    )
    representatives = np.concatenate(
        [indices.repeat(ball.shape[1]) for indices, ball in small_balls]
    )[first_indices]

    # Most variants have no match, so a single-hash Bloom filter lets them skip the binary search.
    slot_bits = len(join_keys).bit_length() + 4
    bloom_filter = np.zeros(1 << slot_bits, bool)
    bloom_filter[_slots(join_keys, slot_bits)] = True
    for indices, variants in _iter_variants(
        fingerprints, cell, cell_bits, radius - radius // 2
    ):
        filter_hits = np.flatnonzero(bloom_filter.take(_slots(variants, slot_bits)))
        probe_keys = variants.take(filter_hits)
        positions = np.searchsorted(join_keys, probe_keys).clip(max=len(join_keys) - 1)
        left = indices[filter_hits // variants.shape[1]]
        right = representatives[positions]
        matched = (join_keys[positions] == probe_keys) & (left != right)
        if matched.any():
            pairs = np.unique(left[matched] * len(fingerprints) + right[matched])
            yield np.divmod(pairs, len(fingerprints))


def _iter_variants(
    fingerprints: np.ndarray, cell: int, cell_bits: int, flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of indices, each with a row of its variants in the cell (cell bits removed)."""
    used_flips = np.bitwise_count((fingerprints ^ cell) & ((1 << cell_bits) - 1))
    for remaining_flips in range(flips + 1):
        masks = _flip_masks(_FINGERPRINT_BITS - cell_bits, remaining_flips)
        indices = np.flatnonzero(used_flips == flips - remaining_flips)
        step = max(1, _BLOCK_SIZE // len(masks))
        for start in range(0, len(indices), step):
            block = indices[start : start + step]
            yield block, (fingerprints[block, None] >> cell_bits) ^ masks


def _slots(variants: np.ndarray, bits: int) -> np.ndarray:
    return ((variants * _HASH_MULTIPLIER) >> (_FINGERPRINT_BITS - bits)).view(np.int64)


@cache
def _flip_masks(bits: int, flips: int) -> np.ndarray:
    """Return all bitmasks of width ``bits`` with at most ``flips`` bits set."""
    combos = (
        positions
        for count in range(flips + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [sum(1 << position for position in positions) for positions in combos],
        np.uint64,
    )
