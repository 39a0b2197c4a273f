"""Near-duplicate detection for embeddings using randomised-rotation binary codes.

1. Identical vectors are deduplicated into one *node*, with its codes and correction factors.
2. LSH bands of code bits assign nodes to buckets, so only nodes with similar codes are compared.
   Bit and band counts grow with the node count, which keeps bucket size and recall constant.
3. Within each bucket, estimates and confidence bounds from the codes alone prune nearly all pairs.
4. Full vectors are joined back only for the remaining candidate pairs, which are verified exactly.

An oversized bucket is split into tiles of bounded size. The skew usually comes from one group of
near-duplicates; those within half the threshold angle of a pivot form a *clique*. By the triangle
inequality all pairs in a clique are linked, so they are counted without being compared.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from eventmart.llm import binary_codes, embedding_tiles, workers
from eventmart.llm.columns import with_struct_fields
from eventmart.llm.embedding_tiles import TileSearch
from eventmart.llm.groups import with_component_id, with_group
from eventmart.operators.components import connected_components
from eventmart.sources import scratch
from eventmart.sources.scratch import materialize, materialize_with_metrics

COSINE_THRESHOLD = 0.9
MISS_RATE = 1e-4
CONFIDENCE_Z_SCORE = 5.0
CHUNK_ROWS = 512
# A large table needs hundreds of bands, so process them in batches of this size to cap disk usage.
BANDS_PER_JOB = 40

_BUCKET_KEYS = ["dimensions", "band", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "left_chunk", "right_chunk"]
# Safety margin so that rounding error cannot add a vector to a clique.
_CLIQUE_MARGIN = 1e-9


def find_near_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_rate: float = MISS_RATE,
    deviations: float = CONFIDENCE_Z_SCORE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``; there are
    no false positives. LSH misses a pair exactly at the threshold with probability at most
    ``miss_rate``, and closer pairs far less often. ``component_id`` is the smallest id in the
    connected component, and rows with that id are kept. Tiles have at most about twice
    ``chunk_rows`` rows.

    Vectors that are null, empty or zero, or contain a null, NaN or infinity, are never linked, nor
    are vectors of different dimensions. Each row counts as a vector, so duplicate rows link to each
    other and get the same result. Rows with a null id are linked too, but ``component_id`` is null
    only if the group has no other ids. Other columns are ignored, and empty input produces no rows.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    spark = embeddings.sparkSession
    vectors = embeddings.select(
        "vec_id", _valid_vector_or_null(col("embedding")).alias("vector")
    )
    result_slot = scratch.MaterializationSlot()
    with scratch.scope(), scratch.eager_shuffle_cleanup(spark):
        distinct_vectors = (
            vectors.dropna(subset="vector")
            .groupBy("vector")
            .agg(count("*").alias("copies"))
        )
        codes = workers.map_values(
            spark, embedding_tiles.codes_of, col("vector"), embedding_tiles.CODES_SCHEMA
        )
        nodes, metrics = materialize_with_metrics(
            with_struct_fields(distinct_vectors, codes).withColumns(
                {"node": monotonically_increasing_id(), "dimensions": size("vector")}
            ),
            size=count("*"),
        )
        band_bits = (2 * metrics["size"] // chunk_rows).bit_length()
        masks = binary_codes.build_band_masks(band_bits, threshold, miss_rate)
        linked_nodes = _find_linked_nodes(
            nodes, TileSearch(threshold, deviations, masks), chunk_rows
        )

        grouped = materialize(
            vectors.join(materialize(linked_nodes), "vector", "left").drop("vector")
        )
        return result_slot.store(
            with_component_id(grouped, "vec_id").select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                "component_id",
                col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
            )
        )


def _valid_vector_or_null(vector: Column) -> Column:
    """Return the vector if it is finite and non-zero, otherwise null."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _find_linked_nodes(
    nodes: DataFrame, search: TileSearch, chunk_rows: int
) -> DataFrame:
    """Return ``vector``, ``n_links`` and ``group`` for nodes with links or exact duplicates."""
    crowded = materialize(
        _assign_lsh_buckets(nodes, search)
        .groupBy(*_BUCKET_KEYS)
        .agg(count("*").alias("size"), min_by("node", xxhash64("node")).alias("pivot"))
        .filter(col("size") > chunk_rows)
    )
    cliques = materialize(_find_cliques(nodes, crowded, search))
    node_codes = nodes.drop("vector", "copies").join(
        cliques.drop("copies"), "node", "left"
    )
    bucketed = _assign_lsh_buckets(
        node_codes.withColumn("clique", coalesce("clique", "node")), search
    )
    tiles = _assign_tiles(bucketed, crowded, chunk_rows)
    batches = (
        tiles.filter(col("band").between(first_band, first_band + BANDS_PER_JOB - 1))
        for first_band in range(0, len(search.masks), BANDS_PER_JOB)
    )
    edges = reduce(
        DataFrame.union,
        (materialize(_find_edges(batch, nodes, search)) for batch in batches),
    )

    components = connected_components(
        edges.select("node", "root").union(cliques.select("node", "clique"))
    )
    clique_sizes = materialize(
        cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    )
    link_counts = (
        edges.select("node", "n_links")
        .union(
            cliques.join(clique_sizes, "clique").select(
                "node", col("size") - col("copies")
            )
        )
        .union(nodes.filter(col("copies") > 1).select("node", col("copies") - 1))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    grouped = with_group(link_counts, "node", components)
    return nodes.join(grouped, "node").select("vector", "n_links", "group")


def _find_edges(tiles: DataFrame, nodes: DataFrame, search: TileSearch) -> DataFrame:
    """Prune each tile using its codes, then verify the remaining candidates on the full vectors."""
    candidates = workers.map_groups(
        tiles, _TILE_KEYS, search.undecided_rows, tiles.schema.simpleString()
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "vector", "copies"), "node"
    )
    return workers.map_groups(
        candidate_vectors, _TILE_KEYS, search.links, embedding_tiles.EDGES_SCHEMA
    )


def _assign_lsh_buckets(nodes: DataFrame, search: TileSearch) -> DataFrame:
    """Explode nodes to one row per ``band``, hashing the masked code into a ``bucket``."""
    masks = array(*map(lit, search.masks))
    word_indices = range(search.masks.shape[1])
    bucket = xxhash64(
        *(col("left_code")[i].bitwiseAND(col("mask")[i]) for i in word_indices)
    )
    exploded = nodes.select("*", posexplode(masks).alias("band", "mask"))
    return exploded.withColumn("bucket", bucket).drop("mask")


def _find_cliques(
    nodes: DataFrame, crowded: DataFrame, search: TileSearch
) -> DataFrame:
    """Find the nodes within half the threshold angle of an oversized bucket's pivot.

    Each node picks its lowest-hash pivot, so a near-duplicate group usually forms one ``clique``.
    """

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    squared_norms = [dot(name, name) for name in ("vector", "centre")]
    # Vectors whose norms could overflow or underflow here are left to the tile search.
    is_safe = squared_norms[0].between(1e-100, 1e100) & squared_norms[1].between(
        1e-100, 1e100
    )
    min_cosine = math.sqrt((1 + search.threshold) / 2) + _CLIQUE_MARGIN
    return (
        _assign_lsh_buckets(nodes, search)
        .join(crowded, _BUCKET_KEYS)
        .select("node", "pivot")
        .distinct()
        .join(nodes.select("node", "vector", "copies"), "node")
        .join(nodes.select("node", "vector").toDF("pivot", "centre"), "pivot")
        .filter(
            is_safe
            & (
                dot("vector", "centre")
                >= min_cosine * sqrt(squared_norms[0] * squared_norms[1])
            )
        )
        .groupBy("node", "copies")
        .agg(min_by("pivot", xxhash64("pivot")).alias("clique"))
    )


def _assign_tiles(
    bucketed: DataFrame, crowded: DataFrame, chunk_rows: int
) -> DataFrame:
    """Hash each bucket's rows into chunks and replicate them for each chunk they are compared with.

    The largest clique of an oversized bucket gets dedicated chunks, which need no comparison with
    each other. A bucket that is not oversized is a single chunk.
    """
    layouts = materialize(
        bucketed.join(crowded, _BUCKET_KEYS, "left_semi")
        .groupBy(*_BUCKET_KEYS, "clique")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            max_by("clique", "count").alias("largest"),
            ceil(F.max("count") / chunk_rows).alias("clique_chunks"),
            ceil((F.sum("count") - F.max("count")) / chunk_rows).alias("mixed_chunks"),
        )
    )
    in_largest_clique = col("clique") == col("largest")
    mixed_chunks = coalesce("mixed_chunks", lit(1))
    clique_chunks = zeroifnull("clique_chunks")
    row_hash = xxhash64("node", "band")
    chunk = when(
        in_largest_clique, mixed_chunks + pmod(row_hash, clique_chunks)
    ).otherwise(pmod(row_hash, mixed_chunks))
    num_replicas = when(in_largest_clique, mixed_chunks).otherwise(
        mixed_chunks + clique_chunks
    )
    return (
        bucketed.join(layouts, _BUCKET_KEYS, "left")
        .filter(num_replicas > 0)
        .withColumn("partner", explode(sequence(lit(0), num_replicas - 1)))
        .select(
            *bucketed.columns,
            chunk.alias("chunk"),
            least(chunk, "partner").alias("left_chunk"),
            greatest(chunk, "partner").alias("right_chunk"),
        )
    )
