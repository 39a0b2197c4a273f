"""Fuzzy deduplication of lines across a corpus, using only DataFrame functions.

1. Lines are normalised, and exact duplicates are collapsed into one row.
2. Each line is assigned to a *bucket* for each of its rarest word shingles. It uses one more
   shingle than the allowed edits can change, so two similar lines always share a bucket (prefix
   filtering, Chaudhuri et al., 2006). Shingles that occur in the same lines share one bucket. The
   pairs in a small bucket are candidates.
3. Lines in hot buckets, such as those of a common passage, are rebucketed in the same way by their
   rarest words, which are more selective.
4. Candidates are verified by edit similarity, and verified pairs form connected components.
5. The first occurrence in each component is kept.

A word's bucket may hold thousands of variants of one line. Each line is first compared with a
neighbour, which connects most of a component. After that, only pairs that still span different
components are compared. The components are identical to those of an all-pairs comparison.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_first,
    element_at,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from eventmart.llm import line_similarity
from eventmart.llm.columns import (
    document_key,
    evaluate_once,
    unique_column_name,
    with_struct_fields,
)
from eventmart.llm.groups import with_group
from eventmart.llm.line_runs import find_candidates_by_band
from eventmart.llm.line_similarity import (
    max_edit_distance,
    has_words,
    to_normalized_words,
)
from eventmart.operators.components import connected_components
from eventmart.operators.skew import HotKeys, join_lookup
from eventmart.sources import scratch
from eventmart.sources.scratch import materialize, materialize_with_metrics

MIN_SIMILARITY = 0.8

# The shingles of a large corpus are counted in several passes to reduce peak disk usage.
_LINES_PER_PASS = 750_000
_MAX_PASSES = 4

# The number of low bits that ``monotonically_increasing_id`` uses for a partition's row index.
_ROW_BITS = 33

# The large tables hold hashes and line ids, for which dictionary encoding is costly and saves
# little. Small pages let a scan skip the line sizes that it does not need.
_PARQUET_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "2000",
}


def drop_repeated_lines(
    docs: DataFrame, *, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add ``n_lines_removed``, keeping every row.

    Texts are split on line feeds. Lines are compared as sequences of lowercase words, and match
    when their word-level edit similarity is at least ``min_similarity``. In each connected
    component, the first line in the document with the smallest id is kept verbatim.

    Lines without a letter or digit are always kept. Null and empty texts are unchanged, and a
    document that loses all its lines gets an empty string. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result. Other columns pass through, and an empty input returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 up to 1")
    result_slot = scratch.MaterializationSlot()
    with scratch.scope(), scratch.eager_shuffle_cleanup(docs.sparkSession):
        lines, id_bound = _assign_line_ids(_get_distinct_lines(docs, min_similarity))
        components = _SimilarLineSearch(min_similarity).components(lines, id_bound)
        retained_lines = result_slot.store(
            _get_first_occurrences(lines, components)
            .groupBy("first.document")
            .agg(collect_list("first.number").alias("numbers"))
        )
    key_col = unique_column_name(docs, "document")
    numbers_col = unique_column_name(docs, "numbers")
    joined = docs.join(
        _with_hash_join_hint(retained_lines.toDF(key_col, numbers_col)),
        document_key() == col(key_col),
        "left",
    )
    return with_struct_fields(joined, _rebuild_text(col(numbers_col))).drop(
        key_col, numbers_col
    )


def _lines() -> Column:
    return split("text", "\n")


def _materialize(rows: DataFrame) -> DataFrame:
    return scratch.MaterializationSlot(_PARQUET_WRITE_OPTIONS).store(rows)


def _with_hash_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow, unique-key lookup to avoid sorting the larger side."""
    return lookup.hint("shuffle_hash")


def _needs_fuzzy_match(size: Column, min_similarity: float) -> Column:
    """Return whether a line of ``size`` words can be similar to a non-identical line."""
    return max_edit_distance(size + 1, min_similarity) > 0


def _get_distinct_lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return each distinct normalised line's encoded ``words``, ``size`` and ``first`` position."""
    position = struct(document_key(col("text_hash")).alias("document"), "number")
    words = to_normalized_words(col("written"))
    # Hashing the words themselves distinguishes short lines even when their word codes collide.
    # Longer lines are compared by their codes anyway.
    is_long = _needs_fuzzy_match(F.size("words"), min_similarity)
    line_hash = when(is_long, xxhash64("words")).otherwise(xxhash64(words))
    # The aggregation sorts by this key first, which leaves each partition ordered by size.
    sort_key = shiftleft(F.size("words").cast("long"), 32) + F.hash("wording")
    return (
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select("doc_id", "text_hash", posexplode(_lines()).alias("number", "written"))
        .filter(has_words(col("written")))
        .withColumn("words", line_similarity.encode_words(words))
        .select(line_hash.alias("wording"), "words", position.alias("place"))
        .groupBy(sort_key, "wording", "words")
        .agg(F.min("place").alias("first"))
        .select("words", F.size("words").alias("size"), "first")
    )


def _assign_line_ids(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the lines materialised with compact ``line`` ids, and the ids' exclusive bound."""
    partition_id = shiftright("line", _ROW_BITS)
    row_index = col("line") % 2**_ROW_BITS
    with scratch.legacy_parquet_format(lines.sparkSession):
        lines, metrics = scratch.MaterializationSlot(
            _PARQUET_WRITE_OPTIONS
        ).store_measured(
            lines.withColumn("line", monotonically_increasing_id()),
            partitions=zeroifnull(F.max(partition_id)) + 1,
            longest=zeroifnull(F.max(row_index)) + 1,
        )
    # Joins add no null filter for a non-nullable key, so they can reuse one shuffle.
    lines = lines.withColumn(
        "line", zeroifnull(partition_id * metrics["longest"] + row_index)
    )
    return lines, metrics["partitions"] * metrics["longest"]


def _get_first_occurrences(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return each component's ``first`` position. Most are singletons and skip the aggregation."""
    members = components.union(
        components.select("root").distinct().select("root", "root")
    )
    members = _with_hash_join_hint(members.toDF("line", "group"))
    first_per_group = (
        lines.join(members, "line").groupBy("group").agg(F.min("first")).drop("group")
    )
    return (
        lines.join(members, "line", "left_anti").select("first").union(first_per_group)
    )


@dataclass(frozen=True)
class _SimilarLineSearch:
    """Finds the connected components of similar lines.

    Every table that is joined on a hot bucket or line is materialised first, so that adaptive
    query execution can split the skewed key.
    """

    min_similarity: float

    def components(self, lines: DataFrame, id_bound: int) -> DataFrame:
        """Return the component root of each line, excluding the roots themselves."""
        shingle_buckets, metrics = self._rarest_runs(lines, id_bound)
        candidate_ids = shingle_buckets.groupBy("line").agg(
            F.max(isnull("bucket")).alias("crowded")
        )
        candidates = _materialize(
            lines.select("line", "words").join(
                _with_hash_join_hint(candidate_ids), "line"
            )
        )
        size_cols = "this.size", "other.size"
        pairs = (
            shingle_buckets.alias("this")
            .join(shingle_buckets.alias("other"), "bucket")
            .filter(col("this.line") > col("other.line"))
            .filter(
                least("this.rest", "other.rest") >= greatest("this.kept", "other.kept")
            )
            .filter(self._is_enough(least(*size_cols), greatest(*size_cols)))
            .select("this.line", col("other.line").alias("partner"))
        )
        if not metrics["crowded"]:
            return connected_components(self._verified(pairs, candidates))

        hot_lines = materialize(candidates.filter("crowded"))
        word_buckets = materialize(self._rarest_words(hot_lines))
        pairs = pairs.union(self._neighbours(word_buckets))
        components = connected_components(self._verified(pairs, candidates))
        grouped = materialize(with_group(word_buckets, "line", components))
        cross_edges, metrics = materialize_with_metrics(
            self._verified(self._pairs_across_groups(grouped), hot_lines),
            size=count("*"),
        )
        return (
            connected_components(components.union(cross_edges))
            if metrics["size"]
            else components
        )

    def _rarest_runs(
        self, lines: DataFrame, id_bound: int
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return a ``bucket`` for each shingle that could be the rarest shared with a similar line.

        ``rest`` counts that shingle and all more frequent ones. It must be at least ``kept``, the
        minimum number of shingles that the allowed edits preserve. Hot buckets are null, and the
        metrics count them as ``crowded``. They all rank equally, since their lines are rebucketed
        by word instead. Each size band is ranked separately.
        """
        lines = lines.filter(_needs_fuzzy_match(col("size"), self.min_similarity))
        min_shared = line_similarity.min_shared_shingles(
            col("size"), self.min_similarity
        )
        num_passes = min(1 + id_bound // _LINES_PER_PASS, _MAX_PASSES)
        is_small_bucket = F.size("lines") > 1
        # A shingle that repeats only within one line is effectively unique. ``lines`` is sorted.
        is_single_line = is_small_bucket & (
            element_at("lines", 1) == element_at("lines", -1)
        )
        band_window = Window.partitionBy("line", "band")
        frequency_window = band_window.orderBy(desc_nulls_first("count"), "bucket")
        result_slot = scratch.MaterializationSlot(_PARQUET_WRITE_OPTIONS)
        with scratch.scope():
            pass_results = map(
                _materialize,
                find_candidates_by_band(
                    lines, id_bound, num_passes, self.min_similarity
                ),
            )
            return result_slot.store_measured(
                reduce(DataFrame.union, pass_results)
                .filter(~is_single_line)
                .withColumn("count", when(is_small_bucket, F.size("lines")))
                .withColumn("bucket", when(is_small_bucket, xxhash64("band", "lines")))
                .select(
                    explode("lines").alias("line"), "band", "count", "bucket", "runs"
                )
                .repartition("line")
                .select(
                    "line", "bucket", F.sum("runs").over(frequency_window).alias("rest")
                )
                .join(lines.select("line", "size", min_shared.alias("kept")), "line")
                .filter(col("rest") >= col("kept"))
                .distinct(),
                crowded=count_if(isnull("bucket")),
            )

    def _rarest_words(self, lines: DataFrame) -> DataFrame:
        """Return a ``bucket`` for each word that could be the rarest shared with a similar line.

        ``rest`` counts that word and all more frequent ones, an upper bound on the pair's overlap.
        """
        words = materialize(
            lines.select(
                "line", F.size("words").alias("size"), explode("words").alias("bucket")
            )
            .groupBy("line", "size", "bucket")
            .agg(count("*").alias("times"))
        )
        word_counts = words.groupBy("bucket").agg(F.sum("times").alias("count"))
        frequency_window = Window.partitionBy("line").orderBy(desc("count"), "bucket")
        return (
            join_lookup(words, word_counts, "bucket", spread_by="line")
            .select(
                "line",
                "size",
                "bucket",
                F.sum("times").over(frequency_window).alias("rest"),
            )
            .filter(self._is_enough(col("rest"), col("size")))
            .distinct()
        )

    def _neighbours(self, word_buckets: DataFrame) -> DataFrame:
        """Pair each line with the previous line in each of its buckets."""
        hot_keys = HotKeys(word_buckets, "bucket")
        bucket_window = Window.partitionBy(*hot_keys.join_keys).orderBy("size", "line")
        return (
            hot_keys.salt(
                word_buckets.withColumn("draw", xxhash64("line", "bucket")),
                spread_by="draw",
            )
            .withColumn("this", struct("line", "size", "rest"))
            .withColumn("other", lag("this").over(bucket_window))
            .filter(self._may_link())
            .select("line", col("other.line").alias("partner"))
        )

    def _pairs_across_groups(self, grouped: DataFrame) -> DataFrame:
        """Return the candidate pairs whose lines share a bucket but are still in different groups.

        Each has a line outside the bucket's largest group, so only those lines drive the join.
        """
        largest_groups = materialize(
            grouped.groupBy("bucket", "group")
            .count()
            .groupBy("bucket")
            .agg(max_by("group", "count").alias("largest"), count("*").alias("groups"))
            .filter(col("groups") > 1)
        )
        minority_lines = materialize(
            grouped.join(largest_groups, "bucket").filter(
                col("group") != col("largest")
            )
        )
        other_group = col("other.group")
        should_compare = (other_group == col("this.largest")) | (
            other_group < col("this.group")
        )
        return (
            minority_lines.alias("this")
            .join(grouped.alias("other"), "bucket")
            .filter(should_compare & self._may_link())
            .select("this.line", col("other.line").alias("partner"))
        )

    def _verified(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the distinct (``line``, ``partner``) pairs that meet the similarity threshold."""
        words = lines.select(col("line").alias("number"), "words")
        left = col("left.words")
        right = col("right.words")
        return (
            pairs.distinct()
            .join(words.alias("left"), col("line") == col("left.number"))
            .join(words.alias("right"), col("partner") == col("right.number"))
            .filter(line_similarity.are_similar_words(left, right, self.min_similarity))
            .select("line", "partner")
        )

    def _may_link(self) -> Column:
        return self._is_enough(
            least("this.rest", "other.rest"), greatest("this.size", "other.size")
        )

    def _is_enough(self, overlap: Column, size: Column) -> Column:
        return size - overlap <= max_edit_distance(size, self.min_similarity)


def _rebuild_text(retained_indices: Column) -> Column:
    """Rebuild ``text`` from its retained and wordless lines, and compute ``n_lines_removed``."""

    def rebuild(lines: Column) -> Column:
        wordless_indices = transform(lines, lambda line, i: when(~has_words(line), i))
        indices = concat(
            coalesce(retained_indices, array()), F.filter(wordless_indices, isnotnull)
        )
        return evaluate_once(
            sort_array(indices),
            lambda sorted_indices: struct(
                array_join(transform(sorted_indices, lambda i: lines[i]), "\n").alias(
                    "text"
                ),
                zeroifnull(F.size(lines) - F.size(sorted_indices))
                .cast("long")
                .alias("n_lines_removed"),
            ),
        )

    return evaluate_once(_lines(), rebuild)
