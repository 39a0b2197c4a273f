import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, split

from eventmart.llm import line_dedup, line_runs, line_similarity, queries
from tests.llm import corpora
from tests.llm.corpora import make_near_duplicate, generate_text
from tests.rows import collect_rows, settings, collect_values
from tests.test_item_scaling import largest_shuffle, spy_on_materialize


def edit_distance(left, right):
    right, offsets = np.array(right), np.arange(len(right) + 1)
    row = offsets
    for mismatches in np.array(left)[:, None] != right:
        row = np.concatenate(
            [row[:1] + 1, np.minimum(row[:-1] + mismatches, row[1:] + 1)]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_dedup(texts, percent=80):
    """Deduplicate lines, keeping the first of each near-duplicate group and any without words."""

    def is_similar(left, right):
        max_edits = max(len(left), len(right)) * (100 - percent) // 100
        is_candidate = left and right and len(set(left) - set(right)) <= max_edits
        return is_candidate and edit_distance(left, right) <= max_edits

    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    tokenized_lines = [
        regex.findall(r"[\p{L}\p{Nd}\p{M}]+", line.lower()) for _, line in lines
    ]
    components = corpora.brute_force_components(tokenized_lines, is_similar)
    retained_lines = [entry for i, entry in enumerate(lines) if components[i] == i]
    return [
        "\n".join(line for doc_id, line in retained_lines if doc_id == i)
        for i in range(len(texts))
    ]


def apply_random_edits(words, rng, edits, vocabulary):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(edits):
        i, (num_deleted, num_inserted) = rng.randint(0, len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[i : i + num_deleted] = rng.choices(vocabulary, k=num_inserted)
    return words


def test_removes_all_lines_at_similarity_threshold(spark):
    # Evenly spaced edits are the worst case: they leave the fewest shingles intact.
    pairs = []
    for length in range(5, 65):
        for edit_type in range(3):
            words = generate_text(10 * length + edit_type, length).split()
            edit_positions = range(length % 5, length, 5)
            replaced = [
                f"new{i}" if i in edit_positions else word
                for i, word in enumerate(words)
            ]
            shorter = [word for i, word in enumerate(words) if i not in edit_positions]
            pairs.append(
                [(words, replaced), (words, shorter), (shorter, words)][edit_type]
            )
    texts = [" ".join(words) for pair in pairs for words in pair]
    deduped_df = line_dedup.drop_repeated_lines(
        corpora.documents(spark, enumerate(texts))
    )
    assert collect_values(deduped_df.filter("text <> ''"), "doc_id") == list(
        range(0, len(texts), 2)
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_short_lines_with_common_prefix_match_brute_force(spark, monkeypatch, percent):
    # Force multiple passes to simulate a large corpus.
    monkeypatch.setattr(line_dedup, "_LINES_PER_PASS", 100)
    rng = random.Random(2)
    vocabulary = generate_text(1, 25).split()
    texts = []
    for _ in range(80):
        prefix = generate_text(2, rng.choice([0, 12])).split()
        words = prefix + rng.choices(vocabulary, k=rng.randint(1, 12))
        texts += [
            " ".join(apply_random_edits(words, rng, edits, vocabulary))
            for edits in (0, 1, 4)
        ]
    docs_df = corpora.documents(spark, enumerate(texts))
    deduped_df = line_dedup.drop_repeated_lines(docs_df, min_similarity=percent / 100)
    assert collect_rows(deduped_df, "doc_id", "text") == list(
        enumerate(brute_force_dedup(texts, percent))
    )


def test_edit_similarity_is_word_level_for_short_and_long_lines(spark):
    short_line = generate_text(1, 10)
    long_line = generate_text(2, 2_000)
    pairs = [
        (short_line, make_near_duplicate(short_line, 1, edits=2), True),
        (short_line, make_near_duplicate(short_line, 1, edits=3), False),
        (long_line, make_near_duplicate(long_line, 1, edits=400), True),
        (long_line, make_near_duplicate(long_line, 1, edits=401), False),
        (long_line, f"{generate_text(3, 500)} {long_line}", True),
        (long_line, f"{generate_text(3, 501)} {long_line}", False),
    ]
    symbol_cols = (
        line_similarity.words_to_symbols(split(name, " ")) for name in ("left", "right")
    )
    result_df = spark.createDataFrame(
        pairs, "left string, right string, expected boolean"
    ).select(line_similarity.are_similar(*symbol_cols, 0.8) == col("expected"))
    assert collect_rows(result_df) == [(True,)] * len(pairs)


def test_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    lines = [generate_text(seed, 12) for seed in range(100)] + [
        "",
        "---",
        "Home | About",
    ] * 20
    for seed, cluster_size in enumerate([150, 30, *[3] * 20], start=200):
        words = generate_text(seed, 50).split()
        # The same words in reverse order are not a duplicate.
        for base in (" ".join(words), " ".join(reversed(words))):
            lines += [
                make_near_duplicate(base, rng.random(), rng.randint(0, 2))
                for _ in range(cluster_size)
            ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]
    data_dir = corpora.write_corpus(
        tmp_path, documents=corpora.make_documents_table(enumerate(texts))
    )

    _, deduped_texts, removed_counts = zip(
        *collect_rows(queries.deduplicate_lines(spark, data_dir))
    )
    assert list(deduped_texts) == brute_force_dedup(texts)
    assert sum(removed_counts) > len(lines) - len(set(lines)) + 50


def test_deduplicates_large_cluster_with_skewed_buckets(spark):
    # Every pair meets the similarity threshold, so only the first line is kept.
    lines = [
        make_near_duplicate(generate_text(1, 100), seed, edits=1 + seed % 10 // 9 * 3)
        for seed in range(2_000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        deduped_df = line_dedup.drop_repeated_lines(
            corpora.documents(spark, enumerate(lines))
        )
    assert collect_values(deduped_df.filter("text <> ''"), "doc_id") == [0]


def test_does_not_shuffle_one_row_per_shingle(spark, monkeypatch):
    lines = [generate_text(seed, 100) for seed in range(200)]
    lines.append(make_near_duplicate(lines[0], 1, edits=20))
    shuffle_sizes = spy_on_materialize(monkeypatch, largest_shuffle)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = line_dedup.drop_repeated_lines(
            corpora.documents(spark, enumerate(lines))
        )
    assert collect_values(deduped_df.filter("text = ''"), "doc_id") == [200]
    assert len(lines) <= max(shuffle_sizes) <= 2 * len(lines)


def words_unfolded(rows):
    """Count the word rows exploded to build shingles while computing the DataFrame ``rows``."""

    def count_exploded_rows(node):
        children = node.children()
        is_explode = "posexplode(words" in node.simpleString(100)
        row_count = node.metrics().apply("numOutputRows").value() if is_explode else 0
        return row_count + sum(
            count_exploded_rows(children.apply(i)) for i in range(children.size())
        )

    plan = rows._jdf.queryExecution().executedPlan()
    if "posexplode(words" not in plan.toString():
        return 0
    plan.execute().count()
    return count_exploded_rows(plan)


def test_additional_passes_do_not_rescan_all_words(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PASS", 100)
    # Pair each line with its shortest possible match, so any split by length separates some pairs.
    texts = []
    for length in sorted({round(5 * 1.05**step) for step in range(100)}):
        for pair_index in range(700 // length):
            words = generate_text(1_000 * length + pair_index, length).split()
            texts += [words, [word for i, word in enumerate(words) if i % 5 != 4]]
    docs_df = corpora.documents(spark, enumerate(map(" ".join, texts)))
    exploded_counts = spy_on_materialize(monkeypatch, words_unfolded)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = line_dedup.drop_repeated_lines(docs_df)
    assert collect_values(deduped_df.filter("text <> ''"), "doc_id") == list(
        range(0, len(texts), 2)
    )
    assert 1 < sum(exploded_counts) / sum(map(len, texts)) < 1.5


def test_deduplicates_equal_length_lines_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PASS", 100)
    lines = [
        make_near_duplicate(generate_text(seed, 20), seed, edits)
        for seed in range(80)
        for edits in (0, 4)
    ]
    deduped_df = line_dedup.drop_repeated_lines(
        corpora.documents(spark, enumerate(lines))
    )
    assert collect_values(deduped_df.filter("text <> ''"), "doc_id") == list(
        range(0, len(lines), 2)
    )


def test_length_filter_prunes_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = line_dedup._SimilarLineSearch._verified

    def spy_verify(search, pairs, lines):
        candidate_counts.append(pairs.distinct().count())
        return original_verify(search, pairs, lines)

    monkeypatch.setattr(line_dedup._SimilarLineSearch, "_verified", spy_verify)
    lines = [generate_text(1, length) for length in (100, 80, 60, 45)]
    deduped_df = line_dedup.drop_repeated_lines(
        corpora.documents(spark, enumerate(lines))
    )
    assert collect_values(deduped_df.filter("text = ''"), "doc_id") == [1]
    assert candidate_counts == [1]


def test_word_repeated_within_line_is_ranked_once(spark, monkeypatch):
    lines = [" ".join([generate_text(seed, 4)] * 500) for seed in range(10)]
    lines.append(make_near_duplicate(lines[0], 1, edits=2))
    shuffle_sizes = spy_on_materialize(monkeypatch, largest_shuffle)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = line_dedup.drop_repeated_lines(
            corpora.documents(spark, enumerate(lines))
        )
    assert collect_values(deduped_df.filter("text = ''"), "doc_id") == [10]
    assert max(shuffle_sizes) <= 10 * len(lines)


def max_rows_collected(rows):
    """Return the largest input row count of any list aggregation while computing ``rows``."""

    def get_output_row_count(node):
        metric = node.metrics().get("numOutputRows")
        return (
            metric.get().value()
            if metric.isDefined()
            else get_output_row_count(node.children().apply(0))
        )

    def get_max_aggregate_input(node):
        children = node.children()
        row_count = (
            get_output_row_count(children.apply(0))
            if node.nodeName() == "ObjectHashAggregate"
            else 0
        )
        return max(
            [
                row_count,
                *(
                    get_max_aggregate_input(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    rows.collect()
    return get_max_aggregate_input(rows._jdf.queryExecution().executedPlan())


def test_shingles_are_aggregated_in_batches(spark):
    # Use two lines of each length so that lines end at every offset within a batch of shingles.
    lengths = range(40, 60)
    lines = [
        list(range(100 * length, 101 * length)) for length in lengths for _ in range(2)
    ]
    num_words = sum(map(len, lines))
    encoded_df = spark.createDataFrame(enumerate(lines), "line long, words array<int>")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        postings_df = line_runs.SharedShingleIndex(
            encoded_df, len(lines), num_words, 1, 0.8
        ).sharers(0)
        assert 0 < max_rows_collected(postings_df) < num_words / 4
    expected = [([2 * i, 2 * i + 1], length) for i, length in enumerate(lengths)]
    assert sorted(map(tuple, postings_df.collect())) == expected


def test_shingles_repeated_within_only_one_line_are_not_ranked(spark, monkeypatch):
    lines = [" ".join([generate_text(seed, 10)] * 30) for seed in range(20)]
    shuffle_sizes = spy_on_materialize(monkeypatch, largest_shuffle)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = line_dedup.drop_repeated_lines(
            corpora.documents(spark, enumerate(lines))
        )
    assert collect_rows(deduped_df, "doc_id", "text") == list(enumerate(lines))
    assert max(shuffle_sizes) <= 2 * len(lines)
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat") == "false"


def test_similarity_with_common_prefix_and_suffix_matches_edit_distance(spark):
    rng, pairs = random.Random(5), []
    for _ in range(500):
        vocabulary = list(range(rng.choice([2, 6, 1_000])))
        prefix, middle, suffix = (
            rng.choices(vocabulary, k=rng.randint(1, 30)) for _ in range(3)
        )
        edited = apply_random_edits(middle, rng, rng.randint(0, 25), vocabulary)
        left = prefix + middle + suffix
        right = prefix + edited[:: rng.choice([1, -1])] + suffix
        is_similar = edit_distance(left, right) <= max(len(left), len(right)) // 5
        pairs.append((left, right, bool(is_similar)))
    pairs_df = spark.createDataFrame(
        pairs, "left array<int>, right array<int>, expected boolean"
    )
    is_similar_col = line_similarity.are_similar_words(col("left"), col("right"), 0.8)
    assert collect_rows(pairs_df.select(is_similar_col == col("expected"))) == [
        (True,)
    ] * len(pairs)


def test_hot_shingles_and_shingles_spanning_cells_are_counted_exactly(
    spark, monkeypatch
):
    # Force many blocks and cells, as in a large corpus. The all-zero shingle would fill several.
    monkeypatch.setattr(line_runs, "_RUNS_PER_ARRAY", 300)
    rng = random.Random(3)
    lines = [[0] * (i % 2 * 12) + rng.choices(range(1, 8), k=20) for i in range(300)]
    lines_by_shingle = defaultdict(list)
    for line_id, words in enumerate(lines):
        for i, word in enumerate(words):
            lines_by_shingle[word % 2, *words[max(i - 2, 0) : i + 2]].append(line_id)
    expected = Counter()
    for line_ids in lines_by_shingle.values():
        expected.update([tuple(line_ids)] if len(line_ids) < 64 else zip(line_ids))

    encoded_df = spark.createDataFrame(enumerate(lines), "line long, words array<int>")
    shingle_index = line_runs.SharedShingleIndex(
        encoded_df, len(lines), sum(map(len, lines)), 2, 0.8
    )
    actual = Counter()
    for line_ids, shingle_count in (
        shingle_index.sharers(0).union(shingle_index.sharers(1)).collect()
    ):
        actual[tuple(line_ids)] += shingle_count
    singletons = Counter(
        tuple(line_ids) for line_ids in lines_by_shingle.values() if len(line_ids) == 1
    )
    assert actual == expected - singletons


def test_edit_distance_bounds_do_not_change_similarity_result(spark):
    rng = random.Random(4)
    vocabulary = list(range(6))
    pairs = []
    for _ in range(500):
        left = rng.choices(vocabulary, k=rng.randint(7, 25))
        right = apply_random_edits(left, rng, rng.randint(0, 6), vocabulary)
        is_similar = edit_distance(left, right) <= max(len(left), len(right)) // 5
        pairs.append((left, right, bool(is_similar)))
    pairs_df = spark.createDataFrame(
        pairs, "left array<int>, right array<int>, expected boolean"
    )
    is_similar_col = line_similarity.are_similar_words(col("left"), col("right"), 0.8)
    assert collect_rows(pairs_df.select(is_similar_col == col("expected"))) == [
        (True,)
    ] * len(pairs)


def test_edge_case_rows_are_preserved(spark):
    long_line = corpora.EDGE_CASE_TEXTS[-1]
    expected_changes = {
        (70, "  ONE!\n\nnew\r\n***\nnew\ntwo, words"): ("\nnew\r\n***", 3),
        (71, "again\n" * 50_000): ("again\n", 49_999),
        (72, f"one more {long_line}"): ("", 1),
        (None, "one"): ("", 1),
    }
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, [*corpora.EDGE_CASE_ROWS, *expected_changes])
    )
    result_df = line_dedup.drop_repeated_lines(docs_df)
    assert Counter(
        collect_rows(result_df, "doc_id", "text", "n_lines_removed")
    ) == Counter(
        (row[0], *expected_changes.get(row, (row[1], 0)))
        for row in [*corpora.EDGE_CASE_ROWS, *expected_changes]
    )
    assert result_df.columns == docs_df.columns
    corpora.assert_columns_preserved(result_df, replaced=["n_lines_removed"])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(line_dedup.drop_repeated_lines(corpora.documents(spark, []))) == []
    )
