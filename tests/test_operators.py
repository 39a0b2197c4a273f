"""Test the generic operators against brute-force Python implementations on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventmart.errors import ConstraintError
from eventmart.operators import bloom, constraints, merge
from eventmart.operators.asof import join_as_of
from eventmart.operators.components import connected_components
from eventmart.operators.cooccurrence import count_cooccurrences
from eventmart.operators.ordered import (
    add_previous_value,
    add_row_numbers,
    add_preceding_sum,
)
from eventmart.operators.sessions import merge_sessions, sessionize
from eventmart.operators.skew import HotKeys
from tests.rows import make_ts, count_values, create_df, collect_rows, collect_values

STEP_COLUMNS = {"key": "bigint", "time": "bigint", "id": "bigint", "value": "bigint"}
VERSIONED_COLUMNS = {"id": "bigint", "pos": "bigint", "value": "string"}
PAIR_COLUMNS = {"left": "bigint", "right": "bigint"}
EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


@pytest.fixture(scope="module")
def steps():
    """Return rows with a hot key, a null key, many tied times and mostly null values."""
    rng = random.Random(0)
    return [
        (
            rng.choice([5, 5, 5, None, rng.randrange(40)]),
            rng.choice([0, rng.randrange(-50, 50)]),
            row_id,
            rng.choice([*[None] * 20, rng.randrange(-9, 9)]),
        )
        for row_id in range(1500)
    ]


def group_by_key(steps):
    sorted_rows = sorted(steps, key=lambda row: (str(row[0]), row[1], row[2]))
    return [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("slices", [1, 3, 200])
def test_preceding_sum_is_independent_of_slice_count(spark, steps, slices):
    df = create_df(spark, STEP_COLUMNS, steps)
    result = add_preceding_sum(
        df, ["key"], ["time", "id"], col("value"), "total", slices
    )
    expected = [
        (row[2], sum(prev_row[3] or 0 for prev_row in group[:index]))
        for group in group_by_key(steps)
        for index, row in enumerate(group)
    ]
    assert collect_rows(result, "id", "total") == sorted(expected)


@pytest.mark.parametrize("slices", [1, 3, 200])
def test_previous_value_is_forward_filled_across_all_null_slices(spark, steps, slices):
    df = create_df(spark, STEP_COLUMNS, steps)
    result = add_previous_value(
        df, ["key"], ["time", "id"], col("value"), "last", slices
    )
    expected = {}
    for group in group_by_key(steps):
        last_value = None
        for _, _, row_id, value in group:
            expected[row_id] = last_value
            last_value = last_value if value is None else value
    assert dict(collect_rows(result, "id", "last")) == expected


@pytest.mark.parametrize("slices", [1, 40])
def test_global_row_numbers_are_consecutive(spark, steps, slices):
    result = add_row_numbers(
        create_df(spark, STEP_COLUMNS, steps), [], ["time", "id"], "no", 2**40, slices
    )
    sorted_rows = sorted((time, row_id) for _, time, row_id, _ in steps)
    assert collect_rows(result, "no", "time", "id") == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=2**40)
    ]


def test_slice_boundaries_can_fall_in_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 10, 1) + timedelta(seconds=10 * step) for step in range(1200)
    ]
    df = create_df(spark, {"time": "timestamp_ntz"}, [(ts,) for ts in timestamps])
    numbered_df = add_row_numbers(df, [], ["time"], "no", first=0, slices=20)
    assert collect_rows(numbered_df, "no", "time") == list(enumerate(timestamps))


def test_as_of_join_matches_latest_version_at_or_before_row_time(spark, steps):
    versions = {(key, time): value for key, time, _, value in steps[::7]} | {
        (5, None): 1
    }
    result = join_as_of(
        create_df(spark, STEP_COLUMNS, steps).drop("value"),
        create_df(
            spark,
            {"key": "bigint", "time": "bigint", "since": "bigint", "value": "bigint"},
            [(key, time, time, value) for (key, time), value in versions.items()],
        ),
        ["key"],
        "time",
        "id",
        slices=30,
    )
    expected = []
    for key, time, row_id, _ in steps:
        candidate_times = [
            t for k, t in versions if None not in (k, t) and k == key and t <= time
        ]
        valid_from = max(candidate_times, default=None)
        expected.append(
            (row_id, valid_from, versions[key, valid_from] if candidate_times else None)
        )
    assert collect_rows(result, "id", "since", "value") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, steps, how):
    df = create_df(spark, STEP_COLUMNS, steps)
    lookup_df = create_df(
        spark, {"key": "bigint", "name": "string"}, [(k, f"#{k}") for k in range(3, 30)]
    )
    salted_df = HotKeys(df, "key", pieces=20).join(
        df, lookup_df, spread_by="id", how=how
    )
    assert collect_rows(salted_df) == collect_rows(df.join(lookup_df, "key", how))


def test_upsert_replaces_entire_row_with_latest_per_key(spark):
    target_df = create_df(spark, VERSIONED_COLUMNS, [(1, 9, "old"), (2, 9, "kept")])
    batch_df = create_df(
        spark,
        VERSIONED_COLUMNS,
        [(1, 2, None), (1, 1, "first"), (3, 1, "new"), (3, 1, "new")],
    )
    merged_df = merge.upsert(target_df, batch_df, ["id"], last_by=["pos"])
    assert collect_rows(merged_df, "id", "value") == [
        (1, None),
        (2, "kept"),
        (3, "new"),
    ]


@pytest.mark.parametrize(
    "broadcast_ids", [0, merge.MAX_BROADCAST_IDS], ids=["as_sets", "broadcast"]
)
@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    stored=st.sets(st.sampled_from(EXTREME_IDS) | st.integers(-70, 70)),
    delivered=st.lists(st.sampled_from(EXTREME_IDS) | st.integers(-70, 70)),
)
def test_find_new_rows_keeps_first_row_per_new_id(
    spark, broadcast_ids, stored, delivered
):
    batch_df = create_df(
        spark,
        VERSIONED_COLUMNS,
        [(key, pos, "new") for pos, key in enumerate(delivered)],
    )
    target_df = create_df(spark, VERSIONED_COLUMNS, [(key, 0, "old") for key in stored])
    result = merge.find_new_rows(batch_df, target_df, "id", ["pos"], broadcast_ids)
    expected = [(key, delivered.index(key)) for key in sorted(set(delivered) - stored)]
    assert collect_rows(result, "id", "pos") == expected


@pytest.mark.parametrize("size", [1_000, merge.MAX_BROADCAST_IDS + 100])
def test_find_new_rows_rejects_null_id_at_any_batch_size(spark, size):
    batch_df = spark.range(size).selectExpr("nullif(id, 5) AS id")
    with pytest.raises(ConstraintError, match="id is null in 1 rows"):
        merge.find_new_rows(batch_df, spark.range(1), "id")


@pytest.mark.parametrize("known", [[], EXTREME_IDS[1:-1], EXTREME_IDS])
def test_id_bitmaps_are_exact_at_word_boundaries(spark, known):
    batch_df = create_df(spark, {"id": "bigint"}, [(key,) for key in EXTREME_IDS])
    target_df = create_df(spark, {"id": "bigint"}, [(key,) for key in known])
    result = merge.find_new_rows(batch_df, target_df, "id", broadcast_ids=0)
    assert collect_values(result, "id") == [
        key for key in EXTREME_IDS if key not in known
    ]


@pytest.mark.parametrize("extra", [None, -(2**63), -1, 2**63 - 1])
def test_enforce_key_detects_single_null_or_duplicate(spark, extra):
    keys = [(key,) for key in {*EXTREME_IDS, *range(-200, 200)}]
    constraints.enforce_key(create_df(spark, {"id": "bigint"}, keys), "id", "things")
    with pytest.raises(ConstraintError, match=rf"things.*\[{extra}\]"):
        constraints.enforce_key(
            create_df(spark, {"id": "bigint"}, [*keys, (extra,)]), "id", "things"
        )


def test_session_continues_when_gap_equals_timeout(spark):
    timestamps = [
        make_ts(minutes=1),
        make_ts(minutes=1),
        make_ts(minutes=31),
        make_ts(minutes=61, microseconds=1),
    ]
    df = create_df(
        spark,
        {"key": "bigint", "time": "timestamp_ntz"},
        [(1, ts) for ts in timestamps],
    )
    sessions_df = sessionize(
        df, "key", "time", timedelta(minutes=30), {"rows": F.count("*")}
    )
    first, _, third, last = timestamps
    assert collect_rows(sessions_df) == [(1, 1, first, third, 3), (1, 2, last, last, 1)]


def test_nested_interval_does_not_end_session(spark):
    columns = {
        "key": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
    }
    hour_ranges = [(0, 10), (0, 1), (2, 3), (10.5, 11), (12, 12)]
    intervals_df = create_df(
        spark,
        columns,
        [(1, make_ts(hours=start), make_ts(hours=end)) for start, end in hour_ranges],
    )
    merged_df = merge_sessions(intervals_df, "key", timedelta(minutes=30))
    assert collect_rows(merged_df) == [
        (1, 1, make_ts(), make_ts(hours=11)),
        (1, 2, make_ts(hours=12), make_ts(hours=12)),
    ]


@pytest.mark.parametrize("edges_per_task", [0, 10_000], ids=["shuffled", "in_one_task"])
def test_connected_components_on_chain_star_and_cycle_graphs(spark, edges_per_task):
    rng = random.Random(0)
    chain_nodes = rng.sample(range(-500, 500), 300)
    star_edges = [(2**62, leaf) for leaf in range(1000, 2000)]
    cycle_edges = [(600, 601), (601, 602), (602, 600), (601, 600), (700, 700)]
    edges_df = create_df(
        spark,
        PAIR_COLUMNS,
        [*zip(chain_nodes, chain_nodes[1:], strict=False), *star_edges, *cycle_edges],
    )
    components = [chain_nodes, [2**62, *range(1000, 2000)], [600, 601, 602]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert collect_rows(connected_components(edges_df, edges_per_task)) == sorted(
        expected
    )


@pytest.mark.parametrize("block_members", [1, 7, 256])
def test_cooccurrence_counts_are_independent_of_block_size(spark, block_members):
    rng = random.Random(0)
    groups = defaultdict(set, {-1: set(range(60))})
    for _ in range(700):
        groups[rng.randrange(200)].add(rng.randrange(-5, 70))
    df = create_df(
        spark,
        PAIR_COLUMNS,
        [(group, member) for group in groups for member in groups[group]],
    )
    pair_counts = Counter(
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    )
    result = count_cooccurrences(df, "left", "right", block_members)
    member_counts = Counter(member for members in groups.values() for member in members)
    expected = [
        (a, b, count, member_counts[a], member_counts[b])
        for (a, b), count in pair_counts.items()
    ]
    assert collect_rows(result) == sorted(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_blocks = bloom.required_blocks(40_000)
    partial_filter = bloom.build(spark.range(-20_000, 0), "id", num_blocks)
    bloom_filter = bloom.build(
        spark.range(20_000), "id", num_blocks, earlier=partial_filter
    )
    present_df = bloom.probe(
        spark.range(-20_000, 20_000), "id", bloom_filter, num_blocks, "maybe"
    )
    absent_df = bloom.probe(
        spark.range(20_000, 60_000), "id", bloom_filter, num_blocks, "maybe"
    )
    assert count_values(present_df, "maybe") == {True: 40_000}
    assert count_values(absent_df, "maybe")[True] < 0.003 * 40_000
