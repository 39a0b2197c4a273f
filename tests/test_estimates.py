"""Test analyses that have no SQL reference query against exact brute-force results."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from eventmart import Warehouse
from eventmart.analytics import mart, queries, sketches, users
from eventmart.plans.queries import approx_known_event_filter
from eventmart.tables import DIM_USERS, FACT_EVENTS
from tests.comparison import fetch_sql_rows
from tests.rows import make_ts, create_df, collect_rows, store, collect_values


def test_active_users_are_estimated_within_five_percent(spark, any_data):
    periods_sql = """
        SELECT 'day' AS grain, event_ts::DATE AS start, user_id FROM fact_events
        UNION ALL SELECT 'month', date_trunc('month', event_ts)::DATE, user_id FROM fact_events
        UNION ALL SELECT 'all', min(event_ts::DATE) OVER (), user_id FROM fact_events"""
    exact = fetch_sql_rows(
        any_data,
        f"SELECT grain, start, count(*), count(DISTINCT user_id) FROM ({periods_sql}) GROUP BY ALL",
    )
    estimated = collect_rows(queries.approx_active_users(spark, any_data))
    for (*period, estimate), (*expected, exact_users) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert period == expected
        assert estimate == pytest.approx(exact_users, rel=0.05, abs=2)


def test_saturated_sketches_stay_small_and_ignore_duplicates_and_row_order(
    spark, warehouse
):
    def estimate_user_counts(ids_df):
        facts_df = ids_df.selectExpr(
            "id AS event_id",
            "id AS user_id",
            "'view' AS event_type",
            "make_timestamp_ntz(2024, 1, 1 + id % 2, 0, 0, 0) AS event_ts",
            "'shop' AS source",
            "event_ts AS load_ts",
        )
        with warehouse.publishing() as txn:
            txn.replace(FACT_EVENTS, facts_df, check_key=False)
        sketches.update_daily_user_sketches(warehouse)
        return collect_values(sketches.estimate_active_users(warehouse), "approx_users")

    baseline = estimate_user_counts(spark.range(200_000))
    assert baseline == pytest.approx([100_000, 100_000, 200_000, 200_000], rel=0.05)
    assert (
        estimate_user_counts(spark.range(150_000, 0, -1).union(spark.range(200_000)))
        == baseline
    )
    assert (
        warehouse.read(sketches.DAILY_USER_SKETCHES)
        .agg(F.max(length("users")))
        .first()[0]
        < 2**17
    )


def test_gap_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    gaps_by_type_sql = """
        SELECT event_type, list(gap) FROM (
            SELECT event_type, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER history) AS gap
            FROM fact_events WINDOW history AS (PARTITION BY user_id ORDER BY event_ts, event_id))
        WHERE gap IS NOT NULL GROUP BY event_type"""
    exact = {
        event_type: np.array(gaps)
        for event_type, gaps in fetch_sql_rows(any_data, gaps_by_type_sql)
    }
    result = collect_rows(queries.approx_gap_quantiles(spark, any_data))
    assert [row[:2] for row in result] == list(product(sorted(exact), (50, 90, 99)))
    for event_type, percentile, count, gap in result:
        assert count == len(exact[event_type])
        assert gap in exact[event_type]
        assert 100 * np.mean(exact[event_type] <= gap) >= percentile - 0.5
        assert 100 * np.mean(exact[event_type] < gap) <= percentile + 0.5


def assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    reported = collect_rows(result_df)
    assert {key for key in exact_counts if exact_counts[key] >= 0.003 * total} <= {
        row[0] for row in reported
    }
    for visitor, estimate, total_rows in reported:
        assert total_rows == total
        assert exact_counts[visitor] >= 0.001 * total
        assert abs(estimate - exact_counts[visitor]) <= 0.001 * total


def test_all_heavy_hitters_are_found_within_error_bound(spark, any_data):
    counts_sql = "SELECT visitorid, count(*) FROM clickstream WHERE visitorid IS NOT NULL GROUP BY ALL"
    exact_counts = dict(fetch_sql_rows(any_data, counts_sql))
    assert_heavy_hitters(queries.approx_heavy_visitors(spark, any_data), exact_counts)


def test_heavy_hitters_are_found_when_cardinality_far_exceeds_counters(spark):
    visitor_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 = 0 THEN -2 - id % 31 ELSE id END"
    )
    clicks_df = spark.range(0, 300_000, 1, 100).selectExpr(
        f"{visitor_expr} AS visitorid"
    )
    exact_counts = Counter(clicks_df.toArrow()["visitorid"].to_pylist())
    assert_heavy_hitters(sketches.find_heavy_hitters(clicks_df), exact_counts)


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark, any_data):
    membership_sql = """
        SELECT DISTINCT event_id, event_id IN (SELECT event_id FROM raw_events)
        FROM event_feed WHERE event_id IS NOT NULL"""
    is_stored = dict(fetch_sql_rows(any_data, membership_sql))
    might_contain = dict(collect_rows(approx_known_event_filter(spark, any_data)))
    assert might_contain.keys() == is_stored.keys()
    assert all(might_contain[key] for key in is_stored if is_stored[key])
    new_id_results = [might_contain[key] for key in is_stored if not is_stored[key]]
    assert sum(new_id_results) <= 0.01 * len(new_id_results) + 5


def test_item_pagerank_matches_dense_power_iteration(spark, any_data):
    transitions = fetch_sql_rows(
        any_data,
        """SELECT itemid, lag(itemid) OVER path, "timestamp" - lag("timestamp") OVER path
           FROM clickstream WHERE visitorid NOTNULL AND itemid NOTNULL AND "timestamp" NOTNULL
           WINDOW path AS (PARTITION BY visitorid ORDER BY "timestamp", row_pos)""",
    )
    item_index = {
        item: i for i, item in enumerate(sorted({row[0] for row in transitions}))
    }
    weights = np.zeros((len(item_index), len(item_index)))
    for item, prev_item, gap_ms in transitions:
        if prev_item not in (None, item) and gap_ms <= 1_800_000:
            weights[item_index[prev_item], item_index[item]] += 1
    adjacency = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    uniform = np.ones(len(item_index)) / max(len(item_index), 1)
    scores = uniform
    for _ in range(20):
        scores = 0.15 * uniform + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    result = collect_rows(queries.rank_items_by_navigation(spark, any_data))
    assert [(item, weight) for item, _, weight in result] == list(
        zip(item_index, weights.sum(axis=0))
    )
    np.testing.assert_allclose([score for _, score, _ in result], scores, rtol=1e-10)


def test_sample_is_uniform_ten_percent_of_users_with_all_their_events(spark, any_data):
    counts_sql = """
        SELECT user_id, count(event_id) FROM dim_users LEFT JOIN fact_events USING (user_id)
        GROUP BY ALL ORDER BY ALL"""
    exact = dict(fetch_sql_rows(any_data, counts_sql))
    sampled = dict(collect_rows(queries.sample_users_with_events(spark, any_data)))
    assert sampled.items() <= exact.items()
    ids, half = list(exact), len(exact) // 2
    by_parity = ([key for key in ids if key % 2 == parity] for parity in (0, 1))
    for subset in (ids, ids[:half], ids[half:], *by_parity):
        assert abs(len(sampled.keys() & subset) - len(subset) / 10) <= 1.5 * math.sqrt(
            len(subset)
        )


def test_sample_membership_is_independent_of_other_users(spark, warehouse, tmp_path):
    def sample_user_ids(ids):
        store(
            warehouse, DIM_USERS, [(key, *[None] * 4, "shop", make_ts()) for key in ids]
        )
        extract = Warehouse(spark, str(tmp_path / "extract"))
        users.extract_sample(warehouse, extract)
        return set(collect_values(extract.read(DIM_USERS), "user_id"))

    store(warehouse, FACT_EVENTS, [])
    assert sample_user_ids(range(500)) & set(range(300, 900)) == sample_user_ids(
        range(300, 500)
    )


def test_mart_load_is_idempotent_and_matches_full_rebuild(warehouse):
    earlier = [
        (day, 7, "view", make_ts(days=day), "shop", make_ts(days=5)) for day in (0, 1)
    ]
    late = [
        (3, 7, "view", make_ts(), "shop", make_ts(days=6)),
        (4, 8, "view", make_ts(), "shop", make_ts(days=6)),
    ]
    store(warehouse, FACT_EVENTS, earlier + late)
    mart.rebuild_summary(warehouse, before=make_ts(days=6))
    assert collect_rows(warehouse.read(mart.DAILY_ACTIVITY), "events", "users") == [
        (1, 1),
        (1, 1),
    ]

    mart.apply_load(warehouse, make_ts(days=6))
    mart.apply_load(warehouse, make_ts(days=6))
    updated = collect_rows(warehouse.read(mart.DAILY_ACTIVITY))
    mart.rebuild_summary(warehouse)
    assert updated == collect_rows(warehouse.read(mart.DAILY_ACTIVITY))
    assert [row[2:4] for row in updated] == [(3, 2), (1, 1)]


def test_summaries_reflect_appended_and_overwritten_facts(spark, warehouse):
    def refresh_summaries():
        mart.apply_pending_loads(warehouse)
        sketches.update_daily_user_sketches(warehouse)
        daily_df = (
            sketches.estimate_active_users(warehouse)
            .filter("grain = 'day'")
            .drop("grain")
        )
        exact = collect_rows(
            warehouse.read(mart.DAILY_ACTIVITY), "event_date", "events", "users"
        )
        assert collect_rows(daily_df) == exact
        return [(num_events, num_users) for _, num_events, num_users in exact]

    def make_fact(event_id, user_id, day):
        return event_id, user_id, "view", make_ts(days=day), "shop", make_ts()

    store(warehouse, FACT_EVENTS, [make_fact(1, 7, 0), make_fact(2, 7, 1)])
    assert refresh_summaries() == [(1, 1), (1, 1)]
    with warehouse.publishing() as txn:
        txn.append(
            FACT_EVENTS,
            create_df(
                spark, FACT_EVENTS.columns, [make_fact(3, 7, 0), make_fact(4, 8, 0)]
            ),
        )
    assert refresh_summaries() == refresh_summaries() == [(3, 2), (1, 1)]
    store(warehouse, FACT_EVENTS, [make_fact(5, 9, 2)])
    assert refresh_summaries() == [(1, 1)]
