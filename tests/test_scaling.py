"""Test query plan properties that timings on small data cannot reveal: skew, pruning, shuffles."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from eventmart.analytics import lookups, queries
from eventmart.functions.cells import EVENTS_LAYOUT
from eventmart.operators import id_sets, merge
from eventmart.operators.ordered import add_row_numbers
from eventmart.operators.search import SortedList
from eventmart.operators.skew import join_lookup
from eventmart.plans import steps
from eventmart.sources import csv_files
from eventmart.sources.dataset import read_table
from eventmart.sources.file_order import number_in_file_order
from eventmart.streaming import activity
from eventmart.tables import FACT_EVENTS, STG_EVENTS
from tests.rows import (
    make_ts,
    count_values,
    create_df,
    settings,
    store,
    collect_values,
    write_lines,
)

NUM_ROWS = 120_000


def plan_of(result):
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def has_shuffle(result):
    return bool(re.search(r"\bExchange", plan_of(result)))


def count_rows_scanned(result):
    """Return the number of rows output by the file scan, before Spark applies its filters."""
    result.collect()
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def largest_task_share(result):
    partition_ids = result.select("*", spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(count["counts"].as_py() for count in partition_ids.value_counts()) / len(
        partition_ids
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key and time, planned as a large input."""
    large_input_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        df = spark.range(NUM_ROWS)
        yield df.selectExpr("id", "if(id % 3 = 0, -1, id % 5000) AS key", "key AS time")


def test_row_numbering_distributes_hot_key_across_tasks(skewed):
    assert (
        largest_task_share(add_row_numbers(skewed, ["key"], ["time", "id"], "no")) < 0.1
    )


def test_lookup_join_distributes_hot_key_across_tasks(skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(key_counts_df, "key")) > 1 / 3
    assert (
        largest_task_share(join_lookup(skewed, key_counts_df, "key", spread_by="id"))
        < 0.1
    )


@pytest.mark.parametrize("pick", [merge.first_per_key, merge.last_per_key])
def test_deduplication_applies_window_group_limit_before_shuffle(skewed, pick):
    plan = plan_of(pick(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_dense_ids_are_packed_into_bitmaps_before_shuffle(spark):
    assert count_values(id_sets.pack(spark.range(64_000), "id"), "rows") == {64: 1000}


def test_large_batch_of_new_unique_ids_loads_without_shuffle(spark):
    batch_df = spark.range(1000, 2000).withColumn("pos", col("id"))
    new_rows_df = merge.find_new_rows(
        batch_df, spark.range(1000), "id", ["pos"], broadcast_ids=0
    )
    assert "Exchange" not in plan_of(new_rows_df)


def test_file_order_numbering_does_not_shuffle(spark, tmp_path):
    path = write_lines(tmp_path / "events.csv", ",".join(EVENTS_LAYOUT), "1,7,view,")
    numbered_df = number_in_file_order(csv_files.scan(spark, path, EVENTS_LAYOUT), "no")
    assert not has_shuffle(numbered_df)


def test_rank_filter_on_large_sorted_list_keeps_plan_small(spark):
    boundaries = SortedList(spark, pa.table({"id": range(0, 300_000, 3)}), by=["id"])
    ranked_df = boundaries.with_rank(spark.range(300_000), "rank").filter(
        "rank = 70000"
    )
    assert len(plan_of(ranked_df)) < 50_000
    assert collect_values(ranked_df, "id") == [209_997, 209_998, 209_999]


def test_staging_pushes_down_filters_and_does_not_shuffle(spark, shop_data):
    plan = plan_of(steps.stage_events(spark, shop_data))
    assert "PushedFilters: [IsNotNull(event_id), IsNotNull(user_id)" in plan
    assert "Exchange" not in plan


def test_user_and_event_type_lookups_push_down_predicates(spark, shop_data):
    facts_df = read_table(spark, shop_data, "fact_events")
    assert "PushedFilters: [In(user_id" in plan_of(
        lookups.filter_events_by_users(facts_df, [58, 417])
    )
    assert "EqualTo(event_type,purchase)" in plan_of(
        queries.lookup_event_type(spark, shop_data)
    )


def test_fact_table_is_sorted_within_partitions_and_pruned_by_date(warehouse, tmp_path):
    fact_rows = [
        (i, -i % 11, ["view", ""][i % 2], make_ts(days=i % 3), "shop", make_ts())
        for i in range(600)
    ]
    store(warehouse, FACT_EVENTS, fact_rows)
    for path in Path(tmp_path).glob("warehouse/dds/fact_events/*/*/*.parquet"):
        sort_keys = pq.ParquetFile(path).read(["event_type", "user_id"])
        assert sort_keys == sort_keys.sort_by(
            [("event_type", "ascending"), ("user_id", "ascending")]
        )
        if path.parent.name != "event_date=2024-01-02":
            # Corrupt the file so the lookup fails unless this partition is pruned.
            path.write_bytes(b"?" * path.stat().st_size)

    result = lookups.read_events_between(
        warehouse, FACT_EVENTS, make_ts(days=1), make_ts(days=1, hours=12)
    )
    assert collect_values(result, "event_id") == list(range(1, 600, 3))


def test_time_range_lookup_scans_only_fact_table_without_shuffle(spark, odd_data):
    result = queries.lookup_time_range(spark, odd_data)
    assert result.inputFiles() == [f"file://{odd_data}/fact_events.parquet"]
    assert not has_shuffle(result)


@pytest.mark.parametrize(
    "table", [STG_EVENTS, FACT_EVENTS], ids=lambda table: table.name
)
def test_event_tables_support_data_skipping_by_time_and_user(spark, warehouse, table):
    events_df = spark.range(100_000, numPartitions=1).selectExpr(
        "id AS event_id",
        "id % 1009 * 2 AS user_id",
        "'view' AS event_type",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id % 10) AS event_ts",
        "'shop' AS source",
        "event_ts AS load_ts",
    )
    with warehouse.publishing() as draft:
        draft.append(table, events_df)
    single_day_df = lookups.read_events_between(
        warehouse, table, make_ts(days=3), make_ts(days=3, hours=1)
    )
    assert (
        single_day_df.count() == 10_000 and count_rows_scanned(single_day_df) <= 40_000
    )
    # This odd ID is within every file's user_id min/max, so only the Bloom filter can exclude it.
    assert (
        count_rows_scanned(
            lookups.filter_events_by_users(warehouse.read(table), [1001])
        )
        == 0
    )


def test_micro_batch_does_not_shuffle_sessions_of_unaffected_users(spark, warehouse):
    table = activity.SESSIONS.table
    store(
        warehouse, table, [(user_id, make_ts(), make_ts(), 1) for user_id in range(3)]
    )
    batch_df = create_df(
        spark, table.columns, [(1, make_ts(minutes=5), make_ts(minutes=5), 1)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = activity.SESSIONS.merged(warehouse.read(table), batch_df)
        assert re.search(
            r"Union \(\d+\)\s+:- BroadcastHashJoin LeftAnti", plan_of(merged_df)
        )
    assert collect_values(merged_df, "events") == [1, 1, 2]
