"""Test how many passes export loads make over their input and how they handle edge cases."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from eventmart.functions.cells import EVENTS_LAYOUT
from eventmart.plans import end_to_end, prepare, quarantine, raw_exports
from eventmart.sources import csv_files, scratch
from eventmart.tables import RAW_EVENTS, RAW_USERS
from tests.rows import (
    make_ts,
    create_df,
    collect_rows,
    count_rows_read,
    collect_stage_metrics,
    store,
    collect_values,
    write_lines,
)

HEADER = "timestamp,visitorid,event,itemid,transactionid"
NUM_ROWS = 4000
CLICK_COLUMNS = {
    "export_no": "int",
    "row_pos": "bigint",
    "visitorid": "bigint",
    "event": "string",
}


def write_export(tmp_path, visitors):
    """Write a synthetic CSV export with one view event per entry in ``visitors``."""
    lines = (f"1704067200000,{visitor or ''},view,," for visitor in visitors)
    return write_lines(tmp_path / "export.csv", HEADER, *lines)


def load_exports_in_order(warehouse, clicks_df):
    """Load ``clicks_df`` with a constant timestamp and return the load counts for each export."""
    exports_df = clicks_df.withColumn("timestamp", lit(1704067200000))
    return collect_rows(raw_exports.load_with_restarting_ids(warehouse, exports_df))


def test_quarantine_adds_no_full_scan_of_export(spark, warehouse, tmp_path):
    export = write_export(tmp_path, [7 if i % 100 else None for i in range(NUM_ROWS)])
    passes = (
        count_rows_read(spark, lambda: end_to_end.load_export(warehouse, export))
        / NUM_ROWS
    )
    # Three passes prepare the events, four write them, two check keys and two build the reports.
    assert round(passes) == 11


def test_partitioning_by_null_avoids_sort_and_restores_session_config(spark):
    df = spark.range(NUM_ROWS).withColumn("user_id", nullif(col("id") % 5, lit(0)))
    (write_stage,) = collect_stage_metrics(
        spark, lambda: scratch.materialize_partitioned_by_null(df, "user_id")
    )
    assert (write_stage.outputRecords(), write_stage.peakExecutionMemory()) == (
        NUM_ROWS,
        0,
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "visitors",
    [[None, 7, 7, None, None, 8], [None, None], []],
    ids=["some", "all", "empty"],
)
def test_events_with_null_user_keep_their_ids_and_are_quarantined_once(
    spark, warehouse, tmp_path, visitors
):
    export = write_export(tmp_path, visitors)
    for _ in range(2):
        end_to_end.load_export(warehouse, export, first_id=11)

    events = [
        (event_id, visitor, "view", make_ts())
        for event_id, visitor in enumerate(visitors, start=11)
    ]
    prepared = prepare.get_current_output(spark, end_to_end.get_prepared_dir(warehouse))
    written_df = csv_files.scan(spark, prepared.events_path, EVENTS_LAYOUT)
    assert collect_rows(written_df, *EVENTS_LAYOUT) == events
    assert collect_rows(warehouse.read(RAW_EVENTS)) == [
        event for event in events if event[1]
    ]
    assert collect_values(warehouse.read(RAW_USERS), "user_id") == sorted(
        set(visitors) - {None}
    )
    quarantined = collect_rows(
        warehouse.read(quarantine.REJECTED_EVENTS), *EVENTS_LAYOUT, "row_pos", "problem"
    )
    assert quarantined == [
        (*event, event[0], "missing_user_id") for event in events if not event[1]
    ]


def test_successive_exports_are_scanned_for_new_events_only_once(spark, warehouse):
    clicks = [(i % 40, i, 7 if i % 101 else None, "view") for i in range(NUM_ROWS)]
    clicks_df = scratch.materialize(create_df(spark, CLICK_COLUMNS, clicks))
    passes = (
        count_rows_read(spark, lambda: load_exports_in_order(warehouse, clicks_df))
        / NUM_ROWS
    )
    # Four passes assign event IDs, one finds the users, one finds the new events, and one counts.
    assert round(passes) == 7


def test_successive_exports_with_nulls_and_duplicates_preserve_existing_events(
    spark, warehouse
):
    store(warehouse, RAW_USERS, [(8, None, "DE", None, None)])
    store(warehouse, RAW_EVENTS, [(3, 8, "stored", None)])
    first_export = [(1, 10, None, "a"), (1, 20, 7, None), (1, 20, 7, None)]
    second_export = [(2, 5, 8, "b"), (2, 6, 7, "c"), (2, 7, 7, "d"), (2, 8, 9, "e")]
    clicks_df = create_df(
        spark, CLICK_COLUMNS, [(3, 1, None, "f"), *second_export, *first_export]
    )

    assert load_exports_in_order(warehouse, clicks_df) == [
        (1, 3, 1, 1, 1, 1, 0),
        (2, 4, 0, 2, 2, 1, 2),
        (3, 1, 1, 0, 0, 0, 0),
    ]
    assert collect_rows(warehouse.read(RAW_EVENTS)) == [
        (1, 8, "b", make_ts()),
        (2, 7, None, make_ts()),
        (3, 8, "stored", None),
        (4, 9, "e", make_ts()),
    ]
    assert collect_rows(warehouse.read(RAW_USERS)) == [
        (user_id, None, None, make_ts(), make_ts()) for user_id in (7, 8, 9)
    ]
    quarantined_df = warehouse.read(quarantine.REJECTED_EVENTS)
    assert collect_rows(quarantined_df, "batch_no", "row_pos", "event_id") == [
        (1, 10, 1),
        (3, 1, 1),
    ]


@pytest.mark.parametrize(
    ("clicks", "accounts"),
    [([], []), ([(1, 1, None, "view")], [(1, 1, 1, 0, 0, 0, 0)])],
    ids=["empty", "no_user"],
)
def test_successive_exports_without_users_insert_no_raw_rows(
    spark, warehouse, clicks, accounts
):
    assert (
        load_exports_in_order(warehouse, create_df(spark, CLICK_COLUMNS, clicks))
        == accounts
    )
    assert warehouse.read(RAW_USERS).isEmpty() and warehouse.read(RAW_EVENTS).isEmpty()
