"""Test ingestion into the RAW layer. All emails and corrupt lines are synthetic."""

import pytest

from eventmart.errors import ConcurrentWriteError, ConstraintError, WarehouseError
from eventmart.functions.times import EPOCH, MILLISECOND
from eventmart.plans import (
    dirty_files,
    known_ids,
    quarantine,
    raw,
    raw_exports,
    raw_strict,
)
from eventmart.plans.raw import LoadCounts
from eventmart.sources import csv_lines
from eventmart.sources.dataset import TABLE_SCHEMAS
from eventmart.tables import RAW_EVENTS, RAW_USERS
from tests.rows import (
    make_ts,
    create_df,
    collect_rows,
    store,
    collect_values,
    write_lines,
)

USERS_HEADER = "user_id,email,country,created_at,updated_at"
EVENTS_HEADER = "event_id,user_id,event_type,event_ts"


def user_feed(spark, batches):
    """Build a user feed from a mapping of batch number to (row position, user ID) pairs."""
    rows = [
        (batch_no, pos, user_id, None, f"batch {batch_no}", None, None)
        for batch_no, pairs in batches.items()
        for pos, user_id in pairs
    ]
    return create_df(spark, TABLE_SCHEMAS["user_feed"], rows)


def event_feed(spark, batches):
    """Build an event feed from a mapping of batch number to event IDs."""
    rows = [
        (batch_no, pos, event_id, 7, f"batch {batch_no}", make_ts())
        for batch_no, event_ids in batches.items()
        for pos, event_id in enumerate(event_ids)
    ]
    return create_df(spark, TABLE_SCHEMAS["event_feed"], rows)


@pytest.fixture
def filled(warehouse):
    store(
        warehouse,
        RAW_USERS,
        [(1, "old@mail.example", "DE", make_ts(days=5), make_ts(days=6))],
    )
    store(warehouse, RAW_EVENTS, [(1, 1, "stored", make_ts())])
    return warehouse


def test_load_csv_upserts_users_and_deduplicates_events_idempotently(filled, tmp_path):
    user_lines = ["2,,FR,,", "1,NaN, PL ,2024-01-01,", ",,XX,,", "2,,IT,,"]
    users_path = write_lines(tmp_path / "users.csv", USERS_HEADER, *user_lines)
    events_path = write_lines(
        tmp_path / "events.csv",
        EVENTS_HEADER,
        "1,9,other,",
        "2,,no user,",
        "2,2,,",
        "2,2,later,",
    )
    first_run = raw.load_csv(filled, users_path, events_path)
    second_run = raw.load_csv(filled, users_path, events_path)

    assert first_run == {
        "raw.users": LoadCounts(1, 3, 1),
        "raw.events": LoadCounts(1, 3, 1),
    }
    assert second_run == {
        "raw.users": LoadCounts(1, 3, 0),
        "raw.events": LoadCounts(1, 3, 0),
    }
    assert collect_rows(filled.read(RAW_USERS)) == [
        (1, None, " PL ", make_ts(), None),
        (2, None, "IT", None, None),
    ]
    assert collect_rows(filled.read(RAW_EVENTS)) == [
        (1, 1, "stored", make_ts()),
        (2, 2, None, None),
    ]
    rejected_users_df = filled.read(quarantine.REJECTED_USERS)
    rejected_events_df = filled.read(quarantine.REJECTED_EVENTS)
    rejection_columns = ("row_pos", "problem", "origin")
    assert collect_rows(rejected_users_df, *rejection_columns) == [
        (3, "missing_user_id", users_path)
    ]
    assert collect_rows(rejected_events_df, *rejection_columns) == [
        (2, "missing_user_id", events_path)
    ]


@pytest.mark.parametrize(
    "lines", [None, [EVENTS_HEADER, "x,1,,"]], ids=["absent", "ill_formed"]
)
def test_invalid_events_file_also_aborts_users_load(filled, tmp_path, lines):
    users_path = write_lines(tmp_path / "users.csv", USERS_HEADER, "2,,FR,,")
    if lines:
        write_lines(tmp_path / "events.csv", *lines)
    with pytest.raises(Exception, match="events.csv"):
        raw.load_csv(filled, users_path, str(tmp_path / "events.csv"))
    assert collect_values(filled.read(RAW_USERS), "user_id") == [1]


def test_feed_resumes_after_last_committed_batch(spark, filled):
    partial_feed_df = event_feed(spark, {4: [1, 2], -1: [2]})
    assert raw.load_event_deliveries(filled, partial_feed_df, "shop") == [-1, 4]
    full_feed_df = event_feed(spark, {-1: [2], 4: [1, 2], 5: [3, 2]})
    assert raw.load_event_deliveries(filled, full_feed_df, "shop") == [5]
    assert collect_rows(filled.read(RAW_EVENTS), "event_id", "event_type") == [
        (1, "stored"),
        (2, "batch -1"),
        (3, "batch 5"),
    ]


def test_late_arriving_batch_loads_after_higher_numbered_batches(spark, filled):
    assert raw.load_event_deliveries(
        filled, event_feed(spark, {1: [10], 3: [30]}), "a"
    ) == [1, 3]
    full_feed_df = event_feed(spark, {1: [10], 2: [20, None], 3: [30]})
    assert raw.load_event_deliveries(filled, full_feed_df, "a") == [2]
    assert raw.load_event_deliveries(filled, full_feed_df, "a") == []
    assert collect_values(filled.read(RAW_EVENTS), "event_id") == [1, 10, 20, 30]
    assert collect_rows(
        filled.read(quarantine.REJECTED_EVENTS), "batch_no", "row_pos"
    ) == [(2, 1)]


def test_backlog_detects_concurrent_write_between_batches(spark, filled):
    backlog = raw.EventBacklog(filled, event_feed(spark, {1: [10]}))
    store(filled, RAW_EVENTS, [(10, 1, "other", make_ts())])
    with pytest.raises(ConcurrentWriteError):
        backlog.insert(filled.draft(), 1)


def test_strict_load_crash_preserves_earlier_commits(spark, filled, monkeypatch):
    original_insert = raw.EventBacklog.insert

    def fail_on_second_batch(backlog, draft, batch_no):
        if batch_no == 2:
            raise OSError("the storage is gone")
        return original_insert(backlog, draft, batch_no)

    monkeypatch.setattr(raw.EventBacklog, "insert", fail_on_second_batch)
    users_df = user_feed(spark, {1: [(1, 10)], 2: [(1, 20)]})
    with pytest.raises(OSError):
        raw_strict.load_strict(filled, users_df, event_feed(spark, {1: [11], 2: [22]}))
    assert collect_values(filled.read(RAW_USERS), "user_id") == [1, 10, 20]
    assert collect_values(filled.read(RAW_EVENTS), "event_id") == [1, 11]
    assert collect_rows(filled.read(raw_strict.STRICT_RUNS), "batch_no", "status") == [
        (1, "ok")
    ]


def test_strict_load_commits_complete_chunks_before_missing_id(spark, filled):
    user_batches = {
        1: [(1, 1), (2, 10)],
        # The duplicate of user 21 is the first row of the failing chunk.
        2: [(1, 20), (2, 21), (2, 21), (3, None), (4, 22)],
        5: [(1, None), (2, 50), (3, 51)],
    }
    event_batches = {
        1: [1, 2, 2],
        2: [20],
        3: [30, 31, 32, 33, 34, None, 35],
        4: [40, 20],
    }
    runs_df = raw_strict.load_strict(
        filled, user_feed(spark, user_batches), event_feed(spark, event_batches), 2
    )

    assert collect_rows(runs_df) == [
        (1, "ok", 2, 3, 2, 2, None),
        (2, "users_failed", 2, 0, 4, 2, "users: no id in the row at 3"),
        (3, "events_failed", 0, 4, 4, 6, "events: no id in the row at 5"),
        (4, "ok", 0, 2, 4, 8, None),
        (5, "users_failed", 0, 0, 4, 8, "users: no id in the row at 1"),
    ]
    assert collect_values(filled.read(RAW_USERS), "user_id") == [1, 10, 20, 21]
    event_types_by_id = dict(
        collect_rows(filled.read(RAW_EVENTS), "event_id", "event_type")
    )
    assert list(event_types_by_id) == [1, 2, 20, 30, 31, 32, 33, 40]
    assert event_types_by_id[20] == "batch 4"


def test_strict_csv_load_reports_failure_reason_and_keeps_users(filled, tmp_path):
    users_path = write_lines(tmp_path / "users.csv", USERS_HEADER, "2,,FR,,")
    events_path = write_lines(
        tmp_path / "events.csv", EVENTS_HEADER, "2,2,view,", "3,,view,"
    )
    with pytest.raises(ConstraintError, match="events: no id in the row at 2"):
        raw_strict.load_csv(filled, users_path, events_path)
    assert collect_values(filled.read(RAW_USERS), "user_id") == [1, 2]
    assert collect_values(filled.read(RAW_EVENTS), "event_id") == [1]


def test_malformed_id_in_second_chunk_keeps_users_and_first_chunk(filled, tmp_path):
    users_path = write_lines(tmp_path / "users.csv", USERS_HEADER, "2,,FR,,")
    events_path = write_lines(
        tmp_path / "events.csv", EVENTS_HEADER, "2,2", "3,2", "4,2", "x,2", "5,2"
    )
    with pytest.raises(ConstraintError, match="events: no id in the row at 4"):
        raw_strict.load_csv(filled, users_path, events_path, chunk_rows=2)
    assert collect_values(filled.read(RAW_USERS), "user_id") == [1, 2]
    assert collect_values(filled.read(RAW_EVENTS), "event_id") == [1, 2, 3]


@pytest.fixture
def exports(spark):
    visitors = {(1, 30): 7, (1, 40): None, (2, 10): 8, (2, 11): 7, (2, 12): 8}
    rows = [
        (pos, export_no, export_no, visitor_id, "view", None, None)
        for (export_no, pos), visitor_id in visitors.items()
    ]
    return create_df(spark, TABLE_SCHEMAS["clickstream"], rows)


def test_load_with_restarting_ids_drops_events_on_id_collision(warehouse, exports):
    report_df = raw_exports.load_with_restarting_ids(warehouse, exports)
    assert collect_rows(report_df) == [(1, 2, 1, 1, 0, 1, 0), (2, 3, 0, 2, 1, 1, 1)]
    assert collect_rows(warehouse.read(RAW_EVENTS), "event_id", "user_id") == [
        (1, 7),
        (2, 7),
        (3, 8),
    ]
    assert (
        collect_values(warehouse.read(RAW_USERS), "created_at")
        == [EPOCH + 2 * MILLISECOND] * 2
    )
    assert collect_values(warehouse.read(quarantine.REJECTED_EVENTS), "row_pos") == [40]


def test_append_with_new_ids_keeps_all_valid_events(filled, exports):
    inserted_df = raw_exports.append_with_new_ids(filled, exports)
    assert collect_rows(inserted_df, "event_id", "user_id") == [
        (2, 7),
        (4, 8),
        (5, 7),
        (6, 8),
    ]
    assert collect_values(filled.read(RAW_EVENTS), "event_id") == [1, 2, 4, 5, 6]
    assert collect_values(filled.read(quarantine.REJECTED_EVENTS), "event_id") == [3]


def test_ingest_users_upserts_valid_rows_and_quarantines_invalid_input(
    spark, filled, tmp_path
):
    write_lines(tmp_path / "in" / "a.csv", USERS_HEADER, "1,,FR", "2,,FR", "oops")
    write_lines(
        tmp_path / "in" / "b.csv",
        "country,created_at,updated_at,email,user_id",
        "IT,,,,2",
    )
    write_lines(tmp_path / "in" / "c.csv", "user_id,email,country", "3,,ES")
    outcomes_df = dirty_files.ingest_users(
        filled, csv_lines.read_lines(spark, str(tmp_path / "in"))
    )

    ordered_outcomes = [
        outcome for _, outcome in collect_rows(outcomes_df, "line_pos", "outcome")
    ]
    assert ordered_outcomes == [
        "updated",
        "superseded",
        "rejected",
        "inserted",
        "rejected",
    ]

    # Reloading the same files must not add duplicate quarantine records.
    dirty_files.ingest_users(filled, csv_lines.read_lines(spark, str(tmp_path / "in")))
    assert collect_rows(filled.read(RAW_USERS)) == [
        (1, None, "FR", None, None),
        (2, None, "IT", None, None),
    ]
    assert collect_values(filled.read(quarantine.REJECTED_LINES), "line_text") == [
        "3,,ES",
        "oops",
    ]
    rejected_files_df = filled.read(quarantine.REJECTED_FILES)
    assert collect_values(rejected_files_df, "missing_columns") == [
        "created_at,updated_at"
    ]


def test_ingest_events_inserts_only_new_ids(spark, filled, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", EVENTS_HEADER, "1,1,a", "2,,b", "2.0,1,c", "2,1,d"
    )
    dirty_files.ingest_events(filled, csv_lines.read_lines(spark, path))
    assert collect_values(filled.read(RAW_EVENTS), "event_type") == ["c", "stored"]
    assert collect_values(filled.read(quarantine.REJECTED_LINES), "line_text") == [
        "2,,b"
    ]


@pytest.mark.parametrize("added", [5, 500], ids=["extended", "rebuilt"])
def test_probe_feed_rejects_stale_bloom_filter(spark, filled, added):
    feed_df = event_feed(spark, {1: [None, *range(1, added)]})
    known_ids.refresh_filter(filled)
    assert collect_rows(known_ids.probe_feed(filled, feed_df)) == [
        (key, key == 1) for key in range(1, added)
    ]

    raw.load_event_deliveries(filled, feed_df, "shop")
    with pytest.raises(WarehouseError, match="refresh"):
        known_ids.probe_feed(filled, feed_df)
    known_ids.refresh_filter(filled)
    assert set(
        collect_values(known_ids.probe_feed(filled, feed_df), "maybe_stored")
    ) == {True}
