"""Tests for streaming jobs across multiple micro-batches, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from eventmart import Lineage
from eventmart.functions.cells import EVENTS_LAYOUT, EXPORT_LAYOUT, USERS_LAYOUT
from eventmart.functions.times import to_epoch_ms
from eventmart.plans import prepare, quarantine
from eventmart.sources import views
from eventmart.sources.dataset import TABLE_SCHEMAS
from eventmart.streaming import activity, ingest, landing, monitors
from eventmart.streaming.runner import StreamJob
from eventmart.tables import FACT_EVENTS, RAW_EVENTS, RAW_USERS
from tests.rows import (
    make_ts,
    create_df,
    collect_rows,
    store,
    collect_values,
    write_lines,
)


class LandingFolder:
    """A landing directory read as a CSV stream, with one file per micro-batch by default."""

    def __init__(self, spark, folder, layout, files_per_batch=1):
        folder.mkdir()
        self._folder = folder
        self._header = ",".join(layout)
        self._numbers = count(1)
        self.stream = landing.csv_stream(
            spark, str(folder), layout, files_per_batch=files_per_batch
        )

    def land(self, *lines):
        """Write a CSV file with an mtime 30 days after the last and a name that sorts before it."""
        file_number = next(self._numbers)
        path = write_lines(
            self._folder / f"{100 - file_number}.csv", self._header, *lines
        )
        os.utime(path, (0, 1_700_000_000 + file_number * 30 * 86_400))


@pytest.fixture
def job(warehouse):
    return StreamJob(warehouse, "test")


@pytest.fixture
def exports(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "exports", EXPORT_LAYOUT)


def click(visitor_id, event_type="view", **offset):
    return f"{to_epoch_ms(make_ts(**offset))},{visitor_id},{event_type},,"


def delete_last_commit(tmp_path):
    """Delete the last checkpoint commit to simulate a crash just after a batch is published."""
    commits_dir = tmp_path / "warehouse" / "_streams" / "test" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_event_dedup_keeps_first_arrival_for_any_batch_size(
    spark, job, tmp_path, files_per_batch
):
    store(job.warehouse, RAW_EVENTS, [(1, 7, "stored", make_ts())])
    source = LandingFolder(spark, tmp_path / "in", EVENTS_LAYOUT, files_per_batch)
    source.land("1,7,ignored,", "2,,rejected,", "2,7,first,", "2,7,ignored,")
    source.land("2,7,ignored,", "3,7,NaN,")
    ingest.load_raw_events(job, source.stream)
    source.land("3,7,ignored,", "4,7,ancient,1970-01-01")
    ingest.load_raw_events(job, source.stream)

    stored_rows = collect_rows(job.warehouse.read(RAW_EVENTS), "event_id", "event_type")
    assert stored_rows == [(1, "stored"), (2, "first"), (3, None), (4, "ancient")]
    assert collect_values(
        job.warehouse.read(quarantine.REJECTED_EVENTS), "event_type"
    ) == ["rejected"]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_user_upsert_keeps_last_arrival_for_any_batch_size(
    spark, job, tmp_path, files_per_batch
):
    source = LandingFolder(spark, tmp_path / "in", USERS_LAYOUT, files_per_batch)
    source.land("1,,DE,,", "2,,DE,,", "2,,FR,,")
    source.land("1,,,,", ",,XX,,")
    ingest.load_raw_users(job, source.stream)
    assert collect_rows(job.warehouse.read(RAW_USERS), "user_id", "country") == [
        (1, None),
        (2, "FR"),
    ]


def test_event_ids_stay_contiguous_after_batch_replay(job, exports, tmp_path):
    exports.land(click(1), click(""))
    exports.land()
    exports.land(click(3))
    ingest.prepare_events(job, exports.stream)
    delete_last_commit(tmp_path)
    exports.land(click(4))
    ingest.prepare_events(job, exports.stream)

    events_df = job.warehouse.read(ingest.PREPARED_EVENTS)
    assert collect_rows(events_df, "event_id", "user_id") == [
        (1, 1),
        (2, None),
        (3, 3),
        (4, 4),
    ]


def test_append_facts_cleans_events_and_preserves_existing_rows(spark, job, tmp_path):
    store(job.warehouse, FACT_EVENTS, [(1, 7, "stored", make_ts(), "old", make_ts())])
    source = LandingFolder(spark, tmp_path / "in", EVENTS_LAYOUT)
    source.land(
        "1,7,other,2024-01-02",
        "2,7, VIEW ,2024-01-01",
        "2,7, VIEW ,2024-01-01",
        "3,7,x,",
    )
    ingest.append_facts(job, source.stream, Lineage("new", make_ts(days=9)))
    assert collect_rows(job.warehouse.read(FACT_EVENTS)) == [
        (1, 7, "stored", make_ts(), "old", make_ts()),
        (2, 7, "view", make_ts(), "new", make_ts(days=9)),
    ]


def test_late_event_merges_two_existing_sessions(job, exports):
    exports.land(click(1), click(1, minutes=60), click(2, days=3000), ",1,view,,")
    activity.track_sessions(job, exports.stream)
    assert job.warehouse.read(activity.SESSIONS.table).count() == 3

    exports.land(click(1, minutes=30))
    exports.land(click(1, minutes=90, milliseconds=1))
    activity.track_sessions(job, exports.stream)
    past_timeout_ts = make_ts(minutes=90, milliseconds=1)
    assert collect_rows(job.warehouse.read(activity.SESSIONS.table)) == [
        (1, make_ts(), make_ts(minutes=60), 3),
        (1, past_timeout_ts, past_timeout_ts, 1),
        (2, make_ts(days=3000), make_ts(days=3000), 1),
    ]


def test_replayed_batch_is_not_double_counted(job, exports, tmp_path):
    exports.land(click(1, days=1), ",2,view,,", click(""))
    exports.land(click(1, days=-20_000))
    activity.track_user_spans(job, exports.stream)
    delete_last_commit(tmp_path)
    activity.track_user_spans(job, exports.stream)
    assert collect_rows(job.warehouse.read(activity.USER_SPANS.table)) == [
        (1, make_ts(days=-20_000), make_ts(days=1), 2),
        (2, None, None, 1),
    ]


def test_summary_is_updated_after_every_micro_batch(job, exports):
    observed_counts = []

    def record_counts_and_compute_spans(batch_df):
        observed_counts.append(
            collect_values(job.warehouse.read(activity.USER_SPANS.table), "events")
        )
        return prepare.activity_spans(prepare.project_events(batch_df))

    for _ in range(5):
        exports.land(click(1))
    activity.USER_SPANS.maintain(job, exports.stream, record_counts_and_compute_spans)
    assert observed_counts == [[], [1], [2], [3], [4]]


def test_hourly_counts_handle_clock_skew_and_batch_replay(job, exports, tmp_path):
    exports.land(click(1, minutes=59), click(1, days=3000), click(1, "NA"))
    activity.count_types_by_hour(job, exports.stream)
    delete_last_commit(tmp_path)
    exports.land(click(2, " View"), click(2, days=-20_000, milliseconds=-1))
    activity.count_types_by_hour(job, exports.stream)
    assert collect_rows(job.warehouse.read(activity.HOURLY_TYPE_COUNTS)) == [
        (make_ts(days=-20_000, hours=-1), "view", 1),
        (make_ts(), "view", 2),
        (make_ts(days=3000), "view", 1),
    ]


def test_job_with_trigger_interval_refreshes_sql_views_until_stopped(
    spark, warehouse, exports
):
    job = StreamJob(warehouse, "test", every="100 milliseconds")
    views.register_and_sync(warehouse)
    exports.land(click(1), click(1, minutes=50))
    exports.land(click(1, minutes=25))
    with ThreadPoolExecutor() as executor:
        future = executor.submit(activity.track_sessions, job, exports.stream)
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            for sessions_df in (
                warehouse.read(activity.SESSIONS.table),
                spark.table("live.sessions"),
            ):
                assert collect_rows(sessions_df) == [
                    (1, make_ts(), make_ts(minutes=50), 3)
                ]
            assert query.isActive
        finally:
            query.stop()
        future.result()


@pytest.mark.parametrize("line", ['0,1,view,,"90', "1704067200.5,1,view,,"])
def test_corrupt_row_fails_stream_before_batch_is_published(job, exports, line):
    # The line is intentionally malformed.
    exports.land(click(1), line)
    with pytest.raises(Exception, match="bad row|ill-formed timestamp"):
        ingest.prepare_events(job, exports.stream)
    assert job.warehouse.read(ingest.PREPARED_EVENTS).isEmpty()


def test_stream_fails_on_checkpoint_mismatch(job, exports):
    with job.warehouse.publishing() as draft:
        draft.marks["streams/test"] = {"stream": "an earlier checkpoint", "batch": 0}
    exports.land(click(1))
    with pytest.raises(Exception, match="lost or replaced"):
        activity.track_user_spans(job, exports.stream)


def test_orphan_status_changes_to_late_when_user_arrives(spark, job, tmp_path):
    def append_and_read_stream(table_name, rows):
        create_df(spark, TABLE_SCHEMAS[table_name], rows).write.mode("append").parquet(
            str(tmp_path / table_name)
        )
        return landing.parquet_stream(
            spark, str(tmp_path / table_name), TABLE_SCHEMAS[table_name]
        )

    def get_user_statuses():
        return dict(
            collect_rows(
                job.warehouse.read(monitors.USER_ARRIVALS.table), "user_id", "status"
            )
        )

    known_users_df = create_df(spark, {"user_id": "bigint"}, [(1,)])
    event_stream = append_and_read_stream(
        "event_feed",
        [(2, 0, 9, user_id, "view", make_ts()) for user_id in (1, 2, 3, None)],
    )
    user_stream = append_and_read_stream(
        "user_feed", [(2, 0, user_id, *[None] * 4) for user_id in (2, 4)]
    )
    monitors.track_user_arrivals(job, event_stream, user_stream, known_users_df)
    assert get_user_statuses() == {2: "on_time", 3: "orphan", 4: "no_events"}

    append_and_read_stream("user_feed", [(8, 0, 3, *[None] * 4)])
    monitors.track_user_arrivals(job, event_stream, user_stream, known_users_df)
    assert get_user_statuses() == {2: "on_time", 3: "late", 4: "no_events"}

    monitors.track_quality_metrics(
        StreamJob(job.warehouse, "flaws"), event_stream, known_users_df
    )
    counters_df = job.warehouse.read(monitors.DELIVERY_COUNTERS.table)
    assert collect_rows(counters_df) == [(2, 4, 0, 1, 0, 0, 3, 2)]
