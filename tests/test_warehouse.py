"""Tests for warehouse publishing, constraints, SQL access and scratch storage."""

import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from eventmart.errors import (
    ConcurrentWriteError,
    ConstraintError,
    MissingTableError,
    WarehouseError,
)
from eventmart.plans import maintenance, setup, writes
from eventmart.sources import scratch, views
from eventmart.tables import DIM_USERS, FACT_EVENTS, LAYER_TABLES, RAW_EVENTS, RAW_USERS
from tests.rows import make_ts, create_df, collect_rows, store, collect_values


def make_fact_rows(*event_ids):
    return [
        (event_id, 7, "view", make_ts(days=event_id or 0), "shop", make_ts())
        for event_id in event_ids
    ]


def test_create_tables_is_idempotent_and_preserves_existing_tables(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(RAW_USERS)
    store(warehouse, FACT_EVENTS, make_fact_rows(1))
    setup.create_tables(warehouse)
    version = warehouse.snapshot().version
    setup.create_tables(warehouse)

    assert warehouse.snapshot().version == version
    assert warehouse.snapshot().tables() == LAYER_TABLES
    assert warehouse.read(RAW_USERS).dtypes == list(RAW_USERS.columns.items())
    assert collect_rows(warehouse.read(FACT_EVENTS)) == make_fact_rows(1)
    assert collect_rows(
        warehouse.spark.sql("SELECT * FROM dds.fact_events")
    ) == make_fact_rows(1)
    assert collect_rows(warehouse.spark.sql("SELECT * FROM stg.users")) == []


def test_draft_is_isolated_until_published_and_old_snapshots_stay_readable(
    spark, warehouse
):
    store(warehouse, FACT_EVENTS, make_fact_rows(1))
    old_snapshot = warehouse.snapshot()
    with warehouse.publishing() as draft:
        draft.replace(
            FACT_EVENTS, create_df(spark, FACT_EVENTS.columns, make_fact_rows(2))
        )
        assert collect_values(draft.read(FACT_EVENTS), "event_id") == [2]
        assert collect_values(warehouse.read(FACT_EVENTS), "event_id") == [1]
    assert collect_values(warehouse.read(FACT_EVENTS), "event_id") == [2]
    assert collect_values(old_snapshot.read(FACT_EVENTS), "event_id") == [1]


@pytest.mark.parametrize(
    "rows",
    [
        make_fact_rows(2, 2),
        make_fact_rows(None),
        [(2, 7, "", make_ts(), None, make_ts())],
        [(2, 7, "", None, "", make_ts())],
    ],
    ids=["repeated_key", "null_key", "null_source", "null_time"],
)
def test_constraint_violation_rolls_back_all_tables_in_draft(spark, warehouse, rows):
    setup.create_tables(warehouse)
    users_df = create_df(
        spark, DIM_USERS.columns, [(7, None, None, None, None, "shop", make_ts())]
    )
    with pytest.raises(ConstraintError), warehouse.publishing() as draft:
        draft.replace(DIM_USERS, users_df)
        draft.append(FACT_EVENTS, create_df(spark, FACT_EVENTS.columns, rows))
    assert warehouse.read(DIM_USERS).isEmpty()
    assert warehouse.read(FACT_EVENTS).isEmpty()


def test_insert_rejects_existing_key(spark, warehouse):
    store(warehouse, FACT_EVENTS, make_fact_rows(1))
    with pytest.raises(
        ConstraintError, match=r"repeated.*\[1]"
    ), warehouse.publishing() as draft:
        writes.insert(
            draft,
            FACT_EVENTS,
            create_df(spark, FACT_EVENTS.columns, make_fact_rows(1, 2)),
        )
    assert collect_rows(warehouse.read(FACT_EVENTS)) == make_fact_rows(1)


def test_try_insert_is_atomic(spark, warehouse):
    assert writes.try_insert(
        warehouse, FACT_EVENTS, create_df(spark, FACT_EVENTS.columns, make_fact_rows(1))
    )
    assert not writes.try_insert(
        warehouse,
        FACT_EVENTS,
        create_df(spark, FACT_EVENTS.columns, make_fact_rows(2, 2)),
    )
    assert collect_rows(warehouse.read(FACT_EVENTS)) == make_fact_rows(1)


def test_stale_draft_fails_without_overwriting_concurrent_write(warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.publishing() as stale_draft:
        stale_draft.create(RAW_USERS)
        with warehouse.publishing() as concurrent_draft:
            concurrent_draft.create(RAW_EVENTS)
    assert list(warehouse.snapshot().tables()) == [RAW_EVENTS.name]


def test_attached_appended_and_empty_tables_are_queryable_by_name(
    spark, warehouse, tmp_path
):
    create_df(spark, FACT_EVENTS.columns, make_fact_rows(1)).write.parquet(
        str(tmp_path / "old facts")
    )
    setup.create_tables(warehouse)
    with warehouse.publishing() as draft:
        draft.attach(FACT_EVENTS, str(tmp_path / "old facts"))
        draft.append(
            FACT_EVENTS, create_df(spark, FACT_EVENTS.columns, make_fact_rows(2, 3))
        )
    views.register_in_catalog(warehouse.snapshot())
    views.register_in_session(warehouse.snapshot())

    assert collect_rows(spark.sql("SELECT * FROM dds.fact_events")) == make_fact_rows(
        1, 2, 3
    )
    assert collect_rows(spark.sql("SELECT * FROM dds_fact_events")) == make_fact_rows(
        1, 2, 3
    )
    assert spark.table("stg.users").dtypes == list(DIM_USERS.columns.items())
    assert spark.table("stg.users").isEmpty()


def test_attach_parquet_rejects_duplicate_keys_and_schema_mismatch(
    spark, warehouse, tmp_path
):
    facts_df = create_df(spark, FACT_EVENTS.columns, make_fact_rows(1))
    facts_df.write.parquet(str(tmp_path / "good"))
    facts_df.withColumn("event_ts", facts_df.event_ts.cast("date")).write.parquet(
        str(tmp_path / "dated")
    )

    setup.attach_parquet(warehouse, FACT_EVENTS, str(tmp_path / "good"))
    with pytest.raises(ConstraintError, match="null or repeated"):
        setup.attach_parquet(warehouse, FACT_EVENTS, str(tmp_path / "good"))
    with pytest.raises(ConstraintError, match="other types"):
        setup.attach_parquet(warehouse, FACT_EVENTS, str(tmp_path / "dated"))
    assert collect_rows(warehouse.read(FACT_EVENTS)) == make_fact_rows(1)


def test_compaction_preserves_rows_and_lets_old_folders_expire(spark, warehouse):
    events = [(event_id, 7, "view", make_ts()) for event_id in (3, 1, 2)]
    for event in events:
        with warehouse.publishing() as draft:
            draft.append(RAW_EVENTS, create_df(spark, RAW_EVENTS.columns, [event]))
    uncompacted_folders = warehouse.snapshot().folders(RAW_EVENTS)
    assert maintenance.compact(warehouse, RAW_EVENTS) == 3
    unpublished_draft = warehouse.draft()
    unpublished_draft.append(
        RAW_EVENTS, create_df(spark, RAW_EVENTS.columns, [(4, 7, "view", make_ts())])
    )

    assert collect_rows(warehouse.read(RAW_EVENTS)) == sorted(events)
    assert maintenance.expired_folders(warehouse, keep_versions=2) == []
    assert (
        maintenance.expired_folders(warehouse, keep_versions=1) == uncompacted_folders
    )


def test_scope_deletes_only_scratch_folders_created_inside_it(spark):
    outer_path = urlparse(scratch.create_scoped_folder(spark, "test")).path
    with scratch.scope():
        inner_path = urlparse(scratch.create_scoped_folder(spark, "test")).path
        assert os.path.isdir(inner_path)
    assert os.path.isdir(outer_path)
    assert not os.path.exists(inner_path)


def test_materialization_slot_deletes_previous_files_on_next_store(spark):
    slot = scratch.MaterializationSlot()
    first_df = slot.store(spark.range(3))
    paths = [urlparse(path).path for path in first_df.inputFiles()]
    with scratch.scope():
        second_df = slot.store(first_df.selectExpr("id + 1 AS id"))
    assert collect_values(second_df, "id") == [1, 2, 3]
    assert paths and not any(map(os.path.exists, paths))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        scratch.create_scoped_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
