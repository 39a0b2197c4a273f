"""Test compaction, archival, vacuum, user erasure and row correction. All emails are synthetic."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from eventmart import Lineage
from eventmart.errors import ConstraintError
from eventmart.plans import erasure, maintenance, mending, prepare, raw, staging, star
from eventmart.plans.mending import ReloadCounts
from eventmart.sources.warehouse import Transaction
from eventmart.tables import (
    ARCHIVED_EVENTS,
    EXPORT_COLUMNS,
    FACT_EVENTS,
    QUARANTINED_EVENTS,
    QUARANTINED_USERS,
    LAYER_TABLES,
    CORRECTION_COLUMNS,
    RAW_EVENTS,
    RAW_USERS,
    STG_EVENTS,
)
from tests.rows import (
    make_ts,
    create_df,
    collect_rows,
    store,
    collect_values,
    write_lines,
)

LINEAGE = Lineage("shop", make_ts(days=35))
EVENTS = [
    (1, 1, "a", make_ts()),
    (2, 2, "b", make_ts()),
    (3, None, "c", make_ts()),
    (4, 2, "d", make_ts(days=9)),
]


@pytest.fixture
def merged(warehouse):
    """Load two users and four events through all layers; the null-user event stays in raw only."""
    emails = {1: " Gone@Mail.Example", 2: "stays@mail.example"}
    store(warehouse, RAW_USERS, [(*user, None, None, None) for user in emails.items()])
    store(warehouse, RAW_EVENTS, EVENTS)
    staging.rebuild(warehouse, LINEAGE)
    star.merge_staging(warehouse)
    return warehouse


def copy_to_unowned_folder(folder):
    """Copy a data folder to a path that this process did not allocate, and return that path."""
    copy_path = f"{folder}0"
    shutil.copytree(urlparse(folder).path, urlparse(copy_path).path)
    return copy_path


def test_incremental_staging_after_compaction_is_noop(merged):
    maintenance.compact(merged, RAW_EVENTS)
    version = merged.snapshot().version
    staging.catch_up(merged)
    assert merged.snapshot().version == version


def test_incremental_staging_picks_up_rows_appended_before_compaction(spark, merged):
    with merged.publishing() as txn:
        txn.append(
            RAW_EVENTS, create_df(spark, RAW_EVENTS.columns, [(5, 2, "new", make_ts())])
        )
    maintenance.compact(merged, RAW_EVENTS)
    staging.catch_up(merged)
    assert collect_values(merged.read(STG_EVENTS), "event_id") == [1, 2, 4, 5]


def test_compaction_that_loses_rows_is_not_committed(warehouse, monkeypatch):
    store(warehouse, RAW_EVENTS, EVENTS)
    original_replace = Transaction.replace
    monkeypatch.setattr(
        Transaction,
        "replace",
        lambda txn, table, df, **_: original_replace(txn, table, df.limit(3)),
    )
    with pytest.raises(ConstraintError, match="lose"):
        maintenance.compact(warehouse, RAW_EVENTS)
    assert collect_rows(warehouse.read(RAW_EVENTS)) == EVENTS


def test_archiving_moves_only_old_merged_events_and_is_idempotent(merged):
    facts = collect_rows(merged.read(FACT_EVENTS))
    assert [maintenance.archive_events(merged, make_ts(days=9)) for _ in range(2)] == [
        2,
        0,
    ]
    assert collect_rows(merged.read(ARCHIVED_EVENTS)) == EVENTS[:2]
    assert collect_rows(merged.read(RAW_EVENTS)) == EVENTS[2:]
    assert collect_rows(merged.read(FACT_EVENTS)) == facts


def test_vacuum_deletes_only_superseded_folders_written_by_this_process(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path / "prepared")
    export = write_lines(
        tmp_path / "export.csv", ",".join(EXPORT_COLUMNS), "0,7,view,,"
    )
    old_csvs, new_csvs = (
        prepare.split_export(spark, export, output_dir) for _ in range(2)
    )
    store(warehouse, RAW_EVENTS, EVENTS[:1])
    (superseded_folder,) = warehouse.snapshot().folders(RAW_EVENTS)
    unowned_folder = copy_to_unowned_folder(superseded_folder)
    store(warehouse, RAW_EVENTS, EVENTS[1:])

    deleted_folders = maintenance.vacuum_expired(warehouse, prepared=output_dir)
    assert deleted_folders == [
        old_csvs.users_path.removesuffix("/users"),
        superseded_folder,
    ]
    assert maintenance.vacuum_expired(warehouse, prepared=output_dir) == []
    assert maintenance.expired_folders(warehouse, 1, output_dir) == [unowned_folder]
    assert len(maintenance.expired_notes(warehouse, 1, output_dir)) == 2
    assert collect_rows(warehouse.read(RAW_EVENTS)) == EVENTS[1:]
    assert (
        collect_rows(maintenance.read_all_stored_rows(warehouse, RAW_EVENTS)) == EVENTS
    )
    assert Path(urlparse(new_csvs.events_path).path).exists()


def test_erasure_removes_user_from_all_layers_and_owned_storage(merged):
    unowned_folder = copy_to_unowned_folder(merged.snapshot().folders(STG_EVENTS)[0])
    result = erasure.erase_users(merged, ["gone@mail.example ", "other@mail.example"])
    assert result == erasure.ErasureResult(
        dict.fromkeys(LAYER_TABLES, 1), leftovers=[unowned_folder]
    )
    for table in LAYER_TABLES.values():
        assert {2} == set(collect_values(merged.read(table), "user_id")) - {None}
        stored_user_ids = collect_values(
            maintenance.read_all_stored_rows(merged, table), "user_id"
        )
        assert (1 in stored_user_ids) == (table is STG_EVENTS)
    assert collect_values(merged.read(RAW_EVENTS), "event_id") == [2, 3, 4]

    version = merged.snapshot().version
    assert not any(erasure.erase_users(merged, ["gone@mail.example"]).rows.values())
    assert merged.snapshot().version == version


def test_rejected_row_is_quarantined_corrected_and_loaded_once(
    spark, warehouse, tmp_path
):
    users_csv = write_lines(
        tmp_path / "users.csv", ",".join(RAW_USERS.columns), ",,DE,2024-01-01"
    )
    events_csv = write_lines(
        tmp_path / "events.csv", ",".join(RAW_EVENTS.columns), "5,,view"
    )
    raw.load_csv(warehouse, users_csv, events_csv)
    mending.stage_rejected_rows(warehouse)
    corrections_df = create_df(
        spark, CORRECTION_COLUMNS, [(1, 1, "user_id", "x"), (2, 1, "user_id", "7")]
    )
    assert mending.reload(warehouse, corrections_df) == {
        "raw.users": ReloadCounts(submitted=1, held=0),
        "raw.events": ReloadCounts(submitted=0, held=1),
    }
    assert collect_rows(warehouse.read(RAW_USERS)) == [(7, None, "DE", make_ts(), None)]

    mending.stage_rejected_rows(warehouse)
    assert warehouse.read(QUARANTINED_USERS).isEmpty()
    assert collect_rows(warehouse.read(QUARANTINED_EVENTS)) == [
        (2, "5", None, "view", None)
    ]


def test_recovered_timestamps_apply_as_corrections_on_reload(warehouse):
    timestamps = ["01/01/2024 02:00:00.5+01", "2024-01-01", "noon"]
    store(
        warehouse,
        QUARANTINED_EVENTS,
        [(key, str(key), "7", "a", ts) for key, ts in enumerate(timestamps)],
    )
    mending.recover_times(warehouse)
    corrections_df = warehouse.read(mending.RECOVERED_TIMES)
    assert collect_rows(corrections_df, "reject_id", "new_text") == [
        (0, "2024-01-01 01:00:00.5")
    ]
    mending.reload(warehouse, corrections_df)
    assert collect_values(warehouse.read(RAW_EVENTS), "event_ts") == [
        make_ts(),
        make_ts(hours=1, seconds=0.5),
    ]
