"""Test the staging layer, the star schema and the end-to-end jobs. All emails are synthetic."""

import pytest

from eventmart import Lineage
from eventmart.errors import ConstraintError
from eventmart.functions.times import utc_now
from eventmart.plans import drills, end_to_end, quarantine, setup, staging, star
from eventmart.quality import reports
from eventmart.tables import (
    DIM_USERS,
    FACT_EVENTS,
    RAW_EVENTS,
    RAW_USERS,
    STG_EVENTS,
    STG_USERS,
    USER_COLUMNS,
)
from tests.rows import (
    make_ts,
    create_df,
    collect_rows,
    store,
    collect_values,
    write_lines,
)

MONDAY = Lineage("shop", make_ts(days=35))
TUESDAY = Lineage("app", make_ts(days=36))
EXPORT_LINES = [
    "timestamp,visitorid,event,itemid,transactionid",
    "1704067260500,20,view,501,",
    "1704067200000,10, VIEW ,502,",
    "1704153600001,20,Purchase,501,9001",
    "1704067260500,20,view,501,",
    "1704067260500,,view,501,",
]


@pytest.fixture
def loaded(warehouse):
    """Return a warehouse with two users and three events (one incomplete) in the RAW layer."""
    setup.create_tables(warehouse)
    user_rows = [
        (1, " A@Mail.Example ", "  ", make_ts(), make_ts(days=1)),
        (2, "\t", "NaN", None, None),
    ]
    event_rows = [
        (1, 1, " VIEW ", make_ts()),
        (2, 9, "  ", make_ts(days=2)),
        (3, 1, "x", None),
    ]
    store(warehouse, RAW_USERS, user_rows)
    store(warehouse, RAW_EVENTS, event_rows)
    return warehouse


def run_load(warehouse, lineage):
    staging.rebuild(warehouse, lineage)
    star.merge_staging(warehouse)


def test_staging_normalizes_strings_and_drops_incomplete_events(loaded):
    staging.rebuild(loaded, MONDAY)
    assert collect_rows(loaded.read(STG_USERS), "user_id", "email", "country") == [
        (1, "A@Mail.Example", None),
        (2, "\t", "NaN"),
    ]
    assert collect_rows(loaded.read(STG_EVENTS), "event_id", "event_type") == [
        (1, "view"),
        (2, ""),
    ]


def test_staging_tables_share_load_ts_defaulting_to_current_time(loaded):
    start_ts = utc_now()
    staging.rebuild(loaded)
    (load_ts,) = set(collect_values(loaded.read(STG_USERS), "load_ts"))
    assert set(collect_values(loaded.read(STG_EVENTS), "load_ts")) == {load_ts}
    assert start_ts <= load_ts <= utc_now()


def test_raw_deletes_propagate_to_staging_but_not_star_schema(loaded):
    run_load(loaded, MONDAY)
    store(loaded, RAW_USERS, [(1, None, None, make_ts(days=-9), None)])
    store(
        loaded,
        RAW_EVENTS,
        [(1, 2, "rewritten", make_ts(days=9)), (4, 1, "new", make_ts())],
    )
    run_load(loaded, TUESDAY)

    assert collect_values(loaded.read(STG_EVENTS), "event_id") == [1, 4]
    assert collect_rows(loaded.read(DIM_USERS)) == [
        (1, None, None, make_ts(days=-9), None, "app", TUESDAY.load_ts),
        (2, "\t", "NaN", None, None, "shop", MONDAY.load_ts),
    ]
    assert collect_rows(loaded.read(FACT_EVENTS)) == [
        (1, 1, "view", make_ts(), "shop", MONDAY.load_ts),
        (2, 9, "", make_ts(days=2), "shop", MONDAY.load_ts),
        (4, 1, "new", make_ts(), "app", TUESDAY.load_ts),
    ]


def test_incremental_staging_is_noop_when_raw_is_unchanged(loaded):
    staging.rebuild(loaded, MONDAY)
    version = loaded.snapshot().version
    staging.catch_up(loaded, TUESDAY)
    assert loaded.snapshot().version == version


def test_incremental_staging_after_raw_overwrite_updates_lineage_of_changed_rows_only(
    loaded,
):
    staging.catch_up(loaded, MONDAY)
    store(
        loaded,
        RAW_USERS,
        [(1, "A@Mail.Example", None, make_ts(), make_ts(days=1)), (2, *[None] * 4)],
    )
    store(loaded, RAW_EVENTS, [(1, 1, "view", make_ts()), (3, 1, "x", make_ts())])
    staging.catch_up(loaded, TUESDAY)
    assert collect_rows(loaded.read(STG_USERS), "user_id", "source") == [
        (1, "shop"),
        (2, "app"),
    ]
    assert collect_rows(loaded.read(STG_EVENTS), "event_id", "source") == [
        (1, "shop"),
        (3, "app"),
    ]


def test_merge_rereads_processed_staging_only_after_fact_table_overwrite(
    loaded, tmp_path
):
    run_load(loaded, MONDAY)
    store(loaded, FACT_EVENTS, [])
    star.merge_staging(loaded)
    assert collect_values(loaded.read(FACT_EVENTS), "event_id") == [1, 2]

    for path in tmp_path.glob("warehouse/stg/events/*/*.parquet"):
        # Corrupt the file so the merge fails if it reads it again.
        path.write_bytes(b"?" * path.stat().st_size)
    star.merge_staging(loaded)
    assert collect_values(loaded.read(FACT_EVENTS), "event_id") == [1, 2]


def test_default_applies_to_omitted_column_but_not_explicit_null(spark, warehouse):
    def make_user_df(user_id, source):
        return create_df(
            spark, USER_COLUMNS | {"source": "string"}, [(user_id, *[None] * 4, source)]
        )

    staging.insert(warehouse, STG_USERS, make_user_df(1, "own"), MONDAY)
    with pytest.raises(ConstraintError, match="source"):
        staging.insert(warehouse, STG_USERS, make_user_df(2, None), MONDAY)
    assert collect_rows(warehouse.read(STG_USERS)) == [
        (1, *[None] * 4, "own", MONDAY.load_ts)
    ]


def test_interrupted_star_load_leaves_dimension_write_uncommitted(loaded, tmp_path):
    phases_df = drills.interrupt_star_load(loaded, MONDAY)
    assert collect_rows(
        phases_df, "phase", "dds_users", "dds_events", "orphan_events"
    ) == [
        ("after_failure", 0, 0, 0),
        ("after_retry", 2, 2, 1),
        ("before", 0, 0, 0),
    ]
    assert len(list((tmp_path / "warehouse" / "dds" / "dim_users").iterdir())) == 2
    assert len(loaded.snapshot().folders(DIM_USERS)) == 1


def test_backfill_resolves_all_orphans_and_is_idempotent(loaded):
    run_load(loaded, MONDAY)
    inferred_users_df = star.backfill_orphans(loaded)
    assert collect_rows(inferred_users_df, "user_id", "source", "orphan_events") == [
        (9, "inferred", 1)
    ]
    orphan_count_df = reports.orphan_events(
        loaded.read(FACT_EVENTS), loaded.read(DIM_USERS)
    )
    assert collect_rows(orphan_count_df) == [(0,)]
    assert star.backfill_orphans(loaded).isEmpty()


def test_repair_spans_changes_only_created_and_updated_at_and_is_idempotent(warehouse):
    store(
        warehouse,
        DIM_USERS,
        [(1, "a@mail.example", "DE", make_ts(days=1), None, "shop", make_ts())],
    )
    store(
        warehouse,
        FACT_EVENTS,
        [(day, 1, "view", make_ts(days=day), "shop", make_ts()) for day in (2, 3)],
    )
    assert collect_values(star.repair_spans(warehouse), "changed") == [True]
    assert collect_values(star.repair_spans(warehouse), "changed") == [False]
    assert collect_rows(warehouse.read(DIM_USERS)) == [
        (1, "a@mail.example", "DE", make_ts(days=1), make_ts(days=3), "shop", make_ts())
    ]


def test_sort_by_frequency_breaks_ties_by_name(spark):
    events_df = create_df(
        spark,
        {"event_type": "string"},
        [(event_type,) for event_type in ["b", "c", "a", "c", "B"]],
    )
    sorted_rows = reports.sort_by_frequency(reports.type_counts(events_df)).collect()
    assert [tuple(row) for row in sorted_rows] == [
        ("c", 2),
        ("B", 1),
        ("a", 1),
        ("b", 1),
    ]


def test_null_profile_counts_nulls_in_raw_events(loaded):
    assert collect_rows(reports.null_profile(loaded.read(RAW_EVENTS))) == [(0, 0, 1)]


def test_export_loads_all_layers_and_subsequent_load_requires_new_ids(
    warehouse, tmp_path
):
    export_path = write_lines(tmp_path / "export.csv", *EXPORT_LINES)
    findings_df = end_to_end.load_export(warehouse, export_path, MONDAY)
    assert collect_rows(findings_df, "layer", "item", "cnt", "place") == [
        ("dds", "dds_events", 4, None),
        ("dds", "dds_users", 2, None),
        ("dds", "orphan_events_dds", 0, None),
        ("dds", "purchase", 1, 2),
        ("dds", "view", 3, 1),
        ("stg", "null_event_ts", 0, None),
        ("stg", "null_event_type", 0, None),
        ("stg", "null_user_id", 0, None),
        ("stg", "orphan_events", 0, None),
        ("stg", "purchase", 1, 2),
        ("stg", "stg.events", 4, None),
        ("stg", "stg.users", 2, None),
        ("stg", "view", 3, 1),
    ]
    assert collect_values(warehouse.read(quarantine.REJECTED_EVENTS), "event_id") == [5]

    initial_facts = collect_rows(warehouse.read(FACT_EVENTS))
    end_to_end.load_export(warehouse, export_path, TUESDAY)
    assert collect_rows(warehouse.read(FACT_EVENTS)) == initial_facts

    end_to_end.load_export(
        warehouse, export_path, TUESDAY, first_id=6, incremental=True
    )
    assert collect_values(warehouse.read(FACT_EVENTS), "event_id") == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
    ]
    assert warehouse.read(reports.FINDINGS).count() == 3 * 13
