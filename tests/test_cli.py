"""End-to-end CLI tests, from input files to printed reports."""

import pytest

from eventmart.cli import main
from eventmart.plans import setup
from eventmart.tables import (
    ARCHIVED_EVENTS,
    DIM_USERS,
    EXPORT_COLUMNS,
    FACT_EVENTS,
    CORRECTION_COLUMNS,
    RAW_EVENTS,
    RAW_USERS,
)
from eventmart.warehouse_reports import REPORTS
from tests.rows import make_ts, create_df, collect_rows, collect_values, write_lines


def run(*args):
    assert main([str(arg) for arg in args]) == 0


@pytest.fixture
def export(tmp_path):
    lines = [
        "timestamp,visitorid,event,itemid,transactionid",
        "1704067200000,7, View ,1,",
    ]
    return write_lines(tmp_path / "exports" / "export.csv", *lines)


def test_layers_can_be_run_individually(spark, warehouse, export, tmp_path, capsys):
    run("create-tables", warehouse.location)
    capsys.readouterr()
    run("prepare-export", export, tmp_path / "prepared", "--first-id", 5)
    run("load-raw", warehouse.location, *capsys.readouterr().out.split())
    run(
        "build-staging",
        warehouse.location,
        "--source",
        "shop",
        "--load-ts",
        "2024-01-02",
    )
    run("build-dds", warehouse.location)
    assert collect_rows(warehouse.read(FACT_EVENTS)) == [
        (5, 7, "view", make_ts(), "shop", make_ts(days=1))
    ]

    run("check-staging", warehouse.location)
    assert "null_event_ts" in capsys.readouterr().out
    join_sql = "SELECT event_id FROM stg.events JOIN dds.dim_users USING (user_id)"
    run("sql", warehouse.location, join_sql, "--save", tmp_path / "answer")
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(5,)]


def test_keep_token_preserves_country_code_matching_null_token(
    warehouse, tmp_path, capsys
):
    users = write_lines(tmp_path / "u.csv", ",".join(RAW_USERS.columns), "7,N/A,NA")
    events = write_lines(tmp_path / "e.csv", ",".join(RAW_EVENTS.columns))
    run("load-delivery", warehouse.location, users, events, "--keep-token", "NA")
    assert collect_rows(warehouse.read(DIM_USERS), "email", "country") == [(None, "NA")]
    assert "orphan_events_dds" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["ingest-events", "stream-events"])
def test_loads_folder_of_event_files(warehouse, tmp_path, command):
    write_lines(
        tmp_path / "in" / "e.csv", "event_id,user_id,event_type,event_ts", "1,7,view,"
    )
    run(command, warehouse.location, tmp_path / "in")
    assert collect_values(warehouse.read(RAW_EVENTS), "event_id") == [1]


def test_correction_compaction_archival_and_user_erasure(
    spark, warehouse, tmp_path, capsys
):
    # The email address is synthetic.
    users = write_lines(
        tmp_path / "u.csv", ",".join(RAW_USERS.columns), "7,a@mail.example"
    )
    events = write_lines(
        tmp_path / "e.csv", ",".join(RAW_EVENTS.columns), "1,,view,01/01/2024"
    )
    create_df(spark, CORRECTION_COLUMNS, [(1, 1, "user_id", "7")]).write.parquet(
        str(tmp_path / "mends")
    )
    run("load-raw", warehouse.location, users, events, "--lenient-times")
    run("hold-rejected", warehouse.location)
    run("reload-mended", warehouse.location, tmp_path / "mends")
    run("compact", warehouse.location, "raw.events", "--file-mb", 1)
    for command in ("recover-times", "build-staging", "build-dds"):
        run(command, warehouse.location)
    run("archive-events", warehouse.location, "2024-01-02")
    assert collect_rows(warehouse.read(ARCHIVED_EVENTS)) == [(1, 7, "view", make_ts())]

    capsys.readouterr()
    run("list-expired", warehouse.location, "--keep-versions", 1)
    expired = capsys.readouterr().out
    assert "raw/events" in expired and "_versions" in expired
    run("erase-users", warehouse.location, "A@mail.example")
    assert (
        warehouse.read(FACT_EVENTS).isEmpty()
        and warehouse.read(ARCHIVED_EVENTS).isEmpty()
    )


def test_model_command_saves_trained_model(spark, odd_data, tmp_path):
    run("model", "score_abnormal_visitors", odd_data, tmp_path)
    assert (tmp_path / "ordinary_behaviour.json").exists()


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_runs_on_empty_warehouse(warehouse, report, capsys):
    setup.create_tables(warehouse)
    run("analyze", warehouse.location, report)
    assert capsys.readouterr().out.startswith("+-")


def test_query_command_prints_results(spark, shop_data, capsys):
    run("query", "dds_event_type_counts", shop_data)
    assert "add_to_cart" in capsys.readouterr().out


def test_invalid_input_logs_error_and_exits_nonzero(warehouse, tmp_path, caplog):
    assert main(["load-export", warehouse.location, str(tmp_path / "absent.csv")]) == 1
    assert "there is no CSV input" in caplog.text

    bad_export = write_lines(
        tmp_path / "bad.csv", ",".join(EXPORT_COLUMNS), "noon,7,view,,"
    )
    assert main(["load-export", warehouse.location, bad_export]) == 1
    assert "ill-formed timestamp" in caplog.text
