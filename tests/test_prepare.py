from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from eventmart.errors import MissingColumnsError
from eventmart.functions.cells import EVENTS_LAYOUT, USERS_LAYOUT
from eventmart.plans import prepare
from eventmart.sources import csv_files
from tests.rows import make_ts, collect_rows, write_lines

HEADER = "timestamp,visitorid,event,itemid,transactionid"


def read(spark, path, layout):
    return collect_rows(csv_files.scan(spark, path, layout), *layout)


def test_split_export_creates_one_event_per_row_and_one_user_per_visitor(
    spark, tmp_path
):
    export_path = write_lines(
        tmp_path / "export.csv",
        "note,event,transactionid,visitorid,itemid,timestamp",
        "a,view,,20,501,1704067260500",
        "b, VIEW ,,10,not an id,1704067200000",
        "c,NaN,9001,20,501,-1",
        "a,view,,20,501,1704067260500",
        "d,view,,,501,1704067200000",
        "e,view,,30",
    )
    prepared = prepare.split_export(
        spark, export_path, str(tmp_path / "out"), first_id=11
    )

    view_ts = make_ts(seconds=60.5)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_000)
    assert (prepared.users, prepared.events) == (3, 6)
    assert read(spark, prepared.events_path, EVENTS_LAYOUT) == [
        (11, 20, "view", view_ts),
        (12, 10, " VIEW ", make_ts()),
        (13, 20, None, pre_epoch_ts),
        (14, 20, "view", view_ts),
        (15, None, "view", make_ts()),
        (16, 30, "view", None),
    ]
    assert read(spark, prepared.users_path, USERS_LAYOUT) == [
        (10, None, None, make_ts(), make_ts()),
        (20, None, None, pre_epoch_ts, view_ts),
        (30, None, None, None, None),
    ]


def test_users_are_written_sorted_by_id_with_header(spark, tmp_path):
    visitor_ids = [(i * 7919) % 1000 - 500 for i in range(1000)]
    export_path = write_lines(
        tmp_path / "export.csv", HEADER, *(f"0,{v},view,," for v in visitor_ids)
    )
    prepared = prepare.split_export(spark, export_path, str(tmp_path / "out"))

    written_ids = []
    for part_file in sorted(Path(urlparse(prepared.users_path).path).glob("*.csv")):
        header, *lines = part_file.read_text().splitlines()
        assert header == "user_id,email,country,created_at,updated_at"
        written_ids += [int(line.split(",")[0]) for line in lines]
    assert written_ids == sorted(visitor_ids)


def test_output_is_replaced_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    prepare.split_export(
        spark, write_lines(tmp_path / "1.csv", HEADER, "0,1,a", "0,1,b"), output_dir
    )
    second_output = prepare.split_export(
        spark, write_lines(tmp_path / "2.csv", HEADER, ",2,c,,"), output_dir
    )
    with pytest.raises(Exception, match="ill-formed timestamp"):
        prepare.split_export(
            spark, write_lines(tmp_path / "3.csv", HEADER, "noon,3,d,,"), output_dir
        )

    assert prepare.get_current_output(spark, output_dir) == second_output
    assert read(spark, second_output.events_path, EVENTS_LAYOUT) == [(1, 2, "c", None)]


@pytest.mark.parametrize(
    ("lines", "error", "complaint"),
    [
        (None, FileNotFoundError, "no CSV input"),
        (
            [],
            MissingColumnsError,
            "'event', 'itemid', 'timestamp', 'transactionid', 'visitorid'",
        ),
        (
            ["timestamp,visitorid,Event,transactionid"],
            MissingColumnsError,
            r"\['event', 'itemid']",
        ),
        ([HEADER, "0,1,view,,", "253402300800000,,,,"], Exception, "outside the years"),
        ([HEADER, "1704067200.5,1,view,,"], Exception, "ill-formed timestamp"),
        ([HEADER, '0,1,view,,"90'], Exception, "bad row"),
    ],
    ids=[
        "absent",
        "empty",
        "wrong_columns",
        "impossible_time",
        "fractional_epoch",
        "cut_off",
    ],
)
def test_invalid_export_fails_before_writing_output(
    spark, tmp_path, lines, error, complaint
):
    if lines is not None:
        write_lines(tmp_path / "export.csv", *lines)
    with pytest.raises(error, match=complaint):
        prepare.split_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
