"""Tests for reading and writing CSV files. All emails and corrupted lines are synthetic."""

import gzip
from datetime import datetime

import pytest

from eventmart.errors import MissingColumnsError
from eventmart.functions.cells import EVENTS_LAYOUT, USERS_LAYOUT
from eventmart.sources import csv_files, csv_lines
from eventmart.sources.csv_files import CsvFormat
from eventmart.sources.file_order import number_in_file_order
from eventmart.tables import EVENT_COLUMNS
from tests.rows import (
    make_ts,
    create_df,
    collect_rows,
    settings,
    collect_values,
    write_lines,
)

EVENTS_HEADER = "event_id,user_id,event_type,event_ts"


def scan_events(spark, path, **format_options):
    scanned = csv_files.scan(
        spark, str(path), EVENTS_LAYOUT, CsvFormat(**format_options)
    )
    return collect_rows(scanned, *EVENT_COLUMNS)


def test_columns_are_matched_by_exact_name(spark, tmp_path):
    path = write_lines(
        tmp_path / "events.csv",
        "﻿,Event_Type,event_ts,event_type,user_id,event_id,user_id",
        "0,decoy,2024-01-01, View ,7.0,1,99",
    )
    assert scan_events(spark, path) == [(1, 7, " View ", make_ts())]


def test_missing_values_become_null_and_empty_lines_are_skipped(spark, tmp_path):
    path = write_lines(
        tmp_path / "events.csv", EVENTS_HEADER, '1,2,"a,b"', "", '3,NaN,"",N/A'
    )
    assert scan_events(spark, path) == [(1, 2, "a,b", None), (3, None, None, None)]


def test_custom_null_tokens_and_timestamp_format(spark, tmp_path):
    path = write_lines(
        tmp_path / "events.csv", EVENTS_HEADER, "1,?,NA,02.01.2024 03:04"
    )
    rows = scan_events(
        spark, path, missing_tokens=["?"], time_format="dd.MM.yyyy HH:mm"
    )
    assert rows == [(1, None, "NA", datetime(2024, 1, 2, 3, 4))]


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "events.csv.gz"
    path.write_bytes(
        gzip.compress(f"{EVENTS_HEADER}\r\n1,2,view,2024-01-01\r\n".encode())
    )
    assert scan_events(spark, path) == [(1, 2, "view", make_ts())]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("x,2,view,2024-01-01", "ill-formed event_id in .*events.csv: x"),
        ("1,2,view,yesterday", "ill-formed event_ts"),
        ("1,2,view,2024-01-01,surplus", "bad row"),
        ('1,2,"view,2024-01-01', "bad row"),
        ('1,2,view,"2024-01-01', "bad row"),
        ('1,2,vi"ew,2024-01-01', "bad row"),
    ],
)
@pytest.mark.parametrize("multi_line", [False, True])
def test_malformed_row_fails_scan(spark, tmp_path, line, complaint, multi_line):
    path = write_lines(tmp_path / "events.csv", EVENTS_HEADER, line)
    with pytest.raises(Exception, match=complaint):
        scan_events(spark, path, multi_line=multi_line)


@pytest.mark.parametrize("multi_line", [False, True])
def test_unnamed_and_duplicate_columns_load_from_one_or_many_files(
    spark, tmp_path, multi_line
):
    header = f",{EVENTS_HEADER},user_id"
    lines = [f"0,{event_id},7,view,,8" for event_id in range(3)]
    quoted_header = ",".join(f'"{name}"' for name in header.split(","))
    write_lines(tmp_path / "one" / "all.csv", header, *lines)
    for i, header_variant in enumerate([header, quoted_header, f"\ufeff{header}"]):
        write_lines(tmp_path / "three" / f"{i}.csv", header_variant, "", lines[i])
    for folder in ("one", "three"):
        rows = scan_events(spark, tmp_path / folder, multi_line=multi_line)
        assert rows == [(event_id, 7, "view", None) for event_id in range(3)]


def test_lenient_mode_parses_common_timestamp_formats(spark, tmp_path):
    timestamps = {
        "2024-01-01T10:00:00Z": make_ts(hours=10),
        "2024-01-01 10:00": make_ts(hours=10),
        "2024-01-01 00:00:00.123456789": make_ts(microseconds=123_456),
        " 12/31/2023 23:30-0130 ": make_ts(hours=1),
    }
    lines = (f"{event_id},7,view,{text}" for event_id, text in enumerate(timestamps))
    path = write_lines(tmp_path / "events.csv", EVENTS_HEADER, *lines)
    assert [row[3] for row in scan_events(spark, path, lenient_times=True)] == list(
        timestamps.values()
    )
    with pytest.raises(Exception, match="ill-formed event_ts"):
        scan_events(spark, path)


def test_mismatched_headers_fail_instead_of_misaligning_columns(spark, tmp_path):
    write_lines(tmp_path / "a.csv", EVENTS_HEADER, "1,2,view,2024-01-01")
    write_lines(
        tmp_path / "b.csv",
        "user_id,event_id,event_type,event_ts",
        "2,3,view,2024-01-01",
    )
    with pytest.raises(Exception, match="ill-formed event_id in .*b.csv: user_id"):
        scan_events(spark, tmp_path)


def test_missing_files_and_columns_are_reported(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_events(spark, tmp_path / "absent.csv")
    with pytest.raises(MissingColumnsError) as exc_info:
        scan_events(
            spark, write_lines(tmp_path / "events.csv", "event_id,Event_ts,event_type")
        )
    assert exc_info.value.columns == ["event_ts", "user_id"]


def test_written_values_round_trip(spark, tmp_path):
    texts = [
        " padded ",
        "\t",
        'say "hi", twice',
        "back\\",
        "#hash",
        "two\nlines",
        "cr\r\nlf",
        None,
    ]
    events = [
        (2**63 - 1 - i, -i, text, make_ts(microseconds=i))
        for i, text in enumerate(texts)
    ]
    rows_written = csv_files.write(
        create_df(spark, EVENT_COLUMNS, events), str(tmp_path / "out")
    )
    assert rows_written == len(events)
    assert scan_events(spark, tmp_path / "out", multi_line=True) == sorted(events)


@pytest.mark.parametrize("split_bytes", ["2k", "13k", "128m"])
def test_row_numbers_follow_file_order_for_any_split_size(spark, tmp_path, split_bytes):
    for name, ids in {
        "a": range(5, 90),
        "b": range(0),
        "c": range(90, 2000),
        "d": [2000],
    }.items():
        write_lines(
            tmp_path / f"{name}.csv", EVENTS_HEADER, *(f"{i},1,view," for i in ids)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        scanned = csv_files.scan(spark, str(tmp_path), EVENTS_LAYOUT)
        numbered = number_in_file_order(scanned, "number", first=5)
        assert collect_rows(numbered, "number", "event_id") == [
            (i, i) for i in range(5, 2001)
        ]


def test_invalid_lines_are_tagged_with_first_error(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        "country,user_id,email,updated_at,created_at",
        '" DE",7.9,"NA",2024-01-01',
        "",
        'DE,1,"a@mail.example',
        "DE,1,,,,",
        "DE,x,,never",
        "DE,1,,never",
        "DE,null",
    )
    write_lines(
        tmp_path / "b.csv", "user_id,Email,country,created_at", "1,a@mail.example,DE,"
    )
    lines = csv_lines.read_lines(spark, str(tmp_path))
    headers = csv_lines.read_headers(lines, USERS_LAYOUT)
    parsed = csv_lines.parse(lines, headers, USERS_LAYOUT, required=["user_id"])

    assert collect_values(headers, "missing_columns") == ["", "email,updated_at"]
    assert collect_rows(parsed, "line_pos", "problem", "user_id", "country") == [
        (2, None, 7, " DE"),
        (4, "broken_quoting", None, None),
        (5, "too_many_cells", None, None),
        (6, "ill_formed_user_id", None, None),
        (7, "ill_formed_updated_at", None, None),
        (8, "missing_user_id", None, None),
        (10, "refused_file", None, None),
    ]
