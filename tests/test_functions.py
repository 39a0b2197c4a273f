from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, transform

from eventmart import Lineage
from eventmart.functions import cells, text, times
from tests.rows import create_df, collect_rows


def apply_column_function(spark, function, data_type, inputs):
    """Apply a column function and return a dict mapping each input to its result."""
    df = create_df(spark, {"value": data_type}, [(value,) for value in inputs])
    table = df.select("value", function(col("value")).alias("result")).toArrow()
    return dict(
        zip(table["value"].to_pylist(), table["result"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.missing_tokens_to_null,
            {
                "": None,
                "NA": None,
                "null": None,
                "Null": "Null",
                " NA": " NA",
                " ": " ",
            },
        ),
        (
            text.blank_to_null,
            {
                " A b ": "A b",
                "   ": None,
                "": None,
                "\t": "\t",
                "\xa0x": "\xa0x",
                "NaN": "NaN",
            },
        ),
        (
            text.normalize_text,
            {
                " VIEW ": "view",
                "  ": "",
                "\tView": "\tview",
                "ÉVAL": "éval",
                None: None,
            },
        ),
        (
            cells.parse_id,
            {
                "7.9": 7,
                "-7.9": -7,
                " +007 ": 7,
                "9007199254740993": 2**53 + 1,
                "9223372036854775807.9": 2**63 - 1,
                **dict.fromkeys(
                    ["9223372036854775808", "x", "7.", "1e3", "\t7", "7\n", "٣"]
                ),
            },
        ),
        (
            cells.parse_epoch,
            {
                "-1": -1,
                "9" * 13: 10**13 - 1,
                **dict.fromkeys(["1" * 14, "+5", "5.0", " 5"]),
            },
        ),
        (
            cells.parse_time,
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
                "0001-01-01 00:00:00.5": datetime(1, 1, 1, microsecond=500_000),
                **dict.fromkeys(["2023-02-29", "0000-01-01", "2024", "now"]),
                **dict.fromkeys(["2024-01-01 24:00:00", "2024-01-01 10:00:00+02:00"]),
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_function(spark, function, expected):
    assert apply_column_function(spark, function, "string", expected) == expected


def test_csv_lines_split_into_fields_unless_quoting_is_malformed(spark):
    def parse_fields(line):
        return transform(cells.split_csv_line(line), cells.unquote)

    expected = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",,""': ["a,b", 'say "hi"', "", ""],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"",' * 50_000: [""] * 50_001,
        **dict.fromkeys(['"open', 'in"side', '"a"b', ' "a"']),
    }
    assert apply_column_function(spark, parse_fields, "string", expected) == expected


def test_epochs_convert_to_utc_regardless_of_session_timezone(spark):
    expected = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        1710037800000: datetime(2024, 3, 10, 2, 30),
        -62135596800000: datetime(1, 1, 1),
        253402300799999: datetime(9999, 12, 31, 23, 59, 59, 999_000),
        None: None,
    }
    assert (
        apply_column_function(spark, times.epoch_ms_to_timestamp, "bigint", expected)
        == expected
    )


@pytest.mark.parametrize("millis", [-62135596800001, 253402300800000, 2**63 - 1])
def test_out_of_range_epoch_raises(spark, millis):
    with pytest.raises(PySparkException, match="outside the years"):
        apply_column_function(spark, times.epoch_ms_to_timestamp, "bigint", [millis])


def test_durations_ignore_session_timezone_dst_transitions(spark):
    def micros_since_midnight(ts):
        return times.micros_between(times.timestamp_literal(datetime(2024, 3, 10)), ts)

    new_york_dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    result = apply_column_function(
        spark, micros_since_midnight, "timestamp_ntz", [new_york_dst_gap_ts]
    )
    assert result == {new_york_dst_gap_ts: 9_000_000_001}


def test_time_bucket_size_must_be_whole_seconds(spark):
    with pytest.raises(ValueError, match="whole seconds"):
        times.time_bucket_index(col("time"), timedelta(milliseconds=1500))


def test_timezone_aware_load_timestamp_is_stored_as_utc(spark):
    lineage = Lineage(
        "shop", datetime(2024, 2, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    )
    assert collect_rows(lineage.stamp(spark.range(1))) == [
        (0, "shop", datetime(2024, 2, 1))
    ]
