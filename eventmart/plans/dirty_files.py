"""Jobs for potentially malformed CSV files: each line is accepted or quarantined with a reason.

They take a DataFrame of lines, as read from a folder by
:func:`eventmart.sources.csv_lines.read_lines`.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from eventmart.functions.cells import EVENTS_LAYOUT, EXPORT_LAYOUT, USERS_LAYOUT, Layout
from eventmart.functions.times import epoch_ms_to_timestamp
from eventmart.operators import merge
from eventmart.plans import quarantine, writes
from eventmart.sources import csv_lines
from eventmart.sources.scratch import materialize
from eventmart.sources.warehouse import Transaction, Warehouse
from eventmart.tables import RAW_EVENTS, RAW_USERS

log = logging.getLogger(__name__)


def validate_exports(lines_df: DataFrame) -> DataFrame:
    """Report whether each export file's header, quoting and timestamps are valid for preparation."""
    headers_df = csv_lines.read_headers(lines_df, EXPORT_LAYOUT)
    parsed_df = csv_lines.parse(
        lines_df, headers_df, {"timestamp": EXPORT_LAYOUT["timestamp"]}
    )
    bad_pos = when(col("problem").isNotNull(), col("line_pos"))
    counts_df = (
        parsed_df.select("file_name", bad_pos.alias("bad_pos"))
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            count("bad_pos").alias("bad_lines"),
            F.min("bad_pos").alias("first_bad_pos"),
        )
    )
    has_all_columns = col("missing_columns") == ""
    return headers_df.join(counts_df, "file_name", "left").select(
        "file_name",
        "missing_columns",
        zeroifnull("data_lines").alias("data_lines"),
        when(has_all_columns, zeroifnull("bad_lines")).alias("bad_lines"),
        when(has_all_columns, col("first_bad_pos")).alias("first_bad_pos"),
        (has_all_columns & col("first_bad_pos").isNull()).alias("accepted"),
    )


def scan_exports(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Return typed rows from export files with all columns; ``ok`` is false for invalid lines."""
    with warehouse.publishing() as txn:
        parsed_df = _parse_and_quarantine(
            txn, lines_df, EXPORT_LAYOUT, required=[], origin="export files"
        )
    return parsed_df.filter(~col("problem").eqNullSafe(csv_lines.REJECTED_FILE)).select(
        "line_pos",
        "file_name",
        col("problem").isNull().alias("ok"),
        epoch_ms_to_timestamp(col("timestamp")).alias("event_ts"),
        "visitorid",
        "event",
        "itemid",
        "transactionid",
    )


def ingest_users(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Upsert users files into RAW and return the outcome of every data line.

    A user's last valid line is ``inserted`` or ``updated``, earlier valid lines are ``superseded``
    and all other lines are ``rejected``.
    """
    with warehouse.publishing() as txn:
        txn.create(RAW_USERS)
        parsed_df = _parse_and_quarantine(
            txn, lines_df, USERS_LAYOUT, required=["user_id"], origin="users files"
        )
        valid_df = _filter_valid_lines(parsed_df, USERS_LAYOUT)
        existing_df = merge.prune_to_batch(txn.read(RAW_USERS), valid_df, "user_id")
        upserts_df = materialize(
            merge.last_per_key(valid_df, ["user_id"], ["line_pos"])
            .join(
                existing_df.select("user_id", lit("updated").alias("outcome")),
                "user_id",
                "left",
            )
            .fillna({"outcome": "inserted"})
        )
        writes.upsert(txn, RAW_USERS, upserts_df)
    return _with_outcomes(parsed_df, upserts_df, USERS_LAYOUT, losers="superseded")


def ingest_events(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Append new events from events files to RAW and return the outcome of every data line.

    The first valid line of a new id is ``inserted``, other valid lines are ``ignored`` and
    the rest are ``rejected``.
    """
    with warehouse.publishing() as txn:
        txn.create(RAW_EVENTS)
        id_cols = ["event_id", "user_id"]
        parsed_df = _parse_and_quarantine(
            txn, lines_df, EVENTS_LAYOUT, required=id_cols, origin="events files"
        )
        new_events_df = merge.find_new_rows(
            _filter_valid_lines(parsed_df, EVENTS_LAYOUT),
            txn.read(RAW_EVENTS),
            "event_id",
            ["line_pos"],
        )
        inserts_df = materialize(new_events_df.withColumn("outcome", lit("inserted")))
        txn.append(RAW_EVENTS, inserts_df, check_key=False)
    return _with_outcomes(parsed_df, inserts_df, EVENTS_LAYOUT, losers="ignored")


def _parse_and_quarantine(
    txn: Transaction,
    lines_df: DataFrame,
    layout: Layout,
    required: list[str],
    origin: str,
) -> DataFrame:
    """Parse every line once, and quarantine rejected files and invalid lines."""
    headers_df = csv_lines.read_headers(lines_df, layout)
    is_invalid = col("problem").isNotNull()
    parsed_df = materialize(
        csv_lines.parse(lines_df, headers_df, layout, required).withColumn(
            "line_text", when(is_invalid, col("line_text"))
        )
    )
    rejected_files_df = headers_df.filter(col("missing_columns") != "").withColumn(
        "problem", lit(csv_lines.REJECTED_FILE)
    )
    file_count = quarantine.quarantine_rows(
        txn, quarantine.REJECTED_FILES, rejected_files_df, origin
    )
    invalid_lines_df = parsed_df.filter(is_invalid)
    line_count = quarantine.quarantine_rows(
        txn, quarantine.REJECTED_LINES, invalid_lines_df, origin
    )
    log.info(
        "%s: refused %d files and quarantined %d lines", origin, file_count, line_count
    )
    return parsed_df


def _filter_valid_lines(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    return parsed_df.filter(col("problem").isNull()).select("line_pos", *layout)


def _with_outcomes(
    parsed_df: DataFrame, written_df: DataFrame, layout: Layout, losers: str
) -> DataFrame:
    # Join on the unique line position to avoid skew from heavily duplicated keys.
    default_outcome = when(col("problem").isNull(), losers).otherwise("rejected")
    return parsed_df.join(
        written_df.select("line_pos", "outcome"), "line_pos", "left"
    ).select("line_pos", coalesce("outcome", default_outcome).alias("outcome"), *layout)
