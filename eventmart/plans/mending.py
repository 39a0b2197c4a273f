"""Correct rejected rows and reload them into RAW.

Quarantined rows are stored as text, keyed by ``reject_id``. A correction specifies a row, a column
and the new text. Once all its cells are valid, a row is removed from quarantine in the same
transaction that loads it, so it is never loaded twice.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    monotonically_increasing_id,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from eventmart.functions.cells import (
    EVENTS_LAYOUT,
    USERS_LAYOUT,
    Layout,
    parse_any_time,
    parse_id,
    parse_time,
)
from eventmart.functions.text import missing_tokens_to_null
from eventmart.operators.ordered import add_row_numbers
from eventmart.plans import quarantine, writes
from eventmart.sources import scratch
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import (
    FEED_ORDER_COLUMNS,
    QUARANTINED_EVENTS,
    QUARANTINED_USERS,
    CORRECTION_COLUMNS,
    RAW_EVENTS,
    RAW_USERS,
    Table,
)

log = logging.getLogger(__name__)

RECOVERED_TIMES = Table("quarantine.recovered_times", CORRECTION_COLUMNS)

_JOB = "mending"
_NEXT_ID_MARK = "mending/next_reject_id"
# Users load before events.
_RELOAD_TARGETS = (
    (QUARANTINED_USERS, USERS_LAYOUT, RAW_USERS, writes.upsert),
    (QUARANTINED_EVENTS, EVENTS_LAYOUT, RAW_EVENTS, writes.insert_unseen),
)


@dataclass(frozen=True)
class ReloadCounts:
    """The number of rows a reload submitted to RAW and the number still in quarantine."""

    submitted: int
    held: int


def stage_rejected_rows(warehouse: Warehouse) -> None:
    """Stage the rows rejected since the last call for correction, assigning each a reject id."""
    table_pairs = (
        (quarantine.REJECTED_USERS, QUARANTINED_USERS),
        (quarantine.REJECTED_EVENTS, QUARANTINED_EVENTS),
    )
    with scratch.scope(), warehouse.publishing() as txn:
        txn.create(*(table for pair in table_pairs for table in pair))
        reject_ids = reduce(
            DataFrame.union,
            (txn.read(target).select("reject_id") for _, target in table_pairs),
        )
        min_next_id = reject_ids.agg(zeroifnull(F.max("reject_id")) + 1).first()[0]
        next_id = max(min_next_id, txn.marks.get(_NEXT_ID_MARK, 1))
        for source, target in table_pairs:
            new_rows = txn.read(source, skip=txn.seen_by(_JOB, source) or ())
            numbered = add_row_numbers(
                new_rows, [], ["rejected_at", *FEED_ORDER_COLUMNS], "reject_id", next_id
            )
            next_id += txn.append(target, numbered, check_key=False)
            txn.mark_seen(_JOB, source)
        txn.marks[_NEXT_ID_MARK] = next_id


def reload(warehouse: Warehouse, corrections: DataFrame) -> dict[str, ReloadCounts]:
    """Persist ``corrections`` to the quarantined rows and load the rows that are now valid.

    Corrections that match no quarantined cell are ignored. Valid rows are loaded in ``reject_id``
    order with the usual deduplication: the last row per user and the first row per new event.
    """
    counts = {}
    with scratch.scope(), warehouse.publishing() as txn:
        for source, layout, target, load_fn in _RELOAD_TARGETS:
            txn.create(source, target)
            corrected, metrics = scratch.materialize_with_metrics(
                _with_typed_row(
                    _apply_corrections(txn.read(source), corrections, layout), layout
                ),
                submitted=count("typed"),
            )
            if metrics["submitted"]:
                valid_rows = corrected.filter(col("typed").isNotNull()).select(
                    "reject_id", "typed.*"
                )
                load_fn(txn, target, valid_rows, ["reject_id"])
            remaining_count = txn.replace(
                source, corrected.filter(isnull("typed")), check_key=False
            )
            counts[target.name] = ReloadCounts(metrics["submitted"], remaining_count)
    log.info("reloaded from the quarantine: %s", counts)
    return counts


def recover_times(warehouse: Warehouse) -> DataFrame:
    """Parse quarantined timestamps in any common format, returning ``status`` and ``ts`` per cell.

    The status is ``missing``, ``read`` or ``unreadable``. Timestamps rejected only because of their
    format are written to ``quarantine.recovered_times`` as corrections for :func:`reload`.
    """
    text, ts = col("text"), col("ts")
    with warehouse.publishing() as txn:
        txn.create(QUARANTINED_USERS, QUARANTINED_EVENTS)
        unpivoted_dfs = (
            txn.read(table).unpivot(
                "reject_id", _time_columns(layout), "column_name", "text"
            )
            for table, layout, *_ in _RELOAD_TARGETS
        )
        parsed = scratch.materialize(
            reduce(DataFrame.union, unpivoted_dfs)
            .withColumn("text", missing_tokens_to_null(text))
            .withColumn("ts", parse_any_time(text))
        )
        corrections = parsed.filter(
            ts.isNotNull() & parse_time(text).isNull()
        ).withColumns(
            {"mend_id": monotonically_increasing_id(), "new_text": ts.cast("string")}
        )
        log.info("recovered %d times", txn.replace(RECOVERED_TIMES, corrections))
    status = (
        when(text.isNull(), "missing").when(ts.isNull(), "unreadable").otherwise("read")
    )
    return parsed.select("reject_id", "column_name", status.alias("status"), "ts")


def _time_columns(layout: Layout) -> list[str]:
    return [name for name, parser in layout.items() if parser is parse_time]


def _apply_corrections(
    df: DataFrame, corrections: DataFrame, layout: Layout
) -> DataFrame:
    """Apply the latest correction to each cell. The struct lets a correction set a cell to null."""
    correction = struct("mend_id", "new_text")
    latest_corrections = corrections.groupBy("reject_id").agg(
        *(
            F.max(when(col("column_name") == name, correction)).alias(f"_{name}")
            for name in layout
        )
    )
    corrected_cols = (
        nvl2(f"_{name}", f"_{name}.new_text", name).alias(name) for name in layout
    )
    return df.join(latest_corrections, "reject_id", "left").select(
        "reject_id", *corrected_cols
    )


def _with_typed_row(df: DataFrame, layout: Layout) -> DataFrame:
    """Add a ``typed`` struct of parsed values, null if any cell is invalid or an id is missing."""
    text_cols = {name: missing_tokens_to_null(col(name)) for name in layout}
    typed = struct(
        *(layout[name](text).alias(name) for name, text in text_cols.items())
    )

    def is_valid(name: str) -> Column:
        has_value = col("typed")[name].isNotNull()
        return (
            has_value
            if layout[name] is parse_id
            else has_value | text_cols[name].isNull()
        )

    validated = when(reduce(and_, map(is_valid, layout)), col("typed"))
    return df.withColumn("typed", typed).withColumn("typed", validated)
