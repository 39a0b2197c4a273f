"""Write modes for tables with a primary key: insert, upsert and insert-if-not-exists."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame

from eventmart.errors import ConstraintError
from eventmart.operators import constraints, merge
from eventmart.operators.merge import IdRange
from eventmart.sources import scratch
from eventmart.sources.warehouse import Transaction, Warehouse
from eventmart.tables import Table

log = logging.getLogger(__name__)


def insert(
    draft: Transaction,
    table: Table,
    rows: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> int:
    """Insert ``rows`` atomically. A null, duplicate or existing key or a NOT NULL violation fails.

    Columns missing from ``rows`` are filled from ``defaults``. Returns the number of rows inserted.
    """
    draft.create(table)
    rows = constraints.with_defaults(rows, defaults or {})
    constraints.require_columns(
        rows.columns, table.columns, f"the insert into {table.name}"
    )
    all_keys_df = rows.select(table.key).union(draft.read(table).select(table.key))
    constraints.enforce_key(all_keys_df, table.key, table.name)
    constraints.enforce_not_null(rows, table.required, table.name)
    return draft.append(table, rows, check_key=False)


def try_insert(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> bool:
    """Run and commit an :func:`insert`. On a constraint violation, log it and return ``False``."""
    try:
        with warehouse.publishing() as draft:
            insert(draft, table, rows, defaults)
    except ConstraintError as exc:
        log.warning("refused an insert into %s", exc)
        return False
    return True


def upsert(
    draft: Transaction, table: Table, rows: DataFrame, last_by: Collection[str] = ()
) -> int:
    """Upsert ``rows`` by primary key and return the table's new row count.

    Deduplicates by keeping the last row per key in ``last_by`` order; without it, duplicates fail.
    """
    draft.create(table)
    merged_df = merge.upsert(draft.read(table), rows, [table.key], last_by)
    return draft.replace(table, merged_df, check_key=not last_by)


def insert_unseen(
    draft: Transaction,
    table: Table,
    rows: DataFrame,
    first_by: Collection[str] = (),
    ids: IdRange | None = None,
) -> int:
    """Insert rows whose key is not in the table and return the number inserted. A null key fails.

    Deduplicates by keeping the first row per key in ``first_by`` order; without it, duplicates fail.
    """
    draft.create(table)
    with scratch.scope():
        if first_by or draft.folders(table):
            rows = merge.find_new_rows(
                rows, draft.read(table), table.key, first_by, ids=ids
            )
        return draft.append(table, rows, check_key=not first_by)
