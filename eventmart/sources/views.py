"""SQL views over warehouse tables.

Views are pinned to the snapshot they were created from. To pick up later loads, register them
again or use :func:`register_and_sync` to refresh them on every publish.
"""

import threading
from collections.abc import Iterable

from eventmart.sources.warehouse import Snapshot, Warehouse
from eventmart.tables import Table

# Replacing a view drops and recreates it, which is not thread-safe.
_catalog_lock = threading.Lock()


def register_and_sync(warehouse: Warehouse) -> None:
    """Register a catalog view for each table and refresh it when ``warehouse`` changes the table."""
    register_in_catalog(warehouse.snapshot())
    warehouse.after_publish = _register_changes


def session_view_name(table: Table) -> str:
    """Return the name of a table's temporary view: ``stg.users`` becomes ``stg_users``."""
    return table.name.replace(".", "_")


def register_in_session(snapshot: Snapshot) -> None:
    """Register a temporary view for each table without modifying the catalog."""
    for table in snapshot.tables().values():
        snapshot.read(table).createOrReplaceTempView(session_view_name(table))


def register_in_catalog(snapshot: Snapshot) -> None:
    """Create a database for each layer and a view named after each table, such as ``stg.users``.

    With a shared metastore, these views are also visible to other sessions and SQL clients.
    """
    _register(snapshot, snapshot.tables().values())


def _register_changes(before: Snapshot, after: Snapshot) -> None:
    def has_changed(table: Table) -> bool:
        return table.name not in before.tables() or before.folders(
            table
        ) != after.folders(table)

    _register(after, filter(has_changed, after.tables().values()))


def _register(snapshot: Snapshot, tables: Iterable[Table]) -> None:
    spark = snapshot.spark
    with _catalog_lock:
        for table in tables:
            layer = table.name.partition(".")[0]
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {{folder}}",
                folder=f"{snapshot.location}/_catalog/{layer}",
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {table.name} AS {_build_view_sql(snapshot, table)}"
            )


def _build_view_sql(snapshot: Snapshot, table: Table) -> str:
    column_list = ", ".join(table.columns)
    scans = [
        f"SELECT {column_list} FROM parquet.`{path.replace('`', '``')}`"
        for path in snapshot.folders(table)
    ]
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return " UNION ALL ".join(scans) or f"SELECT {null_exprs} WHERE false"
