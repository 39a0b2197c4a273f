"""Create the warehouse layer tables and describe their schemas."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from eventmart.errors import ConstraintError
from eventmart.operators import constraints
from eventmart.sources import views
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import LAYER_TABLES, Table


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing RAW, staging and DDS tables, leaving existing ones unchanged.

    Also registers views so that SQL can query each table by name, such as ``stg.users``.
    """
    with warehouse.publishing() as txn:
        txn.create(*LAYER_TABLES.values())
    views.register_and_sync(warehouse)


def attach_parquet(warehouse: Warehouse, table: Table, path: str) -> None:
    """Attach existing Parquet data to a table without copying, validating schema and constraints."""
    actual_types = dict(warehouse.spark.read.parquet(path).dtypes)
    constraints.require_columns(actual_types, table.columns, path)
    mismatches = {
        name: actual_types[name]
        for name, dtype in table.columns.items()
        if actual_types[name] != dtype
    }
    if mismatches:
        raise ConstraintError(
            f"{table.name}: {path} has columns of other types: {mismatches}"
        )
    with warehouse.publishing() as txn:
        txn.attach(table, path)
        constraints.enforce_key(txn.read(table), table.key, table.name)
        constraints.enforce_not_null(txn.read(table), table.required, table.name)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Register the session views and return one metadata row per table column, as seen by SQL."""
    snapshot = warehouse.snapshot()
    views.register_in_session(snapshot)
    descriptions = (
        _describe_table(table, warehouse.spark.table(views.session_view_name(table)))
        for table in snapshot.tables().values()
    )
    return reduce(DataFrame.union, descriptions)


def _describe_table(table: Table, df: DataFrame) -> DataFrame:
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            lit(name == table.key).alias("is_key"),
            lit(name in table.required).alias("required"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(count("*").alias("table_rows")).select(
        lit(table.name).alias("table_name"),
        inline(array(*column_structs)),
        "table_rows",
    )
