"""Read the dataset that the named queries run on: a folder with one Parquet table per input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.functions.text import missing_tokens_to_null
from eventmart.lineage import Lineage
from eventmart.sources import scratch
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import (
    DIM_USERS,
    EVENT_COLUMNS,
    EXPORT_COLUMNS,
    FACT_EVENTS,
    FEED_ORDER_COLUMNS,
    QUARANTINED_EVENTS,
    QUARANTINED_USERS,
    CORRECTION_COLUMNS,
    RAW_EVENTS,
    RAW_USERS,
    USER_COLUMNS,
    to_ddl,
)

# Named queries use fixed load timestamps so that their results are reproducible.
FIRST_LOAD_LINEAGE = Lineage(load_ts=datetime(2024, 2, 1))
SECOND_LOAD_LINEAGE = Lineage(load_ts=datetime(2024, 2, 2))

_LINE_COLUMNS = {"line_pos": "bigint", "file_name": "string", "line_text": "string"}
_WAREHOUSE_TABLES = {
    "raw_users": RAW_USERS,
    "raw_events": RAW_EVENTS,
    "dim_users": DIM_USERS,
    "fact_events": FACT_EVENTS,
    "quarantined_users": QUARANTINED_USERS,
    "quarantined_events": QUARANTINED_EVENTS,
}
TABLE_SCHEMAS = {
    "clickstream": {"row_pos": "bigint", "export_no": "int"} | EXPORT_COLUMNS,
    "export_lines": _LINE_COLUMNS,
    "user_lines": _LINE_COLUMNS,
    "event_lines": _LINE_COLUMNS,
    "user_feed": FEED_ORDER_COLUMNS | USER_COLUMNS,
    "event_feed": FEED_ORDER_COLUMNS | EVENT_COLUMNS,
    "quarantine_mends": {"run_no": "int"} | CORRECTION_COLUMNS,
} | {name: table.columns for name, table in _WAREHOUSE_TABLES.items()}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset in ``sf_dir`` without transforming it."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{sf_dir}/{name}.parquet"
    )


def read_source_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table of source CSV rows (clickstream or feed), with missing-value tokens as null."""
    return nullify_missing_tokens(read_table(spark, sf_dir, name))


def nullify_missing_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column, as a CSV scan does."""
    string_cols = (name for name, data_type in df.dtypes if data_type == "string")
    return df.withColumns(
        {name: missing_tokens_to_null(col(name)) for name in string_cols}
    )


def create_scratch_warehouse(
    spark: SparkSession, sf_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables. Their files are never modified."""
    warehouse = Warehouse(spark, scratch.create_scoped_folder(spark, "warehouse"))
    with warehouse.publishing() as draft:
        for name in table_names:
            draft.attach(_WAREHOUSE_TABLES[name], f"{sf_dir}/{name}.parquet")
    return warehouse
