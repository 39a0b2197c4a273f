"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


def sanitize_text(name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD in a text column."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def document_key(text_hash: Column | None = None) -> Column:
    """Identifies and orders documents even where ids are null or repeated.

    Keys sort by id, null ids last, and then by a hash of the text. Rows have the same key if they
    are equal in both id and text.
    """
    return struct(
        col("doc_id").isNull().alias("nameless"),
        col("doc_id"),
        (xxhash64("text") if text_hash is None else text_hash).alias("text_hash"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An intermediate column is not enough: predicate pushdown inlines the column's expression at
    every reference, even inside a higher-order function that runs for each array element.
    """
    return transform(array(value), lambda computed: func(computed))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    field_columns = {
        field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names
    }
    return df.withColumns(field_columns).drop(temp_name)
