"""Schema, primary key and NOT NULL constraints, which Parquet does not enforce."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from eventmart.errors import ConstraintError, MissingColumnsError
from eventmart.functions.nulls import all_not_null
from eventmart.functions.text import concat_matching_names
from eventmart.operators import id_sets

_MAX_ERROR_EXAMPLES = 5


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], origin: str
) -> None:
    """Raise if a required column is missing. Unlike in Spark, names are case-sensitive."""
    missing_cols = set(required_cols).difference(actual_cols)
    if missing_cols:
        raise MissingColumnsError(origin, missing_cols)


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    missing_cols = (
        value.alias(name) for name, value in defaults.items() if name not in df.columns
    )
    return df.select("*", *missing_cols)


def find_key_violations(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """One row per null or repeated key: ``problem``, ``key_value``, ``cnt`` and any aggregates."""
    key_value = col("key_value")
    problem = when(key_value.isNull(), "null_key").otherwise("duplicate_key")
    return (
        df.groupBy(col(key).alias("key_value"))
        .agg(F.count("*").alias("cnt"), *extra_aggs)
        .filter(key_value.isNull() | (col("cnt") > 1))
        .select(problem.alias("problem"), "*")
    )


def enforce_key(df: DataFrame, key: str, table_name: str) -> None:
    """Fail if an integer key of ``rows`` is null or repeated."""
    if not id_sets.pack(df, key).filter(id_sets.has_duplicates()).isEmpty():
        examples = [
            row.key_value
            for row in find_key_violations(df, key).take(_MAX_ERROR_EXAMPLES)
        ]
        raise ConstraintError(
            f"{table_name}: {key} is null or repeated, for example {examples}"
        )


def find_null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the rows with a null in a required column, listing those columns in ``null_columns``."""
    null_columns = concat_matching_names(
        {name: col(name).isNull() for name in required_cols}
    )
    return df.filter(~all_not_null(required_cols)).withColumn(
        "null_columns", null_columns
    )


def null_counts(columns: Iterable[str]) -> list[Column]:
    """Return a null count aggregate for each column, aliased to the column name."""
    return [count_if(col(name).isNull()).alias(name) for name in columns]


def raise_on_nulls(table_name: str, counts: Mapping[str, int]) -> None:
    """Raise if any of the :func:`null_counts` of a table's required columns is nonzero."""
    violations = {name: count for name, count in counts.items() if count}
    if violations:
        raise ConstraintError(
            f"{table_name}: required columns hold nulls: {violations}"
        )


def enforce_not_null(
    df: DataFrame, required_cols: Sequence[str], table_name: str
) -> None:
    """Raise if a required column contains a null. The scan skips files without nulls."""
    if required_cols:
        counts = (
            df.filter(~all_not_null(required_cols))
            .agg(*null_counts(required_cols))
            .first()
        )
        raise_on_nulls(table_name, counts.asDict())
