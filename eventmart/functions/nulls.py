"""Column expressions for null checks and null-safe comparison."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null. The filter is pushed down to the Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def null_indicator(value: Column) -> Column:
    """Return 1 for null, else 0. The sum is null for empty input and 0 for input without nulls."""
    return value.isNull().cast("int")


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test null-safe inequality: null equals null and differs from every other value."""
    return ~left.eqNullSafe(right)
