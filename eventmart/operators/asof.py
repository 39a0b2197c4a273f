"""As-of (point-in-time) join: match each row to the version in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from eventmart.functions.nulls import all_not_null
from eventmart.operators.ordered import add_previous_value
from eventmart.sources.scratch import materialize


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Join each row to the attributes of the latest version of its key at or before its timestamp.

    ``versions_df`` must be unique by key and timestamp; versions with a null in either never match.
    Unmatched rows get nulls. Both sides are unioned into one timeline, so the cost is linear
    regardless of how many rows and versions a key has.
    """
    attribute_cols = [
        name for name in versions_df.columns if name not in (*keys, time_col)
    ]
    changes_df = versions_df.filter(all_not_null([*keys, time_col])).select(
        *keys,
        time_col,
        lit(False).alias("_is_row"),
        struct(*attribute_cols).alias("_version")
    )
    timeline_df = df.withColumn("_is_row", lit(True)).unionByName(
        materialize(changes_df), allowMissingColumns=True
    )
    order_by = [time_col, "_is_row", row_id_col]
    matched_df = add_previous_value(
        timeline_df, keys, order_by, col("_version"), "_valid", slices
    )
    return matched_df.filter("_is_row").select(*df.columns, "_valid.*")
