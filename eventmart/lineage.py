"""Lineage columns (source and load timestamp) for all staging and star schema rows."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from eventmart.functions.times import timestamp_literal, utc_now

# Source label used when a load does not specify one.
DEFAULT_SOURCE = "kaggle_retailrocket"


@dataclass(frozen=True)
class Lineage:
    """The source and timestamp of a load.

    The timestamp is captured once, at construction, so all tables in a run share the same value.
    """

    source: str = DEFAULT_SOURCE
    load_ts: datetime = field(default_factory=utc_now)

    def columns(self) -> dict[str, Column]:
        """Return the ``source`` and ``load_ts`` columns as literals."""
        return {"source": lit(self.source), "load_ts": timestamp_literal(self.load_ts)}

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the lineage columns to ``df``, overwriting any existing ones."""
        return df.withColumns(self.columns())
