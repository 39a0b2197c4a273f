"""Table definitions for the RAW (as delivered), staging (cleaned) and DDS (star schema) layers."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The qualified name, ``layer.table``.
        columns: Column names and their Spark SQL types, in order.
        key: The primary key column, if the table has a single-column key.
        required: The non-nullable columns.
        by_day: Whether to partition by the date of ``event_ts`` and cluster by type and user.
        sorted_by_day: Whether to only sort each file by date and user. This avoids a shuffle, so
            it suits tables that are overwritten on every load.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    by_day: bool = False
    sorted_by_day: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return to_ddl(self.columns)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert column names and types to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


EXPORT_COLUMNS = {
    "timestamp": "bigint",
    "visitorid": "bigint",
    "event": "string",
    "itemid": "bigint",
    "transactionid": "bigint",
}
USER_COLUMNS = {
    "user_id": "bigint",
    "email": "string",
    "country": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}
EVENT_COLUMNS = {
    "event_id": "bigint",
    "user_id": "bigint",
    "event_type": "string",
    "event_ts": "timestamp_ntz",
}
LINEAGE_COLUMNS = {"source": "string", "load_ts": "timestamp_ntz"}

# A feed is a sequence of delivered batches. These two columns define its row order.
FEED_ORDER_COLUMNS = {"batch_no": "int", "row_pos": "bigint"}

_CLEAN_USERS_SPEC = {
    "columns": USER_COLUMNS | LINEAGE_COLUMNS,
    "key": "user_id",
    "required": ("user_id", *LINEAGE_COLUMNS),
}
_CLEAN_EVENTS_SPEC = {
    "columns": EVENT_COLUMNS | LINEAGE_COLUMNS,
    "key": "event_id",
    "required": (*EVENT_COLUMNS, *LINEAGE_COLUMNS),
}

RAW_USERS = Table("raw.users", USER_COLUMNS, key="user_id", required=("user_id",))
RAW_EVENTS = Table("raw.events", EVENT_COLUMNS, key="event_id", required=("event_id",))
STG_USERS = Table("stg.users", **_CLEAN_USERS_SPEC)
STG_EVENTS = Table("stg.events", **_CLEAN_EVENTS_SPEC, sorted_by_day=True)
DIM_USERS = Table("dds.dim_users", **_CLEAN_USERS_SPEC)
FACT_EVENTS = Table("dds.fact_events", **_CLEAN_EVENTS_SPEC, by_day=True)
ARCHIVED_EVENTS = Table(
    "archive.events", EVENT_COLUMNS, key="event_id", required=("event_id",)
)

# Rejected rows awaiting correction, with values stored as strings. IDs increase in delivery order.
QUARANTINED_USERS = Table(
    "quarantine.held_users",
    {"reject_id": "bigint"} | dict.fromkeys(USER_COLUMNS, "string"),
    key="reject_id",
)
QUARANTINED_EVENTS = Table(
    "quarantine.held_events",
    {"reject_id": "bigint"} | dict.fromkeys(EVENT_COLUMNS, "string"),
    key="reject_id",
)
# A correction sets one field of a quarantined row. On conflict, the highest mend_id applies.
CORRECTION_COLUMNS = {
    "mend_id": "bigint",
    "reject_id": "bigint",
    "column_name": "string",
    "new_text": "string",
}

LAYER_TABLES = {
    table.name: table
    for table in (RAW_USERS, RAW_EVENTS, STG_USERS, STG_EVENTS, DIM_USERS, FACT_EVENTS)
}
