"""Handle user erasure requests across every layer of the warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from eventmart.functions.text import normalize_text
from eventmart.operators.merge import split_by_batch_keys
from eventmart.plans.maintenance import expired_folders
from eventmart.sources import files, scratch
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import (
    ARCHIVED_EVENTS,
    DIM_USERS,
    LAYER_TABLES,
    RAW_USERS,
    STG_USERS,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure, including any folders that need manual cleanup.

    Attributes:
        rows: The number of rows deleted from each table.
        leftovers: Superseded table folders that were attached or written by earlier runs. They may
            still contain erased rows, so the erasure is complete only once they are deleted.
    """

    rows: dict[str, int]
    leftovers: list[str]


def erase_users(warehouse: Warehouse, emails: Sequence[str]) -> ErasureResult:
    """Delete the users with the given emails, and their events, from all layers and the archive.

    Matching ignores case and surrounding whitespace, and a match in any layer deletes that user id
    from all layers. The tables are updated atomically, so no events are orphaned and a later
    rebuild cannot restore a user. Older table versions are expired.
    """
    normalized_emails = [normalize_text(lit(email)) for email in emails]
    deleted_counts, detached_folders = {}, []
    with scratch.scope(), warehouse.publishing() as txn:
        txn.create(*LAYER_TABLES.values())
        tables = [*LAYER_TABLES.values()]
        if ARCHIVED_EVENTS.name in txn.tables():
            tables.append(ARCHIVED_EVENTS)
        user_dfs = (txn.read(table) for table in (RAW_USERS, STG_USERS, DIM_USERS))
        user_ids, metrics = scratch.materialize_with_metrics(
            reduce(DataFrame.union, (df.select("user_id", "email") for df in user_dfs))
            .filter(normalize_text(col("email")).isin(normalized_emails))
            .select("user_id")
            .distinct(),
            size=count("*"),
        )
        for table in tables:
            matched, unmatched = split_by_batch_keys(
                txn.read(table), user_ids, "user_id", metrics["size"]
            )
            deleted_counts[table.name] = matched.count() if metrics["size"] else 0
            if deleted_counts[table.name]:
                detached_folders += txn.attached(table)
                txn.replace(table, unmatched, check_key=False)
    log.info("rows erased: %s", deleted_counts)

    table_dirs = tuple(f"{txn.home(table)}/" for table in tables)
    expired = {
        path for path in expired_folders(warehouse, 1) if path.startswith(table_dirs)
    }
    leftovers = detached_folders + sorted(
        expired.difference(files.remove_owned_folders(warehouse.spark, expired))
    )
    if leftovers:
        log.warning(
            "%d replaced folders may hold erased rows; remove them", len(leftovers)
        )
    return ErasureResult(deleted_counts, leftovers)
