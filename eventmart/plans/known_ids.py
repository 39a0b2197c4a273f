"""A Bloom filter of the event ids in RAW, used to check incoming batches without scanning RAW."""

from pyspark.sql import DataFrame

from eventmart.errors import WarehouseError
from eventmart.operators import bloom
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import RAW_EVENTS, Table

KNOWN_IDS = Table("raw.known_event_ids", bloom.FILTER_COLUMNS)

_JOB = "known_ids"
_BLOCKS_MARK = "known_ids/blocks"
# Capacity of a new filter, as a multiple of the current number of ids.
_HEADROOM_FACTOR = 1.25


def refresh_filter(warehouse: Warehouse) -> None:
    """Update the Bloom filter to cover all of RAW, incrementally while it has enough capacity."""
    with warehouse.publishing() as txn:
        if txn.is_up_to_date(_JOB, RAW_EVENTS):
            return
        row_count = txn.read(RAW_EVENTS).count()
        processed_folders = txn.seen_by(_JOB, RAW_EVENTS)
        if (
            processed_folders
            and bloom.required_blocks(row_count) <= txn.marks[_BLOCKS_MARK]
        ):
            events, base_filter = txn.read(
                RAW_EVENTS, skip=processed_folders
            ), txn.read(KNOWN_IDS)
        else:
            events, base_filter = txn.read(RAW_EVENTS), None
            txn.marks[_BLOCKS_MARK] = bloom.required_blocks(
                int(row_count * _HEADROOM_FACTOR)
            )
        txn.replace(
            KNOWN_IDS,
            bloom.build(events, "event_id", txn.marks[_BLOCKS_MARK], base_filter),
        )
        txn.mark_seen(_JOB, RAW_EVENTS)


def probe_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return one row per event id. ``maybe_stored`` is false only if the id is definitely new."""
    snapshot = warehouse.snapshot()
    if not snapshot.is_up_to_date(_JOB, RAW_EVENTS):
        raise WarehouseError("the summary of known ids is behind RAW; refresh it first")
    event_ids = feed.select("event_id").dropna().distinct()
    bloom_filter = snapshot.read(KNOWN_IDS)
    num_blocks = snapshot.marks[_BLOCKS_MARK]
    return bloom.probe(event_ids, "event_id", bloom_filter, num_blocks, "maybe_stored")
