"""End-to-end jobs that load every layer in order and return the data quality findings.

Each layer is committed before the next one starts, and every step is idempotent, so a failed job
can simply be rerun.

By default, staging is fully rebuilt from RAW. With ``incremental``, only new data is processed,
which is recommended for a large warehouse; unchanged users then keep their existing lineage.
"""

from pyspark.sql import DataFrame

from eventmart.lineage import Lineage
from eventmart.operators.merge import IdRange
from eventmart.plans import prepare, raw, staging, star
from eventmart.quality import reports
from eventmart.sources import scratch
from eventmart.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import LAYER_TABLES


def load_export(
    warehouse: Warehouse,
    export_path: str,
    lineage: Lineage | None = None,
    first_id: int = 1,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    incremental: bool = False,
) -> DataFrame:
    """Load a clickstream export into the star schema.

    Event ids start at ``first_id``. For subsequent exports it must exceed the existing ids, or the
    new events are treated as duplicates. The prepared CSVs are kept under ``_prepared`` as an audit
    trail; the same rows are loaded into RAW directly, without reparsing the CSVs.
    """
    with scratch.scope(), warehouse.publishing() as txn:
        users, events = prepare.read_export(
            warehouse.spark, export_path, first_id, csv_format, nulls_apart="user_id"
        )
        event_count = prepare.write_output(
            users, events, get_prepared_dir(warehouse)
        ).events
        id_range = IdRange(event_count, first_id, first_id + event_count - 1)
        raw.load_prepared(txn, users, events, id_range, export_path)
    return _run_downstream_stages(warehouse, lineage or Lineage(), incremental)


def load_delivery(
    warehouse: Warehouse,
    users_path: str,
    events_path: str,
    lineage: Lineage | None = None,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    incremental: bool = False,
) -> DataFrame:
    """Load a users CSV and an events CSV into the star schema."""
    raw.load_csv(warehouse, users_path, events_path, csv_format)
    return _run_downstream_stages(warehouse, lineage or Lineage(), incremental)


def get_prepared_dir(warehouse: Warehouse) -> str:
    """Return the directory where :func:`load_export` writes the prepared CSVs."""
    return f"{warehouse.location}/_prepared"


def _run_downstream_stages(
    warehouse: Warehouse, lineage: Lineage, incremental: bool
) -> DataFrame:
    load_staging = staging.catch_up if incremental else staging.rebuild
    with warehouse.publishing() as txn:
        txn.create(*LAYER_TABLES.values())
    load_staging(warehouse, lineage)
    star.merge_staging(warehouse)
    return reports.record_findings(warehouse, lineage.load_ts)
