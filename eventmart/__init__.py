"""A warehouse for user events on Spark: CSV exports, RAW, staging, a star schema and reports."""

from eventmart.lineage import Lineage
from eventmart.session import build_session
from eventmart.sources.warehouse import Warehouse

__all__ = ["Lineage", "Warehouse", "build_session"]
