"""Registry of reports and analyses that depend only on the warehouse's layer tables."""

from pyspark.sql import DataFrame

from eventmart.analytics import activity, journeys, sketches, users
from eventmart.quality import profiles, reconciliation
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import DIM_USERS, FACT_EVENTS, RAW_EVENTS, RAW_USERS

# Maps each report name to its function, followed by its input tables.
REPORTS = {
    "active-users": (activity.active_users, FACT_EVENTS),
    "day-contents": (profiles.day_contents, FACT_EVENTS),
    "duplicates": (profiles.repeated_actions, FACT_EVENTS),
    "event-statuses": (reconciliation.event_statuses, RAW_EVENTS, FACT_EVENTS),
    "fastest-users": (journeys.fastest_users, FACT_EVENTS),
    "funnel": (journeys.funnel, FACT_EVENTS),
    "gap-quantiles": (sketches.gap_quantiles, FACT_EVENTS),
    "linked-users": (users.link_by_email, DIM_USERS, RAW_USERS),
    "load-quality": (profiles.load_quality, FACT_EVENTS, DIM_USERS),
    "pending-user-changes": (reconciliation.pending_user_changes, RAW_USERS, DIM_USERS),
    "retention": (activity.retention_by_week, FACT_EVENTS),
    "sessions": (journeys.sessions, FACT_EVENTS),
    "totals": (activity.month_country_type_totals, FACT_EVENTS, DIM_USERS),
    "transitions": (journeys.transitions, FACT_EVENTS),
    "type-drift": (reconciliation.type_drift, RAW_EVENTS, FACT_EVENTS),
    "type-spellings": (profiles.type_spellings, RAW_EVENTS),
    "user-profiles": (activity.user_profiles, FACT_EVENTS, DIM_USERS),
    "volume-anomalies": (profiles.volume_anomalies, FACT_EVENTS),
}


def run(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report from ``REPORTS`` against the latest warehouse snapshot."""
    report_fn, *tables = REPORTS[name]
    return report_fn(*map(warehouse.snapshot().read, tables))
