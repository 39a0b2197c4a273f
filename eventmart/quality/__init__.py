"""Read-only data quality reports that profile and reconcile the warehouse layers."""
