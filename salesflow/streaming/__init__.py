"""Live figures over a folder of arriving JSON Lines sales files."""

from salesflow.streaming.corrections import CORRECTION_SCHEMA, corrected_revenue, start_corrected_revenue
from salesflow.streaming.monitor import (
    MONITOR_SCHEMA,
    all_snapshots,
    latest_snapshot,
    region_totals,
    sales_stream,
    start_region_monitor,
)

__all__ = [
    "CORRECTION_SCHEMA",
    "MONITOR_SCHEMA",
    "all_snapshots",
    "corrected_revenue",
    "latest_snapshot",
    "region_totals",
    "sales_stream",
    "start_corrected_revenue",
    "start_region_monitor",
]
