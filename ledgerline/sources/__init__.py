"""Sources and sinks: table reads, layer snapshots and record streams."""

from ledgerline.sources.sinks import publish_events, write_event_files
from ledgerline.sources.tables import Layer, read_table

__all__ = ["Layer", "publish_events", "read_table", "write_event_files"]
