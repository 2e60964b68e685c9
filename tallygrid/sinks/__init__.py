"""Sinks: versioned tables with atomic publish, grid targets, outbox, ordered export."""

from tallygrid.sinks.database import replace_database_table
from tallygrid.sinks.outbox import deliver_outbox, log_messages, pending_messages, read_delivery_log, read_outbox, write_outbox
from tallygrid.sinks.tables import (
    append_grid,
    export_rows,
    overlay_grid,
    publish,
    read_current,
    read_export,
    replace_export,
    replace_grid,
    replace_table,
    write_rows,
)

__all__ = [
    "append_grid",
    "deliver_outbox",
    "log_messages",
    "pending_messages",
    "read_delivery_log",
    "export_rows",
    "overlay_grid",
    "publish",
    "read_current",
    "read_export",
    "replace_export",
    "read_outbox",
    "replace_database_table",
    "replace_grid",
    "replace_table",
    "write_outbox",
    "write_rows",
]
