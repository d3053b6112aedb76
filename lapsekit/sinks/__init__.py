"""Sinks: outbox, audit trail, versioned tables and published loads."""

from lapsekit.sinks.store import Store, scratch_root, try_read
from lapsekit.sinks.outbox import append_new, read_outbox, write_outbox
from lapsekit.sinks.tables import append_table
from lapsekit.sinks.versions import VersionedTable

__all__ = ["Store", "scratch_root", "try_read", "append_new", "read_outbox", "write_outbox", "VersionedTable", "append_table"]
