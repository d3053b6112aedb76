"""Run parameters resolved once per run, never read from a clock mid-plan."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunParams:
    """Fixed values shared by every step of one run.

    ``as_of`` is the reporting day that windows are measured from and
    ``run_ts`` the timestamp stamped on inserted rows and audit events.
    Both are taken once, so a select and the update that follows it can
    never fall on different days.
    """

    as_of: dt.date = dt.date(2002, 1, 1)
    run_ts: dt.datetime = dt.datetime(2002, 1, 1, 6, 0, 0)
    user: str = "migration"
    admin: str = "admin@example.org"
    sender: str = "reminders@example.org"
    monitor: str = "monitor@example.org"
    extra: dict = field(default_factory=dict)

    def on(self, day: dt.date) -> "RunParams":
        """The same parameters for another reporting day."""
        return RunParams(day, dt.datetime.combine(day, self.run_ts.time()), self.user,
                         self.admin, self.sender, self.monitor, dict(self.extra))


DEFAULT = RunParams()
