"""Column expressions shared by the jobs: dates, predicates, text and identities."""

from lapsekit.functions.dates import due_between, due_within, month_start
from lapsekit.functions.predicates import fold, has_content, in_stage, unsent
from lapsekit.functions.text import notice_id, render, stable_id

__all__ = [
    "due_between", "due_within", "month_start",
    "fold", "has_content", "in_stage", "unsent",
    "notice_id", "render", "stable_id",
]
