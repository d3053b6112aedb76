"""Reusable DataFrame operators: each takes and returns DataFrames or Columns."""

from lapsekit.operators.anti import insert_missing, missing_rows, orphan_counts, orphan_rows
from lapsekit.operators.contacts import attach_contacts, contact_lists, contact_rows, contacted_projects
from lapsekit.operators.mapping import Literal, map_fields, with_defaults
from lapsekit.operators.outcomes import attempt_summary, day_reports, with_outcomes
from lapsekit.operators.ranking import with_global_rank
from lapsekit.operators.reshape import unpivot_certificates
from lapsekit.operators.sequence import consecutive_pairs, latest_per_group
from lapsekit.operators.state import advance_all, advance_delivered, changed_rows, mark_sent

__all__ = [
    "insert_missing", "missing_rows", "orphan_counts", "orphan_rows",
    "attach_contacts", "contact_lists", "contact_rows", "contacted_projects",
    
    "Literal", "map_fields", "with_defaults",
    "attempt_summary", "day_reports", "with_outcomes", "with_global_rank",
    "unpivot_certificates", "consecutive_pairs", "latest_per_group",
    "advance_all", "advance_delivered", "changed_rows", "mark_sent",
]
