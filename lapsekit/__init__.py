"""lapsekit: deadline reminders and validated table migration on Spark.

The package turns compliance tables (ethics-board approvals, study contacts,
investigator certificates, mail delivery reports and a legacy schema) into
reminder notices, state changes, audit events, migration loads and integrity
reports. Every job is a DataFrame plan; sending mail and scheduling runs are
left to other tools.
"""

__all__ = ["schemas", "rules", "params"]
