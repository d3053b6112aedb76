"""End-to-end jobs built from the operators: reminders, state changes, migration, reports."""
