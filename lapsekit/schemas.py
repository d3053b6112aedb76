"""Declared schemas of every table the jobs read or write.

Jobs read with these schemas instead of inferring them, so a file whose
columns drift fails loudly rather than changing a job's meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


IRB_SUBMISSIONS = _struct(
    ("submission_id", L), ("project", S), ("regbody", S), ("irb_number", S),
    ("submission_type", S), ("protocol_version", S), ("protocol_version_date", D),
    ("submission_date", D), ("approval_date", D), ("expiry_date", D),
    ("expirystatus", S), ("needsattentionsent", I), ("criticalsent", I),
    ("created_by", S), ("created_at", TS), ("modified_at", TS),
)
PROJECTS = _struct(("project", S), ("regulatory_binder_status", S))
REGBODIES = _struct(("regbody", S))
EMAILS = _struct(("emailaddress", S))
PROJECTEMAILS = _struct(("project", S), ("emailaddress", S))
INVESTIGATORS = _struct(
    ("investigator_id", L), ("name", S), ("email_address", S),
    ("apl_expiry_date", D), ("gcp_expiry_date", D), ("hsp_expiry_date", D),
    ("apl_60_day_sent", I), ("gcp_60_day_sent", I), ("hsp_60_day_sent", I),
    ("apl_30_day_sent", I), ("gcp_30_day_sent", I), ("hsp_30_day_sent", I),
)
DELIVERIES = _struct(
    ("attempt_id", L), ("run_date", D), ("job", S), ("kind", S),
    ("project", S), ("regbody", S), ("expiry_date", D),
    ("investigator_id", L), ("cert", S), ("ok", B), ("error", S), ("attempted_at", TS),
)
PROJECTBODIES = _struct(
    ("project", S), ("regbody", S), ("submissiondate", D), ("expirydate", D),
    ("expirystatus", S), ("needsattentionsent", I), ("criticalsent", I),
)
LEGACY_PROJECTS = _struct(("project", S))
LEGACY_PROJECTEMAILS = PROJECTEMAILS
DELIVERY_RECIPIENTS = _struct(("attempt_id", L), ("emailaddress", S), ("outcome", S), ("reported_at", TS))
MTA_TRACKING = _struct(("project", S), ("mta_institution", S), ("regbody", S))
SAMPLE_TRACKING = _struct(("sample_id", L), ("project", S), ("mta_institution", S), ("sample_type", S))
MTA_INSTITUTIONS = _struct(("mta_institution", S))
SAMPLE_TYPES = _struct(("sample_type", S))
INFORMED_CONSENTS = _struct(("project", S), ("regbody", S))
PROJECT_ONLY = _struct(("project", S))
ID_ONLY = _struct(("id", L))

# Tables this package writes.
OUTBOX = _struct(
    ("notice_id", S), ("run_date", D), ("job", S), ("kind", S),
    ("project", S), ("regbody", S), ("expiry_date", D),
    ("investigator_id", L), ("cert", S), ("name", S),
    ("sender", S), ("recipients", T.ArrayType(S)), ("notice_rank", I),
    ("subject", S), ("body", S),
)
AUDIT_EVENTS = _struct(
    ("event_id", S), ("run_date", D), ("job", S), ("event", S), ("event_ts", TS),
    ("notice_id", S), ("project", S), ("regbody", S), ("expiry_date", D),
    ("investigator_id", L), ("cert", S), ("recipients", S),
    ("row_count", L), ("detail", S),
)
INTEGRITY_REPORT = _struct(
    ("child_table", S), ("parent_table", S), ("key_columns", S), ("orphan_rows", L),
)
MANIFEST = _struct(("run_id", S), ("table_name", S), ("path", S), ("row_count", L))

CORRECTIONS = _struct(
    ("correction_id", S), ("run_date", D), ("job", S), ("project", S), ("regbody", S), ("expiry_date", D), ("investigator_id", L), ("cert", S),
    ("outcome_at_close", S), ("outcome_now", S), ("changed_at", TS),
)
DAY_CHANGES = _struct(
    ("table_name", S), ("record_id", L), ("column_name", S), ("old_value", S), ("new_value", S), ("run_date", D), ("state", S),
)

# Name of every table the sources know, with its schema.
TABLES: dict[str, T.StructType] = {
    "irb_submissions": IRB_SUBMISSIONS,
    "projects": PROJECTS,
    "regbodies": REGBODIES,
    "emails": EMAILS,
    "projectemails": PROJECTEMAILS,
    "investigators": INVESTIGATORS,
    "deliveries": DELIVERIES,
    "projectbodies": PROJECTBODIES,
    "legacy_projects": LEGACY_PROJECTS,
    "legacy_projectemails": LEGACY_PROJECTEMAILS,
    "delivery_recipients": DELIVERY_RECIPIENTS,
    "mta_tracking": MTA_TRACKING,
    "sample_tracking": SAMPLE_TRACKING,
    "mta_institutions": MTA_INSTITUTIONS,
    "sample_types": SAMPLE_TYPES,
    "informed_consents": INFORMED_CONSENTS,
    "project_documents": PROJECT_ONLY,
    "monitoring": PROJECT_ONLY,
    "training": PROJECT_ONLY,
    "sae": PROJECT_ONLY,
}
