"""The four reminder rules as parameters.

A rule is data: windows, statuses, flag columns and message templates. The
jobs take a rule and never hard-code one, so a new window or certificate is a
new preset, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EscalationRule:
    """One stage of approval escalation.

    A submission is due when its expiry date is at most ``window_days`` after
    the reporting day (overdue included), its status equals ``status`` and
    ``flag`` is exactly 0. Sending moves it to ``next_status`` with the flag 1.
    """

    job: str
    window_days: int
    status: str
    flag: str
    next_status: str
    subject: str
    body: str
    heartbeat_subject: str
    heartbeat_body: str


@dataclass(frozen=True)
class Certificate:
    """One certificate an investigator holds, and its columns."""

    name: str
    position: int
    prefix: str

    @property
    def expiry(self) -> str:
        return f"{self.prefix}_expiry_date"

    @property
    def sent_60(self) -> str:
        return f"{self.prefix}_60_day_sent"

    @property
    def sent_30(self) -> str:
        return f"{self.prefix}_30_day_sent"


# The certificates in list order; the order is the notices' first sort key.
CERTIFICATES = (
    Certificate("APL", 1, "apl"),
    Certificate("GCP", 2, "gcp"),
    Certificate("HSP", 3, "hsp"),
)


@dataclass(frozen=True)
class CertificateRule:
    """A certificate reminder: due in ``lo``..``hi`` days with ``flag`` unsent.

    ``flag`` names the per-certificate flag column family: ``"sent_60"`` or
    ``"sent_30"``. The flag's name and the window are independent settings.
    """

    job: str
    lo: int
    hi: int
    flag: str
    subject: str
    body: str
    heartbeat_subject: str
    heartbeat_body: str

    def flag_column(self, cert: Certificate) -> str:
        return getattr(cert, self.flag)


NEEDS_ATTENTION = EscalationRule(
    job="needs_attention",
    window_days=61,
    status="OK",
    flag="needsattentionsent",
    next_status="Needs Attention",
    subject="[%s] %s approval: time to renew",
    body=(
        "Study: %s\n"
        "Ethics board: %s\n"
        "Approved until: %s\n\n"
        "Next step: file a renewal with this board. Once it is on record, these notices stop."
    ),
    heartbeat_subject="No first-stage renewal notices today",
    heartbeat_body="The first-stage renewal run found no notices to send today.",
)

CRITICAL = EscalationRule(
    job="critical",
    window_days=31,
    status="Needs Attention",
    flag="criticalsent",
    next_status="Critical",
    subject="[%s] %s approval ends within a month",
    body=(
        "Study: %s\n"
        "Ethics board: %s\n"
        "Approved until: %s\n\n"
        "We have no renewal on record. Without one, work under this approval has to pause on that day."
    ),
    heartbeat_subject="No second-stage renewal notices today",
    heartbeat_body="The second-stage renewal run found no notices to send today.",
)

REMINDER = CertificateRule(
    job="cert_reminder",
    lo=0,
    hi=30,
    flag="sent_60",
    subject="%s certificate: one month left or less",
    body=(
        "Holder: %s\n"
        "Certificate: %s\n"
        "Valid until: %s\n\n"
        "Book a refresher course and pass the new certificate on to the compliance office."
    ),
    heartbeat_subject="No certificate reminders delivered today",
    heartbeat_body="The certificate reminder run delivered no reminders today.",
)

FINAL = CertificateRule(
    job="cert_final",
    lo=0,
    hi=7,
    flag="sent_30",
    subject="%s certificate: last week",
    body=(
        "Holder: %s\n"
        "Certificate: %s\n"
        "Valid until: %s\n\n"
        "No further notice follows. From the day after, study tasks that need this certificate are closed to its holder."
    ),
    heartbeat_subject="No final certificate reminders delivered today",
    heartbeat_body="The final certificate reminder run delivered no reminders today.",
)

ESCALATION_RULES = (NEEDS_ATTENTION, CRITICAL)
CERTIFICATE_RULES = (REMINDER, FINAL)
JOBS = ("needs_attention", "critical", "cert_reminder", "cert_final")
