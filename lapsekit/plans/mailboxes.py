"""Which mailboxes still take mail, from the mail servers' answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.operators.contacts import contact_rows
from lapsekit.params import RunParams
from lapsekit.plans.escalation import NOTICE_KEY, due_submissions
from lapsekit.rules import NEEDS_ATTENTION


def bounced_addresses(recipients: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per mailbox that mail bounced from: its attempts, bounces, last bounce and whether it is dead.

    Spellings that differ in case or surrounding spaces are one mailbox. An
    attempt bounced if any answer to it says so, else it was accepted if any
    says that. A mailbox is dead unless a later attempt was accepted. The
    answers collapse to one row per mailbox and attempt first, so replayed
    copies count once.
    """
    answers = (
        recipients.select("attempt_id", F.lower(F.trim("emailaddress")).alias("mailbox"), "outcome").where("mailbox <> ''")
        .groupBy("mailbox", "attempt_id").agg(
            F.coalesce(F.max(F.col("outcome") == "bounced"), F.lit(False)).alias("_bounced"),
            F.coalesce(F.max(F.col("outcome") == "accepted"), F.lit(False)).alias("_accepted"))
    )
    times = deliveries.groupBy("attempt_id").agg(F.max("attempted_at").alias("_at"))
    per_mailbox = answers.join(times, "attempt_id").groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("_bounced").alias("bounced"),
        F.max(F.when(F.col("_bounced"), F.col("_at"))).alias("last_bounced_at"),
        F.max(F.when(F.col("_accepted") & ~F.col("_bounced"), F.col("_at"))).alias("_accepted_at"),
    )
    alive = F.coalesce(F.col("_accepted_at") > F.col("last_bounced_at"), F.lit(False))
    return per_mailbox.where("bounced > 0").select("mailbox", "attempts", "bounced", "last_bounced_at", (~alive).alias("dead"))


def due_reaching_nobody(
    submissions: DataFrame, projectemails: DataFrame, recipients: DataFrame, deliveries: DataFrame, params: RunParams
) -> DataFrame:
    """First-stage notices of the day whose every contact mailbox is dead or blank.

    Contacts are judged once per study; approvals enter only as distinct notice keys.
    """
    due = due_submissions(submissions, NEEDS_ATTENTION, params).select(*NOTICE_KEY).distinct()
    dead = bounced_addresses(recipients, deliveries).where("dead").select("mailbox", F.lit(True).alias("_dead"))
    mailboxes = contact_rows(projectemails).select("project", F.lower(F.trim("emailaddress")).alias("mailbox")).distinct()
    unreachable = F.coalesce("_dead", F.col("mailbox") == "")
    silent = mailboxes.join(dead, "mailbox", "left").groupBy("project").agg(
        F.sort_array(F.collect_set("mailbox")).alias("mailboxes"), F.bool_and(unreachable).alias("_silent")).where("_silent")
    return due.join(silent, "project").select("project", "regbody", "expiry_date", "mailboxes")


# ------------------------------------------------------------- reference SQL

BOUNCED_ADDRESSES_SQL = """
WITH attempts AS (SELECT DISTINCT attempt_id, attempted_at FROM deliveries),
answers AS (
    SELECT DISTINCT lower(trim(r.emailaddress, ' ')) AS mailbox, a.attempt_id, a.attempted_at, r.outcome
    FROM delivery_recipients r JOIN attempts a ON a.attempt_id = r.attempt_id WHERE trim(r.emailaddress, ' ') <> ''
), states AS (
    SELECT mailbox, attempt_id, attempted_at,
           CASE WHEN list_contains(list(outcome), 'bounced') THEN 'bounced'
                WHEN list_contains(list(outcome), 'accepted') THEN 'accepted' ELSE 'open' END AS state
    FROM answers GROUP BY ALL
), last AS (SELECT mailbox, max(attempted_at) AS last_bounced_at FROM states WHERE state = 'bounced' GROUP BY mailbox)
SELECT mailbox, count(*) AS attempts, count(*) FILTER (state = 'bounced') AS bounced, last_bounced_at,
       count(*) FILTER (state = 'accepted' AND attempted_at > last_bounced_at) = 0 AS dead
FROM states JOIN last USING (mailbox) GROUP BY mailbox, last_bounced_at
"""

DUE_REACHING_NOBODY_SQL = f"""
WITH dead AS (SELECT mailbox FROM ({BOUNCED_ADDRESSES_SQL}) WHERE dead),
silent AS (
    SELECT project, list_sort(list(DISTINCT lower(trim(emailaddress, ' ')))) AS mailboxes FROM projectemails
    WHERE emailaddress IS NOT NULL GROUP BY project
    HAVING count(*) FILTER (trim(emailaddress, ' ') <> '' AND lower(trim(emailaddress, ' ')) NOT IN (SELECT mailbox FROM dead)) = 0
)
SELECT DISTINCT i.project, i.regbody, i.expiry_date, s.mailboxes FROM irb_submissions i JOIN silent s ON s.project = i.project
WHERE i.expirystatus = 'OK' AND i.needsattentionsent = 0 AND i.expiry_date <= DATE '2002-01-01' + 61
"""
