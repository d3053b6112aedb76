"""One message per contact address for all of a day's first-stage notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.text import iso_date, notice_id, render
from lapsekit.operators.contacts import contact_rows
from lapsekit.params import RunParams
from lapsekit.plans import messages
from lapsekit.plans.escalation import NOTICE_KEY, due_submissions
from lapsekit.rules import NEEDS_ATTENTION
from lapsekit.sinks.outbox import read_outbox, write_outbox
from lapsekit.sinks.store import Store

JOB = "needs_attention_digest"
DIGEST_COLUMNS = ("run_date", "job", "kind", "emailaddress", "sender", "recipients", "notices", "subject", "body")


def notice_digests(submissions: DataFrame, projectemails: DataFrame, params: RunParams) -> DataFrame:
    """A message for every address that first-stage notices of the day go to, listing them by expiry date.

    Notices and addresses are made distinct before they meet, so an address
    repeated in a study's contact list lists each of its notices once.
    """
    due = due_submissions(submissions, NEEDS_ATTENTION, params).select(*NOTICE_KEY).distinct()
    addresses = contact_rows(projectemails).select("project", "emailaddress").distinct()
    by_date = F.sort_array(F.collect_list(F.struct("expiry_date", "project", "regbody")))
    digests = due.join(addresses, "project").groupBy("emailaddress").agg(by_date.alias("notices"))
    lines = F.transform("notices", lambda n: render("%s | %s | %s", n["project"], n["regbody"], iso_date(n["expiry_date"])))
    return digests.select(
        notice_id(F.lit(JOB), F.lit(params.as_of), F.lit("reminder"), "emailaddress").alias("notice_id"),
        F.lit(params.as_of).alias("run_date"), F.lit(JOB).alias("job"), F.lit("reminder").alias("kind"), "emailaddress",
        F.lit(params.sender).alias("sender"), F.array("emailaddress", F.lit(params.admin)).alias("recipients"),
        F.transform("notices", lambda n: F.struct(
            n["project"].alias("project"), n["regbody"].alias("regbody"), n["expiry_date"].alias("expiry_date"))).alias("notices"),
        render("Ethics approvals to renew: %s", F.size("notices")).alias("subject"),
        F.concat(F.lit("Study | Board | Approved until\n"), F.array_join(lines, "\n")).alias("body"),
    )


def run_digests(spark: SparkSession, submissions: DataFrame, projectemails: DataFrame, params: RunParams, store: Store) -> DataFrame:
    """Write the day's digests, or a heartbeat if nothing is due, to the outbox; a rerun adds none.

    Returns the digests that the outbox holds, with the notices each one lists.
    """
    digests = notice_digests(submissions, projectemails, params)
    beat = messages.heartbeat(digests, JOB, "No renewal digests today", "No study has a first-stage notice due today.", params)
    outgoing = digests.drop("emailaddress", "notices").unionByName(beat, allowMissingColumns=True)
    write_outbox(outgoing, store.outbox, [JOB], params.as_of)
    sent = read_outbox(spark, store.outbox, params.as_of, JOB).select("notice_id", "run_date", "job", "kind", "sender", "recipients", "subject", "body")
    return sent.join(digests.select("notice_id", "emailaddress", "notices"), "notice_id").select(*DIGEST_COLUMNS)
