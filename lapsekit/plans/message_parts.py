"""Notices with long recipient lists, sent as several messages.

Mail servers refuse messages with too many addresses. Every address knows
its place in its study's list from a global rank, and with it the messages
it belongs to, so no list is ever held in one row, however many contacts a
study has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.text import iso_date, notice_id, render
from lapsekit.operators.contacts import contact_rows
from lapsekit.operators.grouping import notice_keys
from lapsekit.operators.ranking import with_global_rank
from lapsekit.params import RunParams
from lapsekit.plans import escalation
from lapsekit.rules import NEEDS_ATTENTION, EscalationRule
from lapsekit.sinks.outbox import write_outbox
from lapsekit.sinks.store import Store, written

#: Addresses that mail servers accept on one message.
MOST_RECIPIENTS = 50
JOB = "needs_attention_parts"


def message_parts(
    submissions: DataFrame, projectemails: DataFrame, params: RunParams, rule: EscalationRule = NEEDS_ATTENTION, most: int = MOST_RECIPIENTS,
) -> DataFrame:
    """The stage's notices as messages of at most ``most`` addresses each, numbered from 1.

    Joined in order, a notice's parts hold its recipients exactly as a single
    message would: every contact once per due approval, sorted, and the
    administrator last.
    """
    keys = list(escalation.NOTICE_KEY)
    due = notice_keys(escalation.due_submissions(submissions, rule, params).select(*keys), keys)
    ranked = with_global_rank(contact_rows(projectemails), ["project", "emailaddress"], name="_rank", tiebreak=True)
    lists = written(ranked.groupBy("project").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_contacts")), "contact-lists")
    notices = written(due.join(lists, "project").withColumn("_total", F.col("_contacts") * F.col("due_rows")), "notices")

    start = (F.col("_rank") - F.col("_first")) * F.col("due_rows")
    placed = ranked.join(notices, "project").select(*keys, "_total", "emailaddress", start.alias("_start"), (start + F.col("due_rows")).alias("_end"))
    admin = notices.select(*keys, "_total", F.lit(params.admin).alias("emailaddress"), F.col("_total").alias("_start"), (F.col("_total") + 1).alias("_end"))
    size = F.lit(most)
    spread = placed.unionByName(admin).withColumn(
        "_part", F.explode(F.sequence(F.floor(F.col("_start") / size), F.floor((F.col("_end") - 1) / size))))
    times = F.least("_end", (F.col("_part") + 1) * size) - F.greatest("_start", F.col("_part") * size)
    parts = spread.withColumn("_times", times.cast("int")).groupBy(*keys, "_total", "_part").agg(
        F.sort_array(F.collect_list(F.struct("_start", "emailaddress", "_times"))).alias("_held"))
    return parts.select(
        *keys, (F.col("_part") + 1).cast("int").alias("part"), (F.floor(F.col("_total") / size) + 1).cast("int").alias("parts"),
        F.flatten(F.transform("_held", lambda h: F.array_repeat(h["emailaddress"], h["_times"]))).alias("recipients"))


def run_parts(spark: SparkSession, submissions: DataFrame, projectemails: DataFrame, params: RunParams, store: Store) -> DataFrame:
    """Append the day's messages to the outbox, none twice, and return them."""
    parts = written(message_parts(submissions, projectemails, params), "message-parts")
    keys = escalation.NOTICE_KEY
    write_outbox(parts.select(
        notice_id(F.lit(JOB), F.lit(params.as_of), F.lit("reminder"), *keys, "part").alias("notice_id"), F.lit(params.as_of).alias("run_date"),
        F.lit(JOB).alias("job"), F.lit("reminder").alias("kind"), *keys, F.lit(params.sender).alias("sender"), "recipients",
        render(NEEDS_ATTENTION.subject, "project", "regbody").alias("subject"),
        render(NEEDS_ATTENTION.body, "project", "regbody", iso_date("expiry_date")).alias("body"),
    ), store.outbox, [JOB], params.as_of)
    return parts


NOTICE_MESSAGE_PARTS_SQL = f"""
WITH notices AS ({escalation.NEEDS_ATTENTION_NOTICES_SQL}),
numbered AS (SELECT *, CAST(ceil(len(recipients) / 50) AS INTEGER) AS parts FROM notices)
SELECT project, regbody, expiry_date, CAST(part AS INTEGER) AS part, parts, recipients[50 * part - 49 : 50 * part] AS recipients
FROM numbered, LATERAL (SELECT unnest(range(1, parts + 1)) AS part)
"""
