"""Cleaning the lists of people: study contacts and investigators registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.predicates import fold
from lapsekit.operators.repair import corrected, with_unknown_parents
from lapsekit.plans.mailboxes import bounced_addresses
from lapsekit.rules import CERTIFICATES
from lapsekit.sinks.store import written


def checked_contacts(projectemails: DataFrame, projects: DataFrame, emails: DataFrame, recipients: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Contact rows in their valid spelling, with ``reasons`` for setting some aside.

    A row is set aside for a code or address that is NULL or unknown, and for a
    mailbox that is empty or takes no mail any more.
    """
    parents = {"project": projects, "emailaddress": emails}
    rows = projectemails
    for column, valid in parents.items():
        rows = corrected(rows, valid, column)
    dead = bounced_addresses(recipients, deliveries).where("dead").select("mailbox", F.lit(True).alias("_dead"))
    rows = with_unknown_parents(rows, parents).withColumn("mailbox", fold("emailaddress")).join(written(dead, "dead-mailboxes"), "mailbox", "left")
    more = [*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in parents],
            F.when(F.col("mailbox") == "", F.lit("empty_mailbox")), F.when(F.col("_dead"), F.lit("dead_mailbox"))]
    return rows.select("project", "emailaddress", "project_stored", "emailaddress_stored",
                       F.array_sort(F.concat("reasons", F.array_compact(F.array(*more)))).alias("reasons"))


def merged_contacts(checked: DataFrame) -> DataFrame:
    """One row per study and address that can be used, with how many rows it stands for."""
    return checked.where(F.size("reasons") == 0).groupBy("project", "emailaddress").agg(F.count(F.lit(1)).alias("source_rows"))


def name_words(name: Column | str) -> Column:
    """The words of a name in a fixed order, without case, commas and the title ``dr.``."""
    return F.array_sort(F.filter(F.split(F.lower(name), "[ ,]+"), lambda w: (w != "") & (w != "dr.")))


def merged_investigators(investigators: DataFrame) -> DataFrame:
    """One row per person: records with the same mailbox and the same name in any order are one.

    Each certificate comes from the record where it expires last. Name and
    address are those of the smallest id.
    """
    words, mailbox = name_words("name"), fold("email_address")
    known = F.coalesce((mailbox != "") & (F.size(words) > 0), F.lit(False))
    person = [F.when(known, mailbox).alias("_mailbox"), F.when(known, words).alias("_words"), F.when(~known, F.col("investigator_id")).alias("_alone")]
    certificates = []
    for c in CERTIFICATES:
        order = F.struct(F.col(c.expiry), -F.col("investigator_id"))
        certificates.append(F.max_by(F.struct(c.expiry, c.sent_60, c.sent_30), order).alias(c.name))
    merged = investigators.groupBy(*person).agg(
        F.min("investigator_id").alias("investigator_id"), F.sort_array(F.collect_list("investigator_id")).alias("merged_ids"),
        F.min_by(F.struct("name", "email_address"), "investigator_id").alias("_first"), *certificates)
    found = {name: f"{c.name}.{name}" for c in CERTIFICATES for name in (c.expiry, c.sent_60, c.sent_30)}
    order = [name for name in investigators.columns if name in found]
    return merged.select("investigator_id", "merged_ids", "_first.name", "_first.email_address", *[F.col(found[name]).alias(name) for name in order])


REPAIRED_CONTACTS_SQL = """
WITH answers AS (
  SELECT lower(trim(r.emailaddress, ' ')) AS mailbox, r.attempt_id, max(d.attempted_at) AS attempted,
         bool_or(coalesce(r.outcome = 'bounced', false)) AS bounced, bool_or(coalesce(r.outcome = 'accepted', false)) AS accepted
  FROM delivery_recipients r JOIN deliveries d USING (attempt_id) GROUP BY 1, 2
), dead AS (
  SELECT mailbox FROM answers GROUP BY mailbox
  HAVING bool_or(bounced) AND NOT coalesce(max(attempted) FILTER (WHERE accepted AND NOT bounced) > max(attempted) FILTER (WHERE bounced), false)
), codes AS (SELECT lower(trim(project, ' ')) AS f, min(project) AS v FROM projects GROUP BY 1 HAVING count(*) = 1),
addresses AS (SELECT lower(trim(emailaddress, ' ')) AS f, min(emailaddress) AS v FROM emails GROUP BY 1 HAVING count(*) = 1),
repaired AS (
  SELECT CASE WHEN p.project IN (SELECT project FROM projects) THEN p.project ELSE c.v END AS project,
         CASE WHEN p.emailaddress IN (SELECT emailaddress FROM emails) THEN p.emailaddress ELSE a.v END AS emailaddress
  FROM projectemails p LEFT JOIN codes c ON c.f = lower(trim(p.project, ' ')) LEFT JOIN addresses a ON a.f = lower(trim(p.emailaddress, ' '))
)
SELECT project, emailaddress, count(*) AS source_rows FROM repaired
WHERE project IS NOT NULL AND emailaddress IS NOT NULL AND trim(emailaddress, ' ') <> ''
  AND lower(trim(emailaddress, ' ')) NOT IN (SELECT mailbox FROM dead)
GROUP BY ALL
"""


def _latest_sql(prefix: str) -> str:
    columns = (f"{prefix}_expiry_date", f"{prefix}_60_day_sent", f"{prefix}_30_day_sent")
    return ", ".join(
        f"first({c} ORDER BY {columns[0]} DESC NULLS LAST, investigator_id) AS {c}" for c in columns)


MERGED_INVESTIGATORS_SQL = f"""
WITH named AS (
  SELECT *, lower(trim(email_address, ' ')) AS mailbox,
         list_sort(list_filter(string_split_regex(lower(name), '[ ,]+'), lambda w: w <> '' AND w <> 'dr.')) AS words FROM investigators
), persons AS (
  SELECT *, CASE WHEN mailbox <> '' AND len(words) > 0 THEN mailbox || '|' || array_to_string(words, '|') ELSE '#' || investigator_id END AS person FROM named
), merged AS (
  SELECT min(investigator_id) AS investigator_id, list(investigator_id ORDER BY investigator_id) AS merged_ids,
    first(name ORDER BY investigator_id) AS name, first(email_address ORDER BY investigator_id) AS email_address,
    {_latest_sql("apl")}, {_latest_sql("gcp")}, {_latest_sql("hsp")}
  FROM persons GROUP BY person
)
SELECT investigator_id, merged_ids, name, email_address, apl_expiry_date, gcp_expiry_date, hsp_expiry_date, apl_60_day_sent, gcp_60_day_sent,
  hsp_60_day_sent, apl_30_day_sent, gcp_30_day_sent, hsp_30_day_sent FROM merged
"""
