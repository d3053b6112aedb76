"""Material transfers checked against the approvals they need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.params import RunParams


def samples_without_approval(samples: DataFrame, agreements: DataFrame, submissions: DataFrame, params: RunParams) -> DataFrame:
    """Agreements with samples whose study has no valid approval at the agreement's board.

    Samples are counted and approvals reduced to their latest expiry before
    either meets the agreements, so a study with most of the rows costs one
    row per task. An approval is valid up to and including its expiry date.
    """
    counted = samples.groupBy("project", "mta_institution").agg(F.count(F.lit(1)).alias("samples"))
    latest = submissions.groupBy("project", "regbody").agg(F.max("expiry_date").alias("last_expiry"))
    return (
        agreements.join(counted, ["project", "mta_institution"]).join(latest, ["project", "regbody"], "left")
        .where(F.col("last_expiry").isNull() | (F.col("last_expiry") < F.lit(params.as_of)))
        .select("project", "mta_institution", "regbody", "samples", "last_expiry")
    )


# ------------------------------------------------------------- reference SQL

SAMPLES_WITHOUT_APPROVAL_SQL = """
SELECT m.project, m.mta_institution, m.regbody,
       (SELECT count(*) FROM sample_tracking s WHERE s.project = m.project AND s.mta_institution = m.mta_institution) AS samples,
       (SELECT max(expiry_date) FROM irb_submissions i WHERE i.project = m.project AND i.regbody = m.regbody) AS last_expiry
FROM mta_tracking m
WHERE EXISTS (SELECT 1 FROM sample_tracking s WHERE s.project = m.project AND s.mta_institution = m.mta_institution)
  AND NOT EXISTS (SELECT 1 FROM irb_submissions i
                  WHERE i.project = m.project AND i.regbody = m.regbody AND i.expiry_date >= DATE '2002-01-01')
"""
