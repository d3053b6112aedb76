"""Study contacts and the many-to-many pairing of approvals with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contact_rows(projectemails: DataFrame) -> DataFrame:
    """Contact rows that can receive mail: address not NULL, stored as is."""
    return projectemails.where(F.col("emailaddress").isNotNull()).select("project", "emailaddress")


def contact_lists(projectemails: DataFrame) -> DataFrame:
    """One row per project: its contact addresses, repeats kept, sorted by code point.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    The list per project is bounded by the people working on a study.
    """
    return (
        contact_rows(projectemails)
        .groupBy("project")
        .agg(F.sort_array(F.collect_list("emailaddress")).alias("addresses"))
    )


def contacted_projects(projectemails: DataFrame) -> DataFrame:
    """Distinct projects with at least one contact address."""
    return contact_rows(projectemails).select("project").distinct()


def attach_contacts(due: DataFrame, projectemails: DataFrame) -> DataFrame:
    """Inner equi-join of rows to their project's contacts (exact text).

    Many to many: repeated contact rows repeat the output row, and rows whose
    project has no contact, or a NULL project, produce nothing.
    """
    return due.join(contact_rows(projectemails), "project", "inner")
