"""Row filters of the SIS extract.

Each is a plain ``where`` (or a semi-join against a code table), so Catalyst
pushes the simple predicates into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import text


def counting_status_codes(statuses: DataFrame) -> DataFrame:
    """Status codes whose registrations count toward enrollment ('Y' exactly)."""
    return statuses.where(F.col("incl_sect_enrl") == "Y").select("code").distinct()


def counted_registrations(registrations: DataFrame, statuses: DataFrame) -> DataFrame:
    """Registrations with a status code that counts ('Y' in the status table).

    The status table is a code table, so Spark broadcasts it;
    a semi-join keeps every registration row exactly once.
    """
    codes = counting_status_codes(statuses)
    regs = registrations.where(F.col("rsts_code").isNotNull())
    return regs.join(codes, regs["rsts_code"] == codes["code"], "left_semi")


def current_identities(identities: DataFrame) -> DataFrame:
    """Identity rows in force: change indicator NULL. A person may have 0, 1 or more."""
    return identities.where(F.col("change_ind").isNull())


def named_identities(identities: DataFrame) -> DataFrame:
    """Current identities with usable first and last names (no placeholders)."""
    return current_identities(identities).where(
        text.usable_name(F.col("first_name")) & text.usable_name(F.col("last_name"))
    )


def primary_instructors(assignments: DataFrame) -> DataFrame:
    """Assignments that count as primary; a missing flag counts as primary."""
    return assignments.where(F.coalesce(F.col("primary_ind"), F.lit("Y")) == "Y")


def active_sections(sections: DataFrame) -> DataFrame:
    return sections.where(F.col("ssts_code") == "A")


def non_blank(column: str):
    """Predicate: the column is neither NULL nor the empty string."""
    return F.col(column).isNotNull() & (F.col(column) != "")
