"""Code tables of the SIS: sub-accounts, instructional formats and statuses.

All lookups are CASE expressions over literal lists, evaluated inside
whole-stage code generation; none needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform sub-account of each subject code; any other subject, or NULL, is ROOT.
SUBJECT_ACCOUNTS: dict[str, tuple[str, ...]] = {
    "UC": ("FY", "SK"),
    "ED": ("ED", "SE", "RD", "EC"),
    "MC": ("MJ", "SP", "MC"),
    "SS": ("HI", "SO", "SS", "PS", "PA", "RP", "PL"),
    "CJ": ("CJ",),
    "EN": ("RU", "AB", "HD", "SA", "FR", "EN"),
    "NSEH": ("EH", "BF", "BI", "PH", "CH", "SC"),
    "MCIS": ("MA", "CS"),
    "HPER": ("RE", "PE", "HL", "PED"),
    "BA": ("OMP", "AC", "BA"),
    "FA": ("AR", "TH", "MU"),
    "ROTC": ("MS",),
    "ET": ("ET",),
    "SW": ("SW",),
}
DEFAULT_ACCOUNT = "ROOT"

# Section sequence numbers of online and blended delivery; exact values only.
ONLINE_SEQUENCES = ("E01", "E02", "E03", "E04")
BLENDED_SEQUENCES = ("HE1", "HE2", "HE3") + tuple(f"DE{i}" for i in range(1, 11))

# Status codes that mean an active registration or an active section.
ACTIVE_REGISTRATION_CODES = ("RE", "RW")
ACTIVE_SECTION_CODE = "A"


def subject_account(subj: Column) -> Column:
    expr = None
    for account, subjects in SUBJECT_ACCOUNTS.items():
        cond = subj.isin(*subjects)
        expr = F.when(cond, F.lit(account)) if expr is None else expr.when(cond, F.lit(account))
    return expr.otherwise(F.lit(DEFAULT_ACCOUNT))


def course_format(seq: Column) -> Column:
    return (
        F.when(seq.isin(*ONLINE_SEQUENCES), F.lit("online"))
        .when(seq.isin(*BLENDED_SEQUENCES), F.lit("blended"))
        .otherwise(F.lit("on_campus"))
    )


def registration_status(rsts_code: Column) -> Column:
    return F.when(rsts_code.isin(*ACTIVE_REGISTRATION_CODES), F.lit("active")).otherwise(F.lit("deleted"))


def section_status(ssts_code: Column) -> Column:
    return F.when(ssts_code == ACTIVE_SECTION_CODE, F.lit("active")).otherwise(F.lit("deleted"))
