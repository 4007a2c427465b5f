"""Listings of the platform's own snapshots: terms, courses and enrollments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.operators.flatten import flatten

PREVIEW_ROWS = 10

LISTING_COLUMNS = [
    "course_id", "enrollment_id", "user_id", "course_section_id", "type", "enrollment_state",
    "invitation_accepted", "user_name", "sis_user_id", "html_url", "user_sis_user_id",
]


def active_terms(lms_terms: DataFrame) -> DataFrame:
    """The platform's active enrollment terms, as the term-resolution listing stores them."""
    return lms_terms.where(F.col("workflow_state") == "active").select(
        "id", "sis_term_id", "name", "start_at", "end_at"
    )


def term_course_snapshot(lms_courses: DataFrame, lms_terms: DataFrame) -> DataFrame:
    """One row per course with its term's SIS code and section count."""
    terms = lms_terms.select(F.col("id").alias("enrollment_term_id"), "sis_term_id")
    courses = lms_courses.select(
        "id", "enrollment_term_id", "name", "course_code", "sis_course_id", "workflow_state",
        F.coalesce(F.size("sections"), F.lit(0)).cast("bigint").alias("section_count"),
    ).distinct()
    courses = courses.withColumn(
        "section_count", F.when(F.col("section_count") < 0, F.lit(0)).otherwise(F.col("section_count"))
    )
    return courses.join(terms, "enrollment_term_id", "left").select(
        "id", "enrollment_term_id", "sis_term_id", "name", "course_code", "sis_course_id", "workflow_state",
        "section_count",
    )


def flatten_enrollments(lms_enrollments: DataFrame) -> DataFrame:
    """Enrollment records flattened: ``id`` as enrollment_id, ``user.name`` as user_name.

    The usual columns come first, then whatever else the records have.
    """
    flat = flatten(lms_enrollments, {"id": "enrollment_id"})
    return flat.select(*LISTING_COLUMNS, *[f"`{c}`" for c in flat.columns if c not in LISTING_COLUMNS])


def whole_number(value: int | str | None) -> Column:
    """An id given as a number or text, exact at any size; NULL if it is no whole number."""
    given = F.trim(F.lit(value).cast("string"))
    return F.when(given.rlike(r"^[0-9]{1,38}$"), given.try_cast("decimal(38,0)"))


def section_listing(lms_enrollments: DataFrame, course_id: int | str, section_id: int | str | None = None) -> DataFrame:
    """Enrollments of one course, or of one of its sections. Text that is no whole number matches nothing."""
    rows = lms_enrollments.where(F.col("course_id").cast("decimal(38,0)") == whole_number(course_id))
    if section_id is not None:
        rows = rows.where(F.col("course_section_id").cast("decimal(38,0)") == whole_number(section_id))
    return flatten_enrollments(rows).select(
        "enrollment_id", "course_id", "course_section_id", "user_id", "type", "enrollment_state",
        "invitation_accepted", "sis_user_id", "html_url", "user_name", "user_sis_user_id",
    )


def listing_preview(lms_enrollments: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """First ``rows`` listing rows of every course, plus how many rows are left.

    The ranking is a per-course top-k: Spark cuts each course to ``rows``
    rows before the shuffle, so a course holding a large share of all
    enrollments costs no more than any other.
    """
    flat = flatten_enrollments(lms_enrollments)
    order = [F.col("enrollment_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in LISTING_COLUMNS if c not in ("course_id", "enrollment_id")
    ]
    ranked = flat.withColumn("rank", F.row_number().over(Window.partitionBy("course_id").orderBy(*order)))
    top = ranked.where(F.col("rank") <= rows)
    totals = flat.groupBy("course_id").agg(F.count(F.lit(1)).alias("total"))
    more = F.greatest(F.col("total") - F.lit(rows), F.lit(0)).cast("bigint")
    return top.join(totals, "course_id", "inner").select(
        "course_id", F.col("rank").cast("int").alias("rank"), "enrollment_id", "user_id", "course_section_id",
        "type", "enrollment_state", "invitation_accepted", "user_name", more.alias("more"),
    )
