"""Course-readiness reports over the platform course snapshot.

A section "starts on" a date when its start text is a valid ISO date or
date-time whose written date, in its own offset, is that date. Matching
sections are found with array functions inside each course row, so the
filter needs no shuffle; only the per-term aggregates do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import dates

DEFAULT_TARGET_DATE = dt.date(2026, 7, 7)
UNPUBLISHED = "unpublished"

# Stand-ins for missing report fields.
UNKNOWN_ACCOUNT = "Unknown"
NO_COURSE_CODE = "N/A"
UNKNOWN_STATE = "unknown"
UNNAMED_SECTION = "Unnamed"


def distinct_courses(lms_courses: DataFrame) -> DataFrame:
    """Course snapshot rows with repeated copies removed."""
    return lms_courses.distinct()


def starts_on(section: F.Column, target: dt.date) -> F.Column:
    return F.coalesce(dates.iso_local_date(section["start_at"]) == F.lit(target), F.lit(False))


def with_matching_sections(courses: DataFrame, target: dt.date) -> DataFrame:
    secs = F.coalesce(F.col("sections"), F.array().cast(courses.schema["sections"].dataType))
    return courses.withColumn("matching", F.filter(secs, lambda s: starts_on(s, target)))


def unpublished_courses(lms_courses: DataFrame, target: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    unpublished = distinct_courses(lms_courses.where(F.col("workflow_state") == UNPUBLISHED))
    return with_matching_sections(unpublished, target)


def unpublished_summary(lms_courses: DataFrame, target: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    unpublished = with_matching_sections(lms_courses.where(F.col("workflow_state") == UNPUBLISHED), target)
    n = F.col("n")  # copies of a course are dropped as these few columns, without its nested sections
    courses = unpublished.select("id", "enrollment_term_id", F.size("matching").alias("n")).distinct()
    return courses.groupBy("enrollment_term_id").agg(
        F.count(F.lit(1)).alias("unpublished_courses"),
        F.count_if(n > 0).alias("courses_with_matching_sections"),
        F.sum(n).cast("bigint").alias("matching_sections"),
    )


def account_label(account_id: F.Column) -> F.Column:
    return F.coalesce(account_id.cast("string"), F.lit(UNKNOWN_ACCOUNT))


def unpublished_by_department(lms_courses: DataFrame) -> DataFrame:
    """Unpublished courses of each platform term grouped by account, as sorted lists."""
    courses = distinct_courses(lms_courses.where(F.col("workflow_state") == UNPUBLISHED))
    entry = F.struct(
        "id", "name", F.coalesce("course_code", F.lit(NO_COURSE_CODE)).alias("course_code"), "workflow_state"
    )
    return courses.groupBy("enrollment_term_id", account_label(F.col("account_id")).alias("account")).agg(
        F.array_sort(F.collect_set(entry)).alias("courses")
    )


def critical_courses(lms_courses: DataFrame, target: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    courses = unpublished_courses(lms_courses, target).where(F.size("matching") > 0)
    names = F.transform("matching", lambda s: F.coalesce(s["name"], F.lit(UNNAMED_SECTION)))
    return courses.select(
        "enrollment_term_id",
        F.col("id").alias("course_id"),
        F.col("name").alias("course_name"),
        F.size("matching").cast("bigint").alias("sections_starting"),
        F.array_sort(names).alias("section_names"),
    )


def unpublished_briefing(lms_courses: DataFrame, target: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    """One document per platform term: counts, unpublished courses by account, and those with sections on ``target``.

    Courses are gathered per account first, and accounts per term after that.
    """
    names = F.array_sort(F.transform("matching", lambda s: F.coalesce(s["name"], F.lit(UNNAMED_SECTION))))
    n = F.size("matching").cast("bigint")
    entry = F.struct("id", "name", F.coalesce("course_code", F.lit(NO_COURSE_CODE)).alias("course_code"), "workflow_state")
    critical = F.struct(
        F.col("id").alias("course_id"), F.col("name").alias("course_name"), n.alias("sections_starting"), names.alias("section_names")
    )
    accounts = unpublished_courses(lms_courses, target).groupBy(
        "enrollment_term_id", account_label(F.col("account_id")).alias("account")
    ).agg(
        F.array_sort(F.collect_set(entry)).alias("courses"),
        F.collect_set(F.when(n > 0, critical)).alias("critical"),
    )
    terms = accounts.groupBy("enrollment_term_id").agg(
        F.map_from_entries(F.collect_list(F.struct("account", "courses"))).alias("courses_by_department"),
        F.array_sort(F.flatten(F.collect_list("critical"))).alias("critical_items"),
    )
    courses = F.aggregate(F.map_values("courses_by_department"), F.lit(0), lambda sum, c: sum + F.size(c))
    sections = F.aggregate("critical_items", F.lit(0).cast("bigint"), lambda sum, c: sum + c["sections_starting"])
    summary = F.struct(
        courses.cast("bigint").alias("unpublished_courses"),
        F.size("critical_items").cast("bigint").alias("courses_with_matching_sections"),
        sections.alias("matching_sections"),
    )
    return terms.select(
        "enrollment_term_id", F.lit(target.isoformat()).alias("date"), summary.alias("summary"), "courses_by_department", "critical_items"
    )


def unpublished_report(lms_courses: DataFrame, target: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    """Detailed report rows: only matching sections, ordered by section id;
    rows ordered by name (NULL as '') then id."""
    courses = unpublished_courses(lms_courses, target).where(F.size("matching") > 0)

    def section(s: F.Column) -> F.Column:
        return F.struct(
            s["id"].alias("id"),
            F.coalesce(s["name"], F.lit(UNNAMED_SECTION)).alias("name"),
            s["start_at"].alias("start_at"),
            s["end_at"].alias("end_at"),
            s["sis_section_id"].alias("sis_section_id"),
        )

    return courses.select(
        "id", "name",
        F.coalesce("course_code", F.lit(NO_COURSE_CODE)).alias("course_code"),
        "account_id", "workflow_state", "sis_course_id", "enrollment_term_id",
        F.array_sort(F.transform("matching", section)).alias("sections"),
    ).orderBy(F.coalesce(F.col("name"), F.lit("")), F.col("id"))


def sections_starting_on(lms_courses: DataFrame, target: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    courses = with_matching_sections(lms_courses, target)
    return courses.select(
        F.col("id").alias("course_id"), "workflow_state", F.explode("matching").alias("s")
    ).select("course_id", F.col("s.id").alias("section_id"), F.col("s.start_at").alias("start_at"),
             "workflow_state").distinct()


def field_defaults(lms_courses: DataFrame) -> DataFrame:
    courses = distinct_courses(lms_courses)
    secs = F.coalesce(F.col("sections"), F.array().cast(lms_courses.schema["sections"].dataType))
    ordered = F.array_sort(F.transform(secs, lambda s: F.struct(s["id"].alias("id"), s["name"].alias("name"))))
    return courses.select(
        "id",
        account_label(F.col("account_id")).alias("account"),
        F.coalesce("course_code", F.lit(NO_COURSE_CODE)).alias("course_code"),
        F.coalesce("workflow_state", F.lit(UNKNOWN_STATE)).alias("workflow_state"),
        F.transform(ordered, lambda s: F.coalesce(s["name"], F.lit(UNNAMED_SECTION))).alias("section_names"),
    )


def iso_local_dates(lms_courses: DataFrame) -> DataFrame:
    starts = lms_courses.select(F.explode("sections").alias("s")).select(F.col("s.start_at").alias("start_at"))
    return starts.where(F.col("start_at").isNotNull()).distinct().select(
        "start_at", dates.iso_local_date(F.col("start_at")).alias("local_date")
    )
