"""Bulk date change sets for platform courses and sections, and their outcomes.

Change sets are DataFrames of the updates to send; applying them is a
separate step, so a dry run is simply not applying the set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import dates, text
from rosterline.plans.backfill import platform_sections
from rosterline.plans.quality import sis_enrollment_keys

DEFAULT_TERM = "202630"
SIS_ID_PREFIX = "sis_section_id:"
DEFAULT_END_AT = "2026-08-07T17:00:00Z"


def term_prefix_courses(lms_courses: DataFrame) -> DataFrame:
    """Courses with a SIS course id of at least six characters, with the term it starts with."""
    sis = F.col("sis_course_id")
    return (
        lms_courses.where(sis.isNotNull() & (F.char_length(sis) >= 6))
        .select(F.substring(sis, 1, 6).alias("term"), "id", "name", "course_code", "sis_course_id", "workflow_state")
        .distinct()
    )


def course_end_changes(lms_courses: DataFrame, term: str = DEFAULT_TERM, end_at: str = DEFAULT_END_AT) -> DataFrame:
    """One update per course of ``term``: the new end date and date-restricted enrollment."""
    sis = F.col("sis_course_id")
    return (
        lms_courses.where(sis.isNotNull() & F.startswith(sis, F.lit(term)))
        .select("id", "name", "course_code", "sis_course_id", "workflow_state")
        .distinct()
        .select(
            "*", F.lit(end_at).alias("end_at"), F.lit(True).alias("restrict_enrollments_to_course_dates")
        )
    )


def _trimmed_requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "*",
        text.clean_text(F.col("lms_section_id")).alias("__id"),
        text.clean_text(F.col("sectionStartDate")).alias("__start"),
        text.clean_text(F.col("sectionEndDate")).alias("__end"),
    )


def _reject_reason() -> F.Column:
    return (
        F.when(F.col("__id") == "", F.lit("blank_id"))
        .when((F.col("__start") == "") & (F.col("__end") == ""), F.lit("blank_dates"))
    )


def section_date_changes(requests: DataFrame) -> DataFrame:
    """Accepted request rows as (section_id, start_at, end_at), trimmed, dates unparsed."""
    t = _trimmed_requests(requests)
    return t.where(_reject_reason().isNull()).select(
        F.col("__id").alias("section_id"), F.col("__start").alias("start_at"), F.col("__end").alias("end_at")
    )


def section_date_rejects(requests: DataFrame) -> DataFrame:
    """Skipped request rows as stored, with 'blank_id' or 'blank_dates'."""
    t = _trimmed_requests(requests)
    return t.where(_reject_reason().isNotNull()).select(
        "lms_section_id", "sectionStartDate", "sectionEndDate", _reject_reason().alias("reason")
    )


def section_date_drift(tracking: DataFrame, sections: DataFrame, lms_courses: DataFrame) -> DataFrame:
    """Date requests for every tracked platform section whose start or end date disagrees with the SIS.

    A date the SIS doesn't have never disagrees, and the platform's own text
    is repeated for it, so that applying the requests erases no date.
    """
    placed = lms_courses.select(F.col("id").alias("course_id"), F.explode("sections").alias("s")).select(
        "course_id", F.col("s.id").alias("section_id"), "s.start_at", "s.end_at"
    )
    active = sections.where(F.col("ssts_code") == "A").select(
        F.col("term_code").alias("term"), "crn", "ptrm_start_date", "ptrm_end_date"
    )
    both = (
        tracking.select("term", "crn", "course_id", "section_id")
        .join(active.distinct(), ["term", "crn"])
        .join(placed.distinct(), ["course_id", "section_id"])
    )

    def disagrees(sis: str, platform: str) -> F.Column:
        return F.col(sis).isNotNull() & ~F.to_date(sis).eqNullSafe(dates.iso_local_date(F.col(platform)))

    def request(sis: str, sis_text: F.Column, platform: str) -> F.Column:
        return F.when(F.col(sis).isNotNull(), sis_text).otherwise(F.coalesce(platform, F.lit("")))

    start, end = dates.section_start_text(F.col("ptrm_start_date")), dates.section_end_text(F.col("ptrm_end_date"))
    return both.where(disagrees("ptrm_start_date", "start_at") | disagrees("ptrm_end_date", "end_at")).select(
        "term", "crn",
        F.col("section_id").cast("string").alias("lms_section_id"),
        request("ptrm_start_date", start, "start_at").alias("sectionStartDate"),
        request("ptrm_end_date", end, "end_at").alias("sectionEndDate"),
    ).distinct()


def _latest_answers(results: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """The last answer per change as ``answer``; NULL dates count as blank."""
    dated = results.where(F.col("kind") == kind).withColumns(
        {c: F.coalesce(c, F.lit("")) for c in ("start_at", "end_at")}
    )
    return dated.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.max(F.struct("result_id", "ok", "detail")).alias("answer")
    )


def _outcome() -> F.Column:
    """A call that broke off (no ``ok``) has failed."""
    return (
        F.when(F.col("answer").isNull(), F.lit("unanswered"))
        .when(F.col("answer.ok"), F.lit("applied"))
        .otherwise(F.lit("failed"))
    )


def section_date_outcomes(requests: DataFrame, results: DataFrame) -> DataFrame:
    """One row per request with what the platform answered; rejected requests are 'skipped'."""
    answers = _latest_answers(results, "section", ["id", "start_at", "end_at"]).toDF("__a", "__b", "__c", "answer")
    t = _trimmed_requests(requests).withColumn("__reason", _reject_reason())
    same = (F.col("__id") == F.col("__a")) & (F.col("__start") == F.col("__b")) & (F.col("__end") == F.col("__c"))
    return t.join(answers, same & F.col("__reason").isNull(), "left").select(
        "lms_section_id", "sectionStartDate", "sectionEndDate",
        F.when(F.col("__reason").isNotNull(), F.lit("skipped")).otherwise(_outcome()).alias("outcome"),
        F.col("answer.detail").alias("detail"),
    )


def course_end_outcomes(course_changes: DataFrame, results: DataFrame) -> DataFrame:
    """One row per course of the change set with what the platform answered to that end date."""
    answers = _latest_answers(results, "course", ["id", "end_at"])
    same = (F.col("id").cast("string") == F.col("__id")) & (F.col("end_at") == F.col("__end_at"))
    return course_changes.join(answers, same, "left").select(
        "id", "course_code", "name", _outcome().alias("outcome"), F.col("answer.detail").alias("detail")
    )


def invitation_acceptances(lms_enrollments: DataFrame, lms_courses: DataFrame, feed: DataFrame) -> DataFrame:
    """Pending invitations of everyone whom the enrollment feed has as active in that section and role."""
    pending = lms_enrollments.where(
        (F.col("enrollment_state") == "invited") & ~F.coalesce("invitation_accepted", F.lit(False))
    )
    invited = sis_enrollment_keys(
        pending, lms_courses, "course_id", F.col("id").alias("enrollment_id"), "course_section_id",
        F.col("user_id").alias("lms_user_id"), "type",
    )
    enrolled = feed.where(F.col("status") == "active").select("section_id", "user_id", "role")
    return invited.join(enrolled, ["section_id", "user_id", "role"], "left_semi").select(
        "course_id", "enrollment_id", "course_section_id", "lms_user_id", "type"
    ).distinct()


def section_update_results(requests: DataFrame, lms_courses: DataFrame) -> DataFrame:
    """What applying the request file to the platform snapshot would do, per request row.

    outcome is 'skipped' for rows the change set rejects, 'failure' when the
    section id is not a section of the snapshot ('unknown_section') or a
    non-blank date is not a valid ISO date or date-time ('invalid_date'),
    else 'success'. course_id is the course of a known section. A section is
    named by its id or, after 'sis_section_id:', by its SIS id.
    """
    t = _trimmed_requests(requests)
    names = F.array(F.col("section_id").cast("string"), F.concat(F.lit(SIS_ID_PREFIX), "sis_section_id"))
    named = platform_sections(lms_courses).select(F.explode(names).alias("__sid"), "course_id")
    sections = named.groupBy("__sid").agg(F.min("course_id").alias("course_id"))
    joined = t.join(sections, t["__id"] == sections["__sid"], "left")

    def bad_date(c: F.Column) -> F.Column:
        return (c != "") & dates.iso_local_date(c).isNull()

    reason = (
        F.when(_reject_reason().isNotNull(), _reject_reason())
        .when(F.col("__sid").isNull(), F.lit("unknown_section"))
        .when(bad_date(F.col("__start")) | bad_date(F.col("__end")), F.lit("invalid_date"))
    )
    outcome = (
        F.when(_reject_reason().isNotNull(), F.lit("skipped"))
        .when(reason.isNotNull(), F.lit("failure"))
        .otherwise(F.lit("success"))
    )
    return joined.select(
        F.col("__id").alias("section_id"), "course_id", outcome.alias("outcome"), reason.alias("reason")
    )


def update_outcomes(results: DataFrame) -> DataFrame:
    """Counts per outcome and reason, with the distinct courses of each failure kind."""
    return results.groupBy("outcome", "reason").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("section_id").alias("sections"),
        F.count_distinct("course_id").alias("courses"),
    )


def failed_courses(results: DataFrame) -> DataFrame:
    """Courses with at least one failed section update, with the failure count."""
    return (
        results.where((F.col("outcome") == "failure") & F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("failed_requests"))
    )
