"""The three SIS extracts (students, courses, enrollments) and their parts.

Each covers every term at once: the term is a column, so joins, sums and
dedups carry it in their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions import codes, dates, ids, text
from rosterline.operators import filters, joins

FULL_TIME_HOURS = 12


def load_status(total_hours) -> F.Column:
    """'F' when the counted hours reach the full-time threshold, else 'P' (also for NULL)."""
    return F.when(total_hours >= F.lit(FULL_TIME_HOURS), F.lit("F")).otherwise(F.lit("P"))


def credit_load(registrations: DataFrame, statuses: DataFrame) -> DataFrame:
    """Counted credit hours and full- or part-time status per (pidm, term)."""
    counted = filters.counted_registrations(registrations, statuses)
    return (
        counted.groupBy("pidm", "term_code")
        .agg(F.sum("credit_hr").alias("total_hours"))
        .select("pidm", "term_code", "total_hours", load_status(F.col("total_hours")).alias("ft_pt_status"))
    )


def registration_join(registrations: DataFrame, identities: DataFrame, statuses: DataFrame) -> DataFrame:
    counted = filters.counted_registrations(registrations, statuses)
    current = filters.current_identities(identities)
    return joins.registration_join(counted, current).select(
        "pidm", "term_code", "crn", "rsts_code", "credit_hr", "id", "first_name", "mi", "last_name"
    )


def student_roster(
    registrations: DataFrame,
    identities: DataFrame,
    statuses: DataFrame,
    email_domain: str = text.DEFAULT_EMAIL_DOMAIN,
) -> DataFrame:
    """The user extract: one distinct row per student, term and identity version.

    Counted registrations join every current, usable identity of the person.
    The full-time test sums credit hours over all surviving joined rows of
    the (pidm, term), repeats included: each registration meets each
    identity row of the person once, so that sum is the person's term hours
    times the number of identity rows. Registrations are therefore summed
    per (pidm, term) before the join (a map-side pre-aggregation), and only
    one row per (pidm, term) meets the identities: a person with a huge
    share of the registrations costs no more than any other.
    """
    counted = filters.counted_registrations(registrations, statuses)
    term_hours = counted.groupBy("pidm", "term_code").agg(F.sum("credit_hr").alias("hours"))
    people = filters.named_identities(identities)
    versions = people.groupBy("pidm", "id", "first_name", "mi", "last_name").agg(
        F.count(F.lit(1)).alias("copies")
    )
    identity_rows = F.sum("copies").over(Window.partitionBy("pidm"))
    versions = versions.withColumn("identity_rows", identity_rows)
    joined = term_hours.join(versions, "pidm", "inner")
    return joined.select(
        F.col("pidm").alias("integration_id"),
        "term_code",
        F.col("id").alias("student_id"),
        "first_name",
        F.col("mi").alias("middle_name"),
        "last_name",
        text.derive_email(F.col("first_name"), F.col("last_name"), email_domain).alias("email"),
        load_status(F.col("hours") * F.col("identity_rows")).alias("ft_pt_status"),
    )


def composite_ids(sections: DataFrame) -> DataFrame:
    return sections.select(
        "term_code",
        "crn",
        ids.course_id(*[F.col(c) for c in ("term_code", "subj_code", "crse_numb", "seq_numb", "crn")]).alias("course_id"),
        ids.section_id(F.col("term_code"), F.col("crn")).alias("section_id"),
        ids.short_name(F.col("subj_code"), F.col("crse_numb"), F.col("seq_numb")).alias("short_name"),
    )


def course_extract(sections: DataFrame, catalog: DataFrame) -> DataFrame:
    """The course extract: active sections with their in-force catalog title.

    Sections without a version in force drop; tied versions each give a row.
    Every section is its own course, so course_id embeds the CRN.
    """
    active = filters.active_sections(sections)
    matched = joins.catalog_asof_join(active, catalog)
    sid = ids.section_id(F.col("term_code"), F.col("crn"))
    return matched.select(
        ids.course_id(*[F.col(c) for c in ("term_code", "subj_code", "crse_numb", "seq_numb", "crn")]).alias("course_id"),
        sid.alias("section_id"),
        ids.short_name(F.col("subj_code"), F.col("crse_numb"), F.col("seq_numb")).alias("short_name"),
        F.col("title").alias("long_name"),
        F.col("term_code").alias("term_id"),
        codes.subject_account(F.col("subj_code")).alias("account_id"),
        F.lit("active").alias("status"),
        sid.alias("integration_id"),
        codes.course_format(F.col("seq_numb")).alias("format"),
        dates.section_start_text(F.col("ptrm_start_date")).alias("start_date"),
        dates.section_end_text(F.col("ptrm_end_date")).alias("end_date"),
    ).distinct()


def student_enrollments(registrations: DataFrame, identities: DataFrame, statuses: DataFrame) -> DataFrame:
    """Student rows of the enrollment extract; section status and names do not matter."""
    counted = filters.counted_registrations(registrations, statuses)
    current = filters.current_identities(identities).select("pidm", "id")
    return counted.join(current, "pidm", "inner").select(
        ids.section_id(F.col("term_code"), F.col("crn")).alias("section_id"),
        F.col("id").alias("user_id"),
        F.lit("student").alias("role"),
        codes.registration_status(F.col("rsts_code")).alias("status"),
    )


def teacher_enrollments(assignments: DataFrame, sections: DataFrame, identities: DataFrame) -> DataFrame:
    """Teacher rows: primary instructors of sections of any status."""
    primary = filters.primary_instructors(assignments)
    current = filters.current_identities(identities)
    return joins.instructor_join(primary, sections, current).select(
        ids.section_id(F.col("term_code"), F.col("crn")).alias("section_id"),
        F.col("id").alias("user_id"),
        F.lit("teacher").alias("role"),
        codes.section_status(F.col("ssts_code")).alias("status"),
    )


def enrollment_pairs(
    registrations: DataFrame,
    identities: DataFrame,
    statuses: DataFrame,
    sections: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Distinct (section_id, user_id, role) of the enrollment extract with an
    ``active`` flag (any extract row of the key active).

    Equal to grouping the extract, but registrations and assignments are
    first reduced to one row per (pidm, term, crn) map-side, so repeated
    rows and hot sections shrink before any shuffle.
    """
    counted = filters.counted_registrations(registrations, statuses)
    regs = counted.groupBy("pidm", "term_code", "crn").agg(
        F.max(codes.registration_status(F.col("rsts_code")) == "active").alias("active")
    )
    current = filters.current_identities(identities).select("pidm", "id")
    students = regs.join(current, "pidm", "inner").select(
        ids.section_id(F.col("term_code"), F.col("crn")).alias("section_id"),
        F.col("id").alias("user_id"),
        F.lit("student").alias("role"),
        "active",
    )
    primary = filters.primary_instructors(assignments).select("pidm", "term_code", "crn").distinct()
    teachers = joins.instructor_join(primary, sections, filters.current_identities(identities)).select(
        ids.section_id(F.col("term_code"), F.col("crn")).alias("section_id"),
        F.col("id").alias("user_id"),
        F.lit("teacher").alias("role"),
        (codes.section_status(F.col("ssts_code")) == "active").alias("active"),
    )
    return students.unionByName(teachers).groupBy("section_id", "user_id", "role").agg(
        F.max("active").alias("active")
    )


def enrollment_extract(
    registrations: DataFrame,
    identities: DataFrame,
    statuses: DataFrame,
    sections: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """The enrollment extract: students and teachers, repeats kept (UNION ALL)."""
    return student_enrollments(registrations, identities, statuses).unionByName(
        teacher_enrollments(assignments, sections, identities)
    )


def instructor_join(assignments: DataFrame, sections: DataFrame, identities: DataFrame) -> DataFrame:
    primary = filters.primary_instructors(assignments)
    current = filters.current_identities(identities)
    return joins.instructor_join(primary, sections, current)


def catalog_asof_join(sections: DataFrame, catalog: DataFrame) -> DataFrame:
    return joins.catalog_asof_join(
        sections.select("term_code", "crn", "subj_code", "crse_numb"), catalog
    ).select("term_code", "crn", "subj_code", "crse_numb", "eff_term", "title")
