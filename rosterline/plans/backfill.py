"""Backfill of platform ids into the SIS tracking tables, for every term at once.

Platform sections are linked to SIS (term, CRN) by parsing their SIS
section ids; active student and teacher enrollments of those sections are
linked to SIS person keys through current identities. New rows are then
merged insert-only into the two tracking tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions import ids
from rosterline.operators import filters, merge
from rosterline.sources import schemas

TRACKED_ENROLLMENT_TYPES = ("StudentEnrollment", "TeacherEnrollment")
URL_MAX_CHARS = 128

SECTION_TRACKING_KEY = ("term", "crn", "section_id", "course_id")
ENROLLMENT_TRACKING_KEY = ("term", "crn", "enrollment_id", "course_id", "section_id")
SECTION_OPTIONAL_COLUMNS = ("sis_course_id", "sis_section_id")


def sis_terms(registrations: DataFrame) -> DataFrame:
    return registrations.where(F.col("term_code").isNotNull()).select(F.col("term_code").alias("term")).distinct()


def resolve_term(terms: DataFrame, lms_terms: DataFrame) -> DataFrame:
    """Each SIS term with the smallest active platform term id of the same SIS code."""
    active = (
        lms_terms.where(F.col("workflow_state") == "active")
        .groupBy(F.col("sis_term_id").alias("term"))
        .agg(F.min("id").alias("lms_term_id"))
    )
    return terms.join(active, "term", "left").select(
        "term", "lms_term_id", F.col("lms_term_id").isNotNull().alias("resolved")
    )


def unresolved_term_errors(resolution: DataFrame) -> DataFrame:
    """One error row per SIS term without a platform term."""
    return resolution.where(~F.col("resolved")).select(
        "term", F.concat(F.lit("no active platform term for SIS term "), F.col("term")).alias("error")
    )


def required_terms(resolution: DataFrame) -> DataFrame:
    """The resolution of terms that must all be on the platform: reading the id of one that isn't fails."""
    message = F.concat(F.lit("no active platform term for SIS term "), F.col("term"))
    return resolution.select(
        "term",
        F.when(F.col("resolved"), F.col("lms_term_id")).otherwise(F.raise_error(message).cast("bigint")).alias("lms_term_id"),
        F.lit(True).alias("resolved"),
    )


def platform_sections(lms_courses: DataFrame) -> DataFrame:
    """One row per (course, section element) of the course snapshot; repeated course rows once."""
    exploded = lms_courses.select(
        F.col("id").alias("course_id"), "enrollment_term_id", "sis_course_id",
        F.explode("sections").alias("s"),
    ).where(F.col("s").isNotNull())
    return exploded.select(
        "course_id", "enrollment_term_id", "sis_course_id",
        F.col("s.id").alias("section_id"), F.col("s.sis_section_id").alias("sis_section_id"),
    ).distinct()


def parse_section_ids(lms_courses: DataFrame) -> DataFrame:
    parsed = platform_sections(lms_courses).withColumn("p", ids.parse_section_id(F.col("sis_section_id")))
    return parsed.select(
        "course_id", "section_id", "sis_section_id", F.col("p.term").alias("term"), F.col("p.crn").alias("crn")
    ).distinct()


def backfill_scope(resolution: DataFrame, lms_courses: DataFrame) -> DataFrame:
    """Sections of the courses of every resolved term, with their parsed (term, crn)."""
    resolved = resolution.where(F.col("resolved")).select(
        F.col("term").alias("T"), F.col("lms_term_id").alias("enrollment_term_id")
    )
    sections = platform_sections(lms_courses)
    scoped = sections.join(resolved, "enrollment_term_id", "inner")
    return scoped.withColumn("p", ids.parse_section_id(F.col("sis_section_id")))


def section_tracking(scope: DataFrame) -> DataFrame:
    return scope.where(F.col("p.term") == F.col("T")).select(
        F.col("T").alias("term"), F.col("p.crn").alias("crn"), "course_id", "section_id",
        "sis_course_id", "sis_section_id",
    ).distinct()


def skipped_sections(scope: DataFrame) -> DataFrame:
    reason = F.when(F.col("p").isNull(), F.lit("unparsable")).otherwise(F.lit("other_term"))
    return scope.where(F.col("p").isNull() | (F.col("p.term") != F.col("T"))).select(
        F.col("T").alias("term"), "course_id", "section_id", "sis_section_id", reason.alias("reason")
    ).distinct()


def campus_id(enrollments: DataFrame) -> F.Column:
    """Top-level SIS user id when present and non-empty, else the nested user's."""
    top = enrollments["sis_user_id"]
    return F.when(top.isNotNull() & (top != ""), top).otherwise(enrollments["user.sis_user_id"])


def tracking_url(html_url: F.Column) -> F.Column:
    return F.substring(F.coalesce(html_url, F.lit("")), 1, URL_MAX_CHARS)


def enrollment_fields(lms_enrollments: DataFrame) -> DataFrame:
    return lms_enrollments.select(
        F.col("id").alias("enrollment_id"),
        campus_id(lms_enrollments).alias("campus_id"),
        tracking_url(F.col("html_url")).alias("url"),
    ).distinct()


def person_keys(identities: DataFrame) -> DataFrame:
    """One row per campus id of a current identity, with its greatest person key."""
    current = filters.current_identities(identities)
    return current.groupBy(F.col("id").alias("campus_id")).agg(F.max("pidm").alias("pidm"))


def resolve_person_keys(lms_users: DataFrame, identities: DataFrame) -> DataFrame:
    users = lms_users.where(filters.non_blank("sis_user_id")).select("sis_user_id").distinct()
    keys = person_keys(identities).withColumnRenamed("campus_id", "sis_user_id")
    return users.join(keys, "sis_user_id", "left").select(
        "sis_user_id", "pidm", F.col("pidm").isNotNull().alias("resolved")
    )


def gathered_enrollments(tracked_sections: DataFrame, lms_enrollments: DataFrame) -> DataFrame:
    """Active student and teacher enrollments of tracked sections, one per (term, id)."""
    active = lms_enrollments.where(
        F.col("type").isin(*TRACKED_ENROLLMENT_TYPES) & (F.col("enrollment_state") == "active")
    )
    rows = active.select(
        F.col("id").alias("enrollment_id"), "type", "user_id", "course_id",
        F.col("course_section_id").alias("section_id"),
        campus_id(active).alias("campus_id"),
        tracking_url(F.col("html_url")).alias("url"),
    ).distinct()
    sections = tracked_sections.select("term", "crn", "section_id")
    return rows.join(sections, "section_id", "inner")


def with_person_keys(gathered: DataFrame, identities: DataFrame) -> DataFrame:
    """Add ``pidm`` (NULL when the campus id matches no current identity).

    Rows without a campus id cannot match, so they skip the join instead of
    all hashing into one hot partition.
    """
    keys = person_keys(identities)
    with_id = gathered.where(F.col("campus_id").isNotNull()).join(keys, "campus_id", "left")
    without_id = gathered.where(F.col("campus_id").isNull()).withColumn("pidm", F.lit(None).cast("bigint"))
    return with_id.unionByName(without_id)


def enrollment_tracking(resolved_gathered: DataFrame) -> DataFrame:
    return resolved_gathered.where(F.col("pidm").isNotNull()).select(
        "term", "crn", "type", "pidm", "user_id", "enrollment_id", "course_id", "section_id", "url"
    )


def unresolved_campus_ids(resolved_gathered: DataFrame) -> DataFrame:
    return resolved_gathered.where(F.col("pidm").isNull()).select("term", "enrollment_id", "user_id", "campus_id")


def backfill_stats(
    resolution: DataFrame, tracked: DataFrame, skipped: DataFrame, resolved_gathered: DataFrame
) -> DataFrame:
    """Per resolved term: tracked and skipped sections, gathered enrollments and
    those whose campus id has no person key (rows, not people)."""
    terms = resolution.where(F.col("resolved")).select("term")
    s = tracked.groupBy("term").agg(F.count(F.lit(1)).alias("sections"))
    k = skipped.groupBy("term").agg(F.count(F.lit(1)).alias("skipped_sections"))
    e = resolved_gathered.groupBy("term").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_if(F.col("pidm").isNull()).alias("unresolved_users")
    )
    zero = F.lit(0).cast("bigint")
    out = terms.join(s, "term", "left").join(k, "term", "left").join(e, "term", "left").select(
        "term",
        F.coalesce("sections", zero).alias("sections"),
        F.coalesce("skipped_sections", zero).alias("skipped_sections"),
        F.coalesce("enrollments", zero).alias("enrollments"),
        F.coalesce("unresolved_users", zero).alias("unresolved_users"),
    )
    return out.withColumn("resolved_enrollments", F.col("enrollments") - F.col("unresolved_users"))


def create_section_tracking_table(spark: SparkSession, path: str, with_sis_columns: bool = True) -> None:
    schema = schemas.TRACKED_SECTIONS
    if not with_sis_columns:
        schema = type(schema)([f for f in schema.fields if f.name not in SECTION_OPTIONAL_COLUMNS])
    merge.create_table(spark, path, schema, parts=["term"])


def create_enrollment_tracking_table(spark: SparkSession, path: str) -> None:
    merge.create_table(spark, path, schemas.TRACKED_ENROLLMENTS, parts=["term"])


def merge_sections(
    spark: SparkSession, tracked: DataFrame, target: str | merge.FolderTable | merge.NamedTable, dry_run: bool = False
) -> DataFrame:
    """Insert section tracking rows whose key is new; the SIS id columns are kept
    only when the target table has both."""
    return merge.insert_only_merge(
        spark, tracked, target, SECTION_TRACKING_KEY,
        optional_columns=SECTION_OPTIONAL_COLUMNS, dry_run=dry_run,
    )


def merge_enrollments(
    spark: SparkSession, tracked: DataFrame, target: str | merge.FolderTable | merge.NamedTable, dry_run: bool = True
) -> DataFrame:
    """Insert enrollment tracking rows whose key is new. A dry run (the default)
    only returns what would be inserted."""
    return merge.insert_only_merge(spark, tracked, target, ENROLLMENT_TRACKING_KEY, dry_run=dry_run)
