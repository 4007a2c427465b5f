"""Import feeds: new users and courses, their sections, and the full enrollment feed.

Users and courses are deltas against platform snapshots (anti-joins by key,
NULL keys ignored); the enrollment feed is always a term's full set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import text
from rosterline.operators import filters, joins
from rosterline.operators.dedup import one_row_per_key

AUTHENTICATION_PROVIDER_ID = "108"

USERS_FEED_COLUMNS = [
    "user_id", "login_id", "authentication_provider_id", "first_name", "last_name",
    "full_name", "sortable_name", "email", "status", "integration_id",
]
COURSES_FEED_COLUMNS = [
    "course_id", "short_name", "long_name", "account_id", "term_id", "status", "integration_id", "course_format",
]
SECTIONS_FEED_COLUMNS = ["section_id", "course_id", "name", "status", "start_date", "end_date", "integration_id"]
ENROLLMENTS_FEED_COLUMNS = ["section_id", "user_id", "role", "status"]


def existing_user_ids(lms_users: DataFrame) -> DataFrame:
    """SIS user ids the platform already has, exactly as stored."""
    return lms_users.where(filters.non_blank("sis_user_id")).select("sis_user_id").distinct()


def existing_course_ids(lms_courses: DataFrame) -> DataFrame:
    """SIS course ids of platform courses in any state, exactly as stored."""
    return lms_courses.where(filters.non_blank("sis_course_id")).select("sis_course_id").distinct()


def cleaned_users(roster: DataFrame) -> DataFrame:
    """Roster rows cleaned into feed columns.

    Text is stripped of edge white space (NULL becomes ''); rows with an
    empty campus id drop.
    """
    first = text.clean_text(F.col("first_name"))
    last = text.clean_text(F.col("last_name"))
    email = text.clean_text(F.col("email"))
    uid = text.clean_text(F.col("student_id"))
    return roster.select(
        "term_code",
        uid.alias("user_id"),
        text.login_id(email, uid).alias("login_id"),
        F.lit(AUTHENTICATION_PROVIDER_ID).alias("authentication_provider_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        text.full_name(first, last).alias("full_name"),
        text.sortable_name(first, last).alias("sortable_name"),
        email.alias("email"),
        F.lit("active").alias("status"),
        F.col("integration_id").cast("string").alias("integration_id"),
    ).where(F.col("user_id") != "")


def roster_users(roster: DataFrame) -> DataFrame:
    """Cleaned roster rows, one per (term, campus id).

    Which roster row supplies the names when one id has several is fixed by
    taking the smallest row.
    """
    return one_row_per_key(cleaned_users(roster), ["term_code", "user_id"])


def users_feed(roster: DataFrame, lms_users: DataFrame) -> DataFrame:
    """New-user feed per term: roster users whose campus id is not on the platform.

    Users whom the platform has are dropped first, so that only the names of new ones are cleaned and compared.
    """
    students = roster.withColumn("student_id", text.clean_text(F.col("student_id")))
    return roster_users(joins.not_in_keys(students, "student_id", existing_user_ids(lms_users), "sis_user_id"))


def instructor_users_feed(instructors: DataFrame, roster: DataFrame, lms_users: DataFrame) -> DataFrame:
    """New-user feed of instructors whom neither the platform nor the term's student feed has.

    ``instructors`` has a row per term, section and usable identity.
    """
    people = instructors.select(
        "term_code", F.col("id").alias("student_id"), "first_name", "last_name", F.col("pidm").alias("integration_id"),
        text.derive_email(F.col("first_name"), F.col("last_name")).alias("email"),
    ).distinct()
    students = cleaned_users(roster).select("term_code", "user_id").distinct()
    return users_feed(people, lms_users).join(students, ["term_code", "user_id"], "left_anti")


def new_users(roster: DataFrame, lms_users: DataFrame) -> DataFrame:
    uid = text.clean_text(F.col("student_id"))
    ids = roster.select("term_code", uid.alias("user_id")).where(F.col("user_id") != "").distinct()
    return joins.not_in_keys(ids, "user_id", existing_user_ids(lms_users), "sis_user_id")


def extract_courses(course_extract: DataFrame) -> DataFrame:
    """One course row per (term, course id); among tied catalog titles the smallest wins."""
    rows = course_extract.select(
        "course_id", "short_name", "long_name", "account_id", "term_id", "status", "integration_id",
        F.col("format").alias("course_format"),
    )
    return one_row_per_key(rows, ["term_id", "course_id"])


def courses_feed(course_extract: DataFrame, lms_courses: DataFrame) -> DataFrame:
    """New-course feed per term: extract courses whose id no platform course carries."""
    return extract_courses(joins.not_in_keys(course_extract, "course_id", existing_course_ids(lms_courses), "sis_course_id"))


def new_courses(course_extract: DataFrame, lms_courses: DataFrame) -> DataFrame:
    ids = course_extract.select("term_id", "course_id").distinct()
    return joins.not_in_keys(ids, "course_id", existing_course_ids(lms_courses), "sis_course_id")


def sections_of_new_courses(course_extract: DataFrame, lms_courses: DataFrame) -> DataFrame:
    fresh = new_courses(course_extract, lms_courses)
    rows = course_extract.select("term_id", "section_id", "course_id").distinct()
    return rows.join(fresh, ["term_id", "course_id"], "left_semi").select("term_id", "section_id", "course_id")


def sections_feed(course_extract: DataFrame, lms_courses: DataFrame) -> DataFrame:
    """Section feed: sections of courses the platform doesn't have yet, one per (term, section)."""
    rows = course_extract.where(F.col("term_id").isNotNull() & F.col("course_id").isNotNull()).select(
        "term_id", "section_id", "course_id", F.col("short_name").alias("name"), "status",
        "start_date", "end_date", "integration_id",
    )
    created = joins.not_in_keys(rows, "course_id", existing_course_ids(lms_courses), "sis_course_id")
    return one_row_per_key(created, ["term_id", "section_id"])


def enrollments_feed_from_pairs(pairs: DataFrame) -> DataFrame:
    """Full-term enrollment feed: one row per exact (section, user, role), 'active' if any extract row of it is."""
    return pairs.select(
        F.substring("section_id", 1, 6).alias("term"),
        "section_id", "user_id", "role",
        F.when(F.col("active"), F.lit("active")).otherwise(F.lit("deleted")).alias("status"),
    )


def role_counts(enrollments_feed_rows: DataFrame) -> DataFrame:
    return enrollments_feed_rows.groupBy("term").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("role") == "student").alias("students"),
        F.count_if(F.col("role") == "teacher").alias("teachers"),
    )


def delta_counts(users: DataFrame, lms_users: DataFrame, courses: DataFrame, lms_courses: DataFrame) -> DataFrame:
    """Per term and feed: rows before the platform diff, rows skipped and rows kept.

    ``users`` and ``courses`` are the rows before the diff; each is read once
    and counted with and without a match on the platform.
    """
    def side(rows: DataFrame, term: str, key: str, existing: DataFrame, feed: str) -> DataFrame:
        known = existing.toDF("__key").where(F.col("__key").isNotNull()).distinct()
        matched = rows.select(term, key).join(known, F.col(key) == F.col("__key"), "left")
        return matched.groupBy(F.col(term).alias("term")).agg(
            F.lit(feed).alias("feed"),
            F.count(F.lit(1)).alias("before"),
            F.count("__key").alias("skipped"),
            F.count_if(F.col("__key").isNull()).alias("remaining"),
        )

    return side(users, "term_code", "user_id", existing_user_ids(lms_users), "users").unionByName(
        side(courses, "term_id", "course_id", existing_course_ids(lms_courses), "courses")
    )
