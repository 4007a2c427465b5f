"""Declared schemas of every table the jobs read.

Readers never infer types: each table is read and then conformed to the
schema below, so a job sees the same column names, order and types whatever
the storage format (Parquet, JSON snapshot, CSV landing file).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()

# Student information system (SIS) tables.
REGISTRATIONS = T.StructType([
    T.StructField("pidm", L),
    T.StructField("term_code", S),
    T.StructField("crn", S),
    T.StructField("rsts_code", S),
    T.StructField("credit_hr", T.DecimalType(7, 3)),
    T.StructField("activity_date", TS),
])

IDENTITIES = T.StructType([
    T.StructField("pidm", L),
    T.StructField("id", S),
    T.StructField("first_name", S),
    T.StructField("mi", S),
    T.StructField("last_name", S),
    T.StructField("change_ind", S),
    T.StructField("activity_date", TS),
])

REGISTRATION_STATUSES = T.StructType([
    T.StructField("code", S),
    T.StructField("incl_sect_enrl", S),
    T.StructField("description", S),
])

SECTIONS = T.StructType([
    T.StructField("term_code", S),
    T.StructField("crn", S),
    T.StructField("subj_code", S),
    T.StructField("crse_numb", S),
    T.StructField("seq_numb", S),
    T.StructField("ssts_code", S),
    T.StructField("ptrm_start_date", TS),
    T.StructField("ptrm_end_date", TS),
])

COURSE_CATALOG = T.StructType([
    T.StructField("subj_code", S),
    T.StructField("crse_numb", S),
    T.StructField("eff_term", S),
    T.StructField("title", S),
])

INSTRUCTOR_ASSIGNMENTS = T.StructType([
    T.StructField("pidm", L),
    T.StructField("term_code", S),
    T.StructField("crn", S),
    T.StructField("primary_ind", S),
    T.StructField("activity_date", TS),
])

# Learning platform (LMS) snapshots and state.
LMS_TERMS = T.StructType([
    T.StructField("id", L),
    T.StructField("sis_term_id", S),
    T.StructField("name", S),
    T.StructField("workflow_state", S),
    T.StructField("start_at", S),
    T.StructField("end_at", S),
])

LMS_SECTION = T.StructType([
    T.StructField("id", L),
    T.StructField("name", S),
    T.StructField("start_at", S),
    T.StructField("end_at", S),
    T.StructField("sis_section_id", S),
])

LMS_COURSES = T.StructType([
    T.StructField("id", L),
    T.StructField("name", S),
    T.StructField("course_code", S),
    T.StructField("sis_course_id", S),
    T.StructField("account_id", L),
    T.StructField("enrollment_term_id", L),
    T.StructField("workflow_state", S),
    T.StructField("sections", T.ArrayType(LMS_SECTION)),
])

LMS_ENROLLMENTS = T.StructType([
    T.StructField("id", L),
    T.StructField("course_id", L),
    T.StructField("course_section_id", L),
    T.StructField("user_id", L),
    T.StructField("type", S),
    T.StructField("enrollment_state", S),
    T.StructField("invitation_accepted", T.BooleanType()),
    T.StructField("sis_user_id", S),
    T.StructField("html_url", S),
    T.StructField("user", T.StructType([
        T.StructField("name", S),
        T.StructField("sis_user_id", S),
    ])),
])

LMS_USERS = T.StructType([
    T.StructField("id", L),
    T.StructField("name", S),
    T.StructField("sortable_name", S),
    T.StructField("sis_user_id", S),
    T.StructField("login_id", S),
    T.StructField("created_at", TS),
])

IMPORT_RUNS = T.StructType([
    T.StructField("run_id", L),
    T.StructField("term", S),
    T.StructField("enrollment_rows", L),
    T.StructField("workflow_state", S),
    T.StructField("created_at", TS),
])

SECTION_DATE_REQUESTS = T.StructType([
    T.StructField("lms_section_id", S),
    T.StructField("sectionStartDate", S),
    T.StructField("sectionEndDate", S),
])

# Persistent tracking tables the backfill maintains.
TRACKED_SECTIONS = T.StructType([
    T.StructField("term", S),
    T.StructField("crn", S),
    T.StructField("course_id", L),
    T.StructField("section_id", L),
    T.StructField("sis_course_id", S),
    T.StructField("sis_section_id", S),
])

TRACKED_ENROLLMENTS = T.StructType([
    T.StructField("term", S),
    T.StructField("crn", S),
    T.StructField("type", S),
    T.StructField("pidm", L),
    T.StructField("user_id", L),
    T.StructField("enrollment_id", L),
    T.StructField("course_id", L),
    T.StructField("section_id", L),
    T.StructField("url", S),
])

UPDATE_RESULTS = T.StructType([
    T.StructField("result_id", L),
    T.StructField("kind", S),
    T.StructField("id", S),
    T.StructField("start_at", S),
    T.StructField("end_at", S),
    T.StructField("ok", T.BooleanType()),
    T.StructField("detail", S),
    T.StructField("applied_at", TS),
])

TABLES: dict[str, T.StructType] = {
    "registrations": REGISTRATIONS,
    "identities": IDENTITIES,
    "registration_statuses": REGISTRATION_STATUSES,
    "sections": SECTIONS,
    "course_catalog": COURSE_CATALOG,
    "instructor_assignments": INSTRUCTOR_ASSIGNMENTS,
    "lms_terms": LMS_TERMS,
    "lms_courses": LMS_COURSES,
    "lms_enrollments": LMS_ENROLLMENTS,
    "lms_users": LMS_USERS,
    "import_runs": IMPORT_RUNS,
    "section_date_requests": SECTION_DATE_REQUESTS,
    "update_results": UPDATE_RESULTS,
}
