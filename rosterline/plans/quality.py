"""Data-quality and coverage reports over the SIS extract and platform snapshots.

Each names the rows that would make an import wrong or incomplete: email
collisions, ambiguous or missing catalog versions, sections without a
teacher, identity conflicts, and differences between the SIS feed and the
platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import ids
from rosterline.operators import filters, joins
from rosterline.plans import feeds
from rosterline.plans.backfill import campus_id, with_person_keys


def email_collisions(roster: DataFrame) -> DataFrame:
    """Derived emails held by two or more distinct campus ids (all terms).

    Pairs are deduplicated before grouping, so each email group holds at
    most one row per campus id.
    """
    pairs = roster.select("email", "student_id").distinct()
    return (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).alias("students"), F.array_sort(F.collect_list("student_id")).alias("student_ids"))
        .where(F.col("students") >= 2)
    )


def catalog_title_ties(sections: DataFrame, catalog: DataFrame) -> DataFrame:
    with_versions = joins.with_catalog_in_force(sections.select("term_code", "crn", "subj_code", "crse_numb"), catalog)
    titles = F.filter(F.transform("in_force", lambda v: v["title"]), lambda t: t.isNotNull())
    return with_versions.where(F.size("in_force") >= 2).select(
        "term_code", "crn",
        F.get(F.col("in_force"), 0)["eff_term"].alias("eff_term"),
        F.size("in_force").cast("bigint").alias("versions"),
        F.array_sort(F.array_distinct(titles)).alias("titles"),
    )


def sections_without_catalog(sections: DataFrame, catalog: DataFrame) -> DataFrame:
    active = filters.active_sections(sections).select("term_code", "crn", "subj_code", "crse_numb")
    with_versions = joins.with_catalog_in_force(active, catalog)
    return with_versions.where(F.size("in_force") == 0).select(
        "term_code", "crn", "subj_code", "crse_numb", "future_version"
    )


def sections_without_primary_instructor(
    sections: DataFrame, assignments: DataFrame, identities: DataFrame
) -> DataFrame:
    active = filters.active_sections(sections).select("term_code", "crn")
    current = filters.current_identities(identities).select("pidm").distinct()
    teaching = (
        filters.primary_instructors(assignments).join(current, "pidm", "left_semi").select("term_code", "crn").distinct()
    )
    counts = assignments.groupBy("term_code", "crn").agg(F.count(F.lit(1)).alias("assignments"))
    return (
        active.join(teaching, ["term_code", "crn"], "left_anti")
        .join(counts, ["term_code", "crn"], "left")
        .select("term_code", "crn", F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"))
    )


def identity_conflicts(identities: DataFrame) -> DataFrame:
    per_person = identities.groupBy("pidm").agg(
        F.count_if(F.col("change_ind").isNull()).alias("current_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return per_person.where(F.col("current_rows") != 1).select(
        "pidm", "current_rows", "total_rows",
        F.when(F.col("current_rows") == 0, F.lit("no_current")).otherwise(F.lit("several_current")).alias("problem"),
    )


def registration_status_mix(registrations: DataFrame, statuses: DataFrame) -> DataFrame:
    codes = filters.counting_status_codes(statuses)
    mix = registrations.groupBy("term_code", "rsts_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pidm").alias("students")
    )
    flagged = mix.join(codes, mix["rsts_code"] == codes["code"], "left")
    return flagged.select(
        "term_code", "rsts_code", "rows", "students", F.col("code").isNotNull().alias("counted")
    )


def section_headcounts(sections: DataFrame, registrations: DataFrame, assignments: DataFrame) -> DataFrame:
    regs = registrations.groupBy("term_code", "crn").agg(
        F.count_distinct(F.when(F.col("rsts_code").isin("RE", "RW"), F.col("pidm"))).alias("active_students"),
        F.count(F.lit(1)).alias("registrations"),
    )
    teach = (
        filters.primary_instructors(assignments)
        .groupBy("term_code", "crn")
        .agg(F.count_distinct("pidm").alias("instructors"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        sections.select("term_code", "crn", "ssts_code")
        .join(regs, ["term_code", "crn"], "left")
        .join(teach, ["term_code", "crn"], "left")
        .select(
            "term_code", "crn", "ssts_code",
            F.coalesce("active_students", zero).alias("active_students"),
            F.coalesce("registrations", zero).alias("registrations"),
            F.coalesce("instructors", zero).alias("instructors"),
        )
    )


def account_term_summary(course_extract: DataFrame) -> DataFrame:
    rows = course_extract.select("term_id", "account_id", "section_id", "format").distinct()

    def by_format(name: str) -> F.Column:
        return F.count_distinct(F.when(F.col("format") == name, F.col("section_id"))).alias(name)

    return rows.groupBy("term_id", "account_id").agg(
        F.count_distinct("section_id").alias("sections"),
        by_format("online"), by_format("blended"), by_format("on_campus"),
    )


def enrollment_role(kind: F.Column) -> F.Column:
    """SIS role of a platform enrollment type; NULL for types the SIS doesn't know."""
    return F.when(kind == "StudentEnrollment", F.lit("student")).when(kind == "TeacherEnrollment", F.lit("teacher"))


def sis_enrollment_keys(enrollments: DataFrame, lms_courses: DataFrame, *columns: F.Column) -> DataFrame:
    """Student and teacher enrollments as distinct SIS (section_id, user_id, role), with further ``columns`` of theirs."""
    rows = enrollments.select(
        F.col("course_section_id").alias("lms_section_id"),
        campus_id(enrollments).alias("user_id"),
        enrollment_role(F.col("type")).alias("role"),
        *columns,
    ).where(filters.non_blank("user_id") & F.col("role").isNotNull()).distinct()
    secs = lms_courses.select(F.explode("sections").alias("s")).select(
        F.col("s.id").alias("lms_section_id"), ids.parse_section_id(F.col("s.sis_section_id")).alias("p")
    ).where(F.col("p").isNotNull()).select(
        "lms_section_id", ids.section_id(F.col("p.term"), F.col("p.crn")).alias("section_id")
    ).distinct()
    return rows.join(secs, "lms_section_id", "inner").drop("lms_section_id").distinct()


def platform_enrollment_keys(lms_enrollments: DataFrame, lms_courses: DataFrame) -> DataFrame:
    """Active or invited student and teacher enrollments as SIS (section_id, user_id, role)."""
    live = lms_enrollments.where(F.col("enrollment_state").isin("active", "invited"))
    return sis_enrollment_keys(live, lms_courses).select("section_id", "user_id", "role")


def enrollment_reconciliation(enrollments_feed_rows: DataFrame, platform_keys: DataFrame) -> DataFrame:
    """Keys found on exactly one side: 'sis_only' or 'lms_only'.

    Both sides are tagged and grouped once by key; a key seen on both sides
    drops. One aggregation replaces a full outer join.
    """
    sis = enrollments_feed_rows.where(F.col("status") == "active").select(
        "section_id", "user_id", "role", F.lit(1).alias("sis"), F.lit(0).alias("lms")
    )
    lms = platform_keys.select("section_id", "user_id", "role", F.lit(0).alias("sis"), F.lit(1).alias("lms"))
    both = sis.unionByName(lms).groupBy("section_id", "user_id", "role").agg(
        F.max("sis").alias("sis"), F.max("lms").alias("lms")
    )
    return both.where(F.col("sis") != F.col("lms")).select(
        "section_id", "user_id", "role",
        F.when(F.col("sis") == 1, F.lit("sis_only")).otherwise(F.lit("lms_only")).alias("side"),
    )


def orphan_lms_courses(lms_courses: DataFrame, course_extract: DataFrame) -> DataFrame:
    extract_ids = course_extract.select("course_id").distinct()
    live = lms_courses.where((F.col("workflow_state") != "deleted") & filters.non_blank("sis_course_id"))
    rows = live.select("id", "sis_course_id", "workflow_state", "enrollment_term_id").distinct()
    return rows.join(extract_ids, rows["sis_course_id"] == extract_ids["course_id"], "left_anti")


def untracked_sections(
    sections: DataFrame, tracking: DataFrame, registrations: DataFrame, lms_courses: DataFrame
) -> DataFrame:
    """Active sections without a tracking row, their students, and whether the platform has their course."""
    key = ["term_code", "crn"]
    tracked = tracking.select(F.col("term").alias("term_code"), "crn").distinct()
    active = sections.where(F.col("ssts_code") == "A").distinct().join(tracked, key, "left_anti")
    enrolled = registrations.where(F.col("rsts_code").isin("RE", "RW")).groupBy(*key).agg(
        F.count_distinct("pidm").alias("students")
    )
    known = lms_courses.select(F.col("sis_course_id").alias("__course")).where(F.col("__course").isNotNull()).distinct()
    course = ids.course_id(*[F.col(c) for c in ("term_code", "subj_code", "crse_numb", "seq_numb", "crn")])
    return active.join(enrolled, key, "left").join(known, course == F.col("__course"), "left").select(
        *key, F.coalesce("students", F.lit(0)).alias("students"), F.col("__course").isNotNull().alias("course_exists")
    )


def term_readiness(
    sections: DataFrame, registrations: DataFrame, assignments: DataFrame, identities: DataFrame,
    tracking: DataFrame, lms_courses: DataFrame, lms_enrollments: DataFrame,
) -> DataFrame:
    """For every active section: is its course published, and who still lacks access to it?

    People expected by the SIS and people present on the platform are grouped
    once by section, role and person, then counted per section. An enrollment
    whose campus id belongs to no current identity gives access to nobody.
    """
    key = ["term_code", "crn"]
    tracked = tracking.select(F.col("term").alias("term_code"), "crn", "course_id", "section_id").distinct()
    open_courses = lms_courses.select(
        F.col("id").alias("course_id"), F.col("workflow_state").isin("available", "completed").alias("open")
    ).distinct()
    platform = tracked.join(open_courses, "course_id", "left").groupBy(*key).agg(F.max("open").alias("published"))

    live = lms_enrollments.where(F.col("enrollment_state").isin("active", "invited", "completed"))
    seats = live.select(
        F.col("course_section_id").alias("section_id"), campus_id(live).alias("campus_id"), enrollment_role(F.col("type")).alias("role")
    ).where(F.col("role").isNotNull()).distinct()
    present = with_person_keys(seats.join(tracked, "section_id"), identities).where(F.col("pidm").isNotNull())
    students = registrations.where(F.col("rsts_code").isin("RE", "RW"))
    teachers = filters.primary_instructors(assignments)
    people = (
        students.select(*key, F.lit("student").alias("role"), "pidm", F.lit(True).alias("expected"))
        .union(teachers.select(*key, F.lit("teacher"), "pidm", F.lit(True)))
        .union(present.select(*key, "role", "pidm", F.lit(False)))
        .groupBy(*key, "role", "pidm")
        .agg(F.max("expected").alias("expected"), F.min("expected").alias("missing"))
    )
    counts = people.where("expected").groupBy(*key).agg(*[
        F.count_if((F.col("role") == role) & condition).alias(name)
        for role, condition, name in (
            ("student", F.lit(True), "students"), ("student", F.col("missing"), "missing_students"),
            ("teacher", F.lit(True), "instructors"), ("teacher", F.col("missing"), "missing_instructors"),
        )
    ])
    active = filters.active_sections(sections).select(*key).distinct()
    return active.join(platform, key, "left").join(counts, key, "left").select(
        *key,
        F.col("published").isNotNull().alias("tracked"),
        F.coalesce("published", F.lit(False)).alias("published"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("students", "missing_students", "instructors", "missing_instructors")],
    )


def feed_integrity(
    feed: DataFrame, roster: DataFrame, lms_users: DataFrame, course_extract: DataFrame, lms_courses: DataFrame
) -> DataFrame:
    """Enrollment feed rows whose user or section the platform won't know once all feeds are loaded.

    A user counts as known on the platform or in the users feed of the row's
    own term. What is known of an id is one row, its terms as a short list,
    so the feed is shuffled once per key.
    """
    on_platform = feeds.existing_user_ids(lms_users).select(F.col("sis_user_id").alias("user_id"), F.lit(None).cast("string").alias("term"))
    sent = feeds.cleaned_users(roster).select("user_id", F.col("term_code").alias("term"))
    users = on_platform.unionByName(sent).groupBy(F.col("user_id").alias("__user")).agg(
        F.max(F.col("term").isNull()).alias("__everywhere"), F.collect_set("term").alias("__terms")
    )
    listed = lms_courses.select(F.explode("sections.sis_section_id").alias("__section")).where(filters.non_blank("__section"))
    created = feeds.sections_feed(course_extract, lms_courses).select(F.col("section_id").alias("__section"))
    known = listed.unionByName(created.where(F.col("__section").isNotNull())).distinct()

    knows_user = F.col("__everywhere") | F.array_contains("__terms", F.col("term"))
    checked = feed.join(users, F.col("user_id") == F.col("__user"), "left").join(
        known, F.col("section_id") == F.col("__section"), "left"
    )
    return checked.select(
        "term", "section_id", "user_id", "role", "status",
        (~F.coalesce(knows_user, F.lit(False))).alias("missing_user"),
        F.col("__section").isNull().alias("missing_section"),
    ).where("missing_user or missing_section")


def user_profile_drift(roster: DataFrame, lms_users: DataFrame) -> DataFrame:
    """Platform users whose names and login match no SIS profile of theirs, with each such profile."""
    fields = F.struct("full_name", "sortable_name", "login_id")
    profiles = feeds.cleaned_users(roster).groupBy("user_id").agg(F.collect_set(fields).alias("profiles"))
    users = lms_users.select("id", "sis_user_id", "name", "sortable_name", "login_id").distinct()

    def same(p: F.Column) -> F.Column:
        return (
            p["full_name"].eqNullSafe(F.col("name"))
            & p["sortable_name"].eqNullSafe(F.col("sortable_name"))
            & p["login_id"].eqNullSafe(F.col("login_id"))
        )

    drifted = users.join(profiles, F.col("sis_user_id") == F.col("user_id")).where(~F.exists("profiles", same))
    return drifted.select(*users.columns, F.explode("profiles").alias("p")).select(
        *users.columns,
        F.col("p.full_name").alias("sis_name"),
        F.col("p.sortable_name").alias("sis_sortable_name"),
        F.col("p.login_id").alias("sis_login_id"),
    )
