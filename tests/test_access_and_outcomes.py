"""Who has access, which invitations and changes count, and how stored records are read, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.operators.flatten import flatten
from rosterline.plans import changes, extracts, platform, quality
from rosterline.sources import landed, schemas
from rosterline.sources.buckets import BucketSource, store_by_person
from rosterline.sources.tables import TableSource
from tests.conftest import table_folder

DAY = dt.datetime(2026, 1, 12)
HOURS = Decimal(3)


def table(spark, name, *rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def people(spark):
    current = [(n, f"90000000{n}", "Ada", None, f"Lund{n}", None, DAY) for n in (1, 2, 3, 4)]
    return table(spark, "identities", *current, (5, "900000005", "Do not", None, "use", None, DAY), (1, "T1", "Old", None, "Name", "I", DAY))


@pytest.fixture(scope="module")
def sections(spark):
    return table(
        spark, "sections", ("202620", "1", "MATH", "101", "01", "A", DAY, DAY), ("202620", "2", "MATH", "102", "01", "C", DAY, DAY),
        ("202620", "3", "MATH", "103", "01", "A", DAY, DAY),
    )


@pytest.fixture(scope="module")
def registrations(spark):
    row = lambda pidm, crn, code: (pidm, "202620", crn, code, HOURS, DAY)
    return table(spark, "registrations", row(1, "1", "RE"), row(1, "1", "RE"), row(1, "1", "DD"), row(2, "1", "RW"), row(3, "1", "DW"), row(2, "3", "RE"))


@pytest.fixture(scope="module")
def assignments(spark):
    row = lambda pidm, crn, flag: (pidm, "202620", crn, flag, DAY)
    return table(spark, "instructor_assignments", row(4, "1", "Y"), row(4, "1", "Y"), row(4, "2", None), row(3, "3", "N"), row(5, "1", "Y"), row(1, "9", "Y"))


@pytest.fixture(scope="module")
def courses(spark):
    place = lambda i, sis: (i, "S", None, None, sis)
    return table(
        spark, "lms_courses", (70, "C", "C", None, 1, 5, "available", [place(700, "20262010001"), place(701, "202620:1")]),
        (71, "D", "D", None, 1, 5, "unpublished", [place(702, "202620:3"), place(703, "junk")]), (72, "E", "E", None, 1, 5, "available", None),
    )


def enrollment(i, section, kind, state, campus_id, accepted=None):
    return (i, 70, section, 10 + i, kind, state, accepted, campus_id, None, None)


def test_enrollment_extract_keeps_repeats_and_both_statuses(spark, people, sections, registrations, assignments):
    statuses = table(spark, "registration_statuses", ("RE", "Y", "r"), ("RW", "Y", "w"), ("DW", "Y", "w"), ("DD", "N", "d"))
    got = rows_of(extracts.enrollment_extract(registrations, people, statuses, sections, assignments), "section_id", "user_id", "role", "status")
    assert got == sorted([
        ("2026201", "900000001", "student", "active"), ("2026201", "900000001", "student", "active"),
        ("2026201", "900000002", "student", "active"), ("2026201", "900000003", "student", "deleted"), ("2026203", "900000002", "student", "active"),
        ("2026201", "900000004", "teacher", "active"), ("2026201", "900000004", "teacher", "active"),
        ("2026201", "900000005", "teacher", "active"), ("2026202", "900000004", "teacher", "deleted"),
    ], key=repr)


def test_term_readiness(spark, people, sections, registrations, assignments, courses):
    tracking = spark.createDataFrame([("202620", "1", 70, 700), ("202620", "1", 70, 701), ("202620", "3", 71, 702)], "term string, crn string, course_id long, section_id long")
    enrollments = table(
        spark, "lms_enrollments", enrollment(1, 701, "StudentEnrollment", "invited", "900000001"), enrollment(2, 700, "StudentEnrollment", "deleted", "900000002"),
        enrollment(3, 700, "StudentEnrollment", "active", "900000004"), enrollment(4, 700, "TaEnrollment", "active", "900000002"), enrollment(5, 700, "TeacherEnrollment", "completed", "900000005"),
    )
    report = lambda tracked: rows_of(quality.term_readiness(sections, registrations, assignments, people, tracked, courses, enrollments))
    assert report(tracking) == [("202620", "1", True, True, 2, 1, 2, 1), ("202620", "3", True, False, 1, 1, 0, 0)]
    assert report(tracking.limit(0)) == [("202620", "1", False, False, 2, 2, 2, 2), ("202620", "3", False, False, 1, 1, 0, 0)]


def test_invitations_of_enrolled_people_are_accepted(spark, courses):
    invited = lambda i, section, campus_id, kind="StudentEnrollment", accepted=None: enrollment(i, section, kind, "invited", campus_id, accepted)
    section = "2026201"
    feed = spark.createDataFrame([(section, "a", "student", "active"), (section, "b", "student", "deleted"), (section, "c", "teacher", "active")], "section_id string, user_id string, role string, status string")
    enrollments = table(
        spark, "lms_enrollments", invited(1, 701, "a"), invited(1, 701, "a"), invited(2, 701, "a", accepted=True), invited(3, 701, "a "), invited(4, 701, "b"),
        invited(5, 701, "c"), invited(6, 701, "c", "TeacherEnrollment", False), invited(7, 703, "a"), enrollment(8, 701, "StudentEnrollment", "active", "a"), invited(9, 701, "a", "ObserverEnrollment"),
    )
    got = changes.invitation_acceptances(enrollments, courses, feed)
    assert rows_of(got) == [(70, 1, 701, 11, "StudentEnrollment"), (70, 6, 701, 16, "TeacherEnrollment")]


def test_instructors_without_account(spark):
    folder = table_folder("sf0.01")
    feed = jobs.instructor_users_feed(spark, folder)
    t = TableSource(spark, folder)
    assert feed.count() == feed.select("term_code", "user_id").distinct().count() > 0
    assert feed.join(t.lms_users, feed["user_id"] == t.lms_users["sis_user_id"]).count() == 0
    assert feed.join(jobs.users_feed(spark, folder), ["term_code", "user_id"]).count() == 0
    # Once both feeds are loaded, the platform still misses only teachers who have no usable name or id.
    unknown = jobs.feed_integrity(spark, folder).where("role = 'teacher' AND missing_user").withColumnRenamed("term", "term_code")
    left = unknown.join(feed, ["term_code", "user_id"], "left_anti").select("user_id").distinct()
    named = jobs.drop_placeholders(spark, folder).where(F.col("id") == F.trim("id")).select(F.col("id").alias("user_id"))
    assert left.join(named, "user_id", "left_semi").count() == 0


def test_every_outcome_of_date_requests(spark, courses):
    ask = lambda section, start="2026-01-12", end="": (section, start, end)
    requests = table(
        spark, "section_date_requests", ask(" 700 "), ask("sis_section_id:202620:1"), ask("sis_section_id:x"), ask("9"), ask("702", "soon"), ask("703", "", "never"), ask(""), ask("700", " ", None),
    )
    results = changes.section_update_results(requests, courses)
    assert rows_of(changes.update_outcomes(results)) == sorted([
        ("success", None, 2, 2, 1), ("failure", "unknown_section", 2, 2, 0), ("failure", "invalid_date", 2, 2, 1), ("skipped", "blank_id", 1, 1, 0), ("skipped", "blank_dates", 1, 1, 1),
    ], key=repr)
    assert rows_of(changes.failed_courses(results)) == [(71, 2)]


def test_outcomes_of_course_end_changes(spark):
    taken = [(i, "C", "C", f"202630X{i}", 1, 5, "available", None) for i in (1, 2, 3)]
    end = changes.DEFAULT_END_AT
    answers = table(
        spark, "update_results", (1, "course", "1", None, end, False, "busy", DAY), (2, "course", "1", None, end, True, "", DAY),
        (3, "course", "2", None, end, None, None, DAY), (4, "course", "3", None, "2020-01-01", True, "", DAY), (5, "section", "3", None, end, True, "", DAY),
    )
    got = changes.course_end_outcomes(changes.course_end_changes(table(spark, "lms_courses", *taken)), answers)
    assert rows_of(got, "id", "outcome") == [(1, "applied"), (2, "failed"), (3, "unanswered")]


def test_reports_find_what_they_look_for(spark, courses):
    roster = spark.createDataFrame([("a", "x@e"), ("b", "x@e"), ("b", "x@e"), ("c", "y@e")], "student_id string, email string")
    assert [r["email"] for r in quality.email_collisions(roster).collect()] == ["x@e"]
    extract = spark.createDataFrame([("k1", "t", 7, "s1", "online"), ("k2", "t", 7, "s2", "blended"), ("k2", "t", 7, "s2", "blended")], "course_id string, term_id string, account_id long, section_id string, format string")
    assert rows_of(quality.account_term_summary(extract)) == [("t", 7, 2, 1, 1, 0)]
    on_platform = table(spark, "lms_courses", *[(i, "C", "C", sis, 1, 5, state, None) for i, sis, state in ((1, "k1", "available"), (2, "gone", "available"), (3, "gone", "deleted"), (4, None, "available"))])
    assert rows_of(quality.orphan_lms_courses(on_platform, extract), "id") == [(2,)]
    feed = spark.createDataFrame([("s", "a", "student", "active"), ("s", "b", "student", "active"), ("s", "c", "student", "deleted")], "section_id string, user_id string, role string, status string")
    keys = spark.createDataFrame([("s", "a", "student"), ("s", "c", "student")], "section_id string, user_id string, role string")
    assert rows_of(quality.enrollment_reconciliation(feed, keys), "user_id", "side") == [("b", "sis_only"), ("c", "lms_only")]


def test_new_nested_fields_become_columns(spark):
    given = spark.createDataFrame([(1, ((2, "n"), [3]), 4)], "id int, user struct<login: struct<id: int, name: string>, tags: array<int>>, user_tags int")
    flat = flatten(given, {"id": "key"})
    assert flat.columns == ["key", "user_login_id", "user_login_name", "user.tags", "user_tags"] and tuple(flat.first()) == (1, 2, "n", [3], 4)
    more = TableSource(spark, table_folder("odd")).lms_enrollments.withColumn("user", F.col("user").withField("grades", F.struct(F.array(F.lit(9)).alias("all"))))
    listing = platform.flatten_enrollments(more)
    assert listing.columns == [*platform.LISTING_COLUMNS, "user_grades_all"]


def test_documents_of_one_record_a_line_are_split(spark):
    folder, users = tempfile.mkdtemp(prefix="run-"), 4000
    record = lambda i: json.dumps({"id": i, "name": 'a "],[{é', "sis_user_id": None, "created_at": "2026-01-12T00:00:00"}, ensure_ascii=False)
    lines = ["[" + record(0), *("," + record(i) for i in range(1, users)), ',{"id": "no number"}', ",{broken", "]"]
    with open(f"{folder}/users.json", "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read = landed.read_json_lines_array(spark, f"{folder}/users.json", schemas.LMS_USERS)
        assert read.rdd.getNumPartitions() > 3
        assert tuple(landed.snapshot_counts("users", read).first()) == ("users", users, 2)
        good = landed.snapshot_rows(read)
        assert good.select("id").distinct().count() == users and good.select("name").distinct().collect() == [('a "],[{é',)]
        assert landed.read_json_lines_array(spark, f"{folder}/none.json", schemas.LMS_USERS).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_bucketed_tables_join_without_a_shuffle(spark):
    folder = table_folder("sf0.001")
    t = TableSource(spark, folder)
    store_by_person(t, tempfile.mkdtemp(prefix="run-") + "/b", "by_person", buckets=4)
    try:
        b = BucketSource(spark, folder, "by_person", ["202620"])
        joined = extracts.registration_join(b.registrations, b.identities, b.registration_statuses)
        threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")  # the status codes are broadcast, people are not
        plan = joined._jdf.queryExecution().executedPlan().toString()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert "SortMergeJoin" in plan and not re.search(r"Exchange hashpartitioning\(pidm", plan)
        whole = extracts.registration_join(t.registrations, t.identities, t.registration_statuses).where("term_code = '202620'")
        assert rows_of(joined) == rows_of(whole) != []
    finally:
        for name in ("registrations", "identities", "instructor_assignments"):
            spark.sql(f"DROP TABLE by_person_{name}")
