"""Extracts, feeds, tracking and outcomes of a small campus against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.operators import filters
from rosterline.plans import changes, quality
from rosterline.sources import sinks
from rosterline.sources.tables import TableSource
from tests import small_campus
from tests.conftest import table_folder


@pytest.fixture(scope="module")
def campus(spark):
    return small_campus.write(spark, tempfile.mkdtemp(prefix="run-"))


MATH_101, MATH_102 = "202620MATH101E0110001", "202620MATH1020110002"
ADA, BO, X, TEACHER = "900000001", "900000002", "900000004", "900000009"

# Columns and rows; the order of rows doesn't matter.
EXPECTED = {
    "student_roster": ("term_code student_id email", [
        ("202620", ADA, "alund1@students.example.edu"),
        ("202610", ADA, "alund1@students.example.edu"),
        ("202620", BO, "bek1@students.example.edu"),
    ]),
    "catalog_asof_join": ("crn eff_term title", [
        ("10001", "202610", "Algebra"), ("10002", "202620", "A Title"), ("10002", "202620", "B Title"),
    ]),
    "catalog_title_ties": ("crn", [("10002",)]),
    "course_extract": ("course_id long_name", [(MATH_101, "Algebra"), (MATH_102, "A Title"), (MATH_102, "B Title")]),
    "users_feed": ("term_code user_id", [("202620", BO)]),
    "new_users": ("term_code user_id", [("202620", BO)]),
    "courses_feed": ("course_id long_name", [(MATH_102, "A Title")]),
    "new_courses": ("course_id", [(MATH_102,)]),
    "sections_feed": ("section_id course_id", [("20262010002", MATH_102)]),
    "sections_of_new_courses": ("section_id course_id", [("20262010002", MATH_102)]),
    "enrollments_feed": ("section_id user_id role status", [
        ("20261010001", ADA, "student", "active"),
        ("20262010001", ADA, "student", "active"),
        ("20262010001", BO, "student", "active"),
        ("20262010001", X, "student", "active"),
        ("20262010001", TEACHER, "teacher", "active"),
        ("20262010002", ADA, "student", "active"),
    ]),
    "role_counts": ("term total students teachers", [("202620", 5, 4, 1), ("202610", 1, 1, 0)]),
    "delta_counts": ("term feed before skipped remaining", [
        ("202620", "users", 2, 1, 1), ("202610", "users", 1, 1, 0), ("202620", "courses", 2, 1, 1),
    ]),
    "load_mode": ("term mode", [("202620", "incremental"), ("202610", "batch")]),
    "shrink_guard": ("term current_rows previous_rows verdict", [("202620", 5, 10, "skipped"), ("202610", 1, None, "pass")]),
    "feed_files": ("term feed rows", [
        ("202620", "users", 1), ("202620", "courses", 1), ("202620", "sections", 1), ("202620", "enrollments", 5),
        ("202610", "enrollments", 1),
    ]),
    "provision_term": ("term enrollments_rows outcome", [("202620", 5, "ready"), ("202610", 1, "ready")]),
    "orphan_lms_courses": ("id", []),
    "email_collisions": ("email", []),
    "section_date_outcomes": ("lms_section_id outcome detail", [
        (" 700 ", "applied", ""), ("701", "failed", "cut"), ("", "skipped", None), ("702", "unanswered", None),
    ]),
    "feed_integrity": ("section_id user_id missing_user missing_section", [
        ("20261010001", ADA, False, True), ("20262010001", X, True, False), ("20262010001", TEACHER, True, False),
    ]),
    "user_profile_drift": ("id name sis_name sis_sortable_name", [(1, "Ada", "Ada Lund", "Lund, Ada")]),
    "section_date_drift": ("crn lms_section_id sectionStartDate sectionEndDate", [
        ("10001", "700", "2026-01-12T08:00:00Z", "2026-01-12T23:59:00Z"),
    ]),
    "untracked_sections": ("crn students course_exists", [("10002", 1, False), ("10004", 0, False)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_worked_out_by_hand(spark, campus, name):
    columns, rows = EXPECTED[name]
    got = [tuple(r) for r in getattr(jobs, name)(spark, campus).select(*columns.split()).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_delivery_order(spark, campus):
    got = [tuple(r) for r in jobs.ordered_feeds(spark, campus).collect()]
    assert len(got) == 11 and got == sorted(got)


def test_date_requests_leave_nothing_to_request(spark):
    t = TableSource(spark, table_folder("sf0.001"))
    tracking = jobs.section_tracking(spark, table_folder("sf0.001"))
    requests = changes.section_date_drift(tracking, t.sections, t.lms_courses)
    asked = requests.select(F.col("lms_section_id").cast("bigint").alias("sid"), "sectionStartDate", "sectionEndDate")
    each = t.lms_courses.select("id", F.explode("sections").alias("s")).join(asked.distinct(), F.col("s.id") == F.col("sid"), "left")
    applied = F.struct(
        "s.id", "s.name", F.coalesce("sectionStartDate", "s.start_at").alias("start_at"),
        F.coalesce("sectionEndDate", "s.end_at").alias("end_at"), "s.sis_section_id",
    )
    after = each.select("id", F.array(applied).alias("sections"))
    assert requests.count() > 0
    assert changes.section_date_drift(tracking, t.sections, after).count() == 0


def test_a_missing_sis_date_keeps_the_platform_date(spark):
    day = dt.datetime(2026, 1, 12)
    tracking = spark.createDataFrame([("202620", c, 7, s) for c, s in (("1", 1), ("2", 2), ("3", 3))], "term string, crn string, course_id long, section_id long")
    sections = spark.createDataFrame(
        [("202620", "1", "A", day, None), ("202620", "2", "A", None, None), ("202620", "3", "C", day, day)],
        "term_code string, crn string, ssts_code string, ptrm_start_date timestamp, ptrm_end_date timestamp",
    )
    placed = [(1, "2026-01-13T00:30:00+02:00", "soon"), (2, None, None), (3, None, None)]
    courses = spark.createDataFrame([(7, placed)] * 2, "id long, sections array<struct<id: long, start_at: string, end_at: string>>")
    got = [tuple(r) for r in changes.section_date_drift(tracking, sections, courses).collect()]
    assert got == [("202620", "1", "1", "2026-01-12T08:00:00Z", "soon")]


def test_one_matching_profile_is_enough(spark):
    roster = spark.createDataFrame(
        [("202620", 1, " 9 ", "Al", "Bo", "a@x"), ("202610", 1, "9", "Al", "Ek", "A@x"), ("202610", 2, "8", "Di", "Ny", "d@x"), ("202610", 2, "8", "Di", "Oe", "d@x")],
        "term_code string, integration_id long, student_id string, first_name string, last_name string, email string",
    )
    users = spark.createDataFrame(
        [(1, "9", "Al Ek", "Ek, Al", "a@x"), (2, "8", "di Ny", "Ny, Di", "d@x"), (2, "8", "di Ny", "Ny, Di", "d@x"), (3, None, "Z", "Z", "z")],
        "id long, sis_user_id string, name string, sortable_name string, login_id string",
    )
    got = quality.user_profile_drift(roster, users).select("id", "sis_name").collect()
    assert sorted(map(tuple, got)) == [(2, "Di Ny"), (2, "Di Oe")]


def test_merges_insert_once(spark, campus):
    for merge in (jobs.merge_sections, jobs.merge_enrollments):
        assert merge(spark, campus).count() == 1
        assert merge(spark, campus).count() == 0


def test_stream_reads_one_file_or_many(spark):
    one = table_folder("sf0.001")
    many = tempfile.mkdtemp(prefix="run-")
    for name in ("registrations", "identities", "registration_statuses"):
        spark.read.parquet(f"{one}/{name}.parquet").repartition(3).write.parquet(f"{many}/{name}.parquet")
    rows = lambda folder: sorted(map(tuple, jobs.enrollment_feed_stream(spark, folder).collect()))
    assert rows(one) == rows(many) != []


def test_ids_compare_exactly(spark, campus):
    listed = lambda *ids: sorted(r["enrollment_id"] for r in jobs.section_listing(spark, campus, *ids).collect())
    assert listed(1 << 53, None) == [1]
    assert listed(str((1 << 53) + 1), None) == [2, 3]
    assert listed((1 << 53) + 1, "701") == [3]
    assert listed("1e3", None) == listed("x", None) == listed("", "700") == []


def test_one_term_is_that_part_of_all_terms(spark):
    folder = table_folder("sf0.001")
    whole = jobs.feed_files(spark, folder).where("term = '202620'").collect()
    assert sorted(jobs.feed_files(spark, folder, ["202620"]).collect()) == sorted(whole) != []
    scan = TableSource(spark, folder, ["202620"]).registrations._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(term_code), EqualTo(term_code,202620)]" in scan


def test_daily_run_adds_up_over_terms(spark, campus):
    run = lambda folder, terms: sorted(tuple(r) for r in jobs.run_terms(spark, folder, terms).collect())
    assert run(campus, [" 202620", "202620", "209910"]) == [
        ("202620", "courses", 1), ("202620", "enrollment_tracking", 1), ("202620", "enrollments", 5),
        ("202620", "section_tracking", 1), ("202620", "sections", 1), ("202620", "users", 1),
    ]
    folder = table_folder("sf0.001")
    assert run(folder, ["202620", "202530"]) == sorted(run(folder, ["202620"]) + run(folder, ["202530"]))


def test_planning_starts_no_job_and_spark_broadcasts_the_status_codes(spark):
    t = TableSource(spark, table_folder("sf0.1"))
    t.registrations, t.registration_statuses
    spark.sparkContext.setJobGroup("planning", "planning")
    plan = filters.counted_registrations(t.registrations, t.registration_statuses)
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().toString()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("tests", "tests")


def test_report_is_one_json_array_per_term(spark):
    folder = table_folder("sf0.01")
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(glob.glob(f"{root}/rosterline/reports/*"))
    report = jobs.unpublished_report(spark, folder)
    (run,) = set(glob.glob(f"{root}/rosterline/reports/*")) - before
    files = glob.glob(os.path.join(run, "unpublished", "*", "part-*"))
    documents = [json.load(open(f, encoding="utf-8")) for f in files]
    assert sum(map(len, documents)) == report.count() > 0
    names = [[r["name"] or "" for r in d] for d in documents]
    assert names == [sorted(n) for n in names]
    order = [r[0] for r in report.select(F.coalesce("name", F.lit(""))).collect()]
    assert order == sorted(order)


def test_long_listing_is_one_json_document_that_many_tasks_sort(spark, tmp_path):
    rows = spark.range(30_000).select((F.col("id") * 7919 % 30_000).alias("enrollment_id"), F.lit("é\n").alias("user_name"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_json_array(rows, f"{tmp_path}/listing", ["enrollment_id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (file,) = glob.glob(f"{tmp_path}/listing/part-*")
    assert json.load(open(file, encoding="utf-8")) == [{"enrollment_id": i, "user_name": "é\n"} for i in range(30_000)]
    assert sum(1 for _ in open(file, encoding="utf-8")) == 30_000
