"""State that outlives a run: tracking tables, ledger, listings, briefings, and daily runs that build on each other."""

from __future__ import annotations

import json
import logging
import re
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from rosterline import jobs, session
from rosterline.operators import merge
from rosterline.plans import backfill, daily, provisioning, reports
from rosterline.sources import schemas, sinks
from rosterline.sources.tables import TableSource
from tests import small_campus
from tests.conftest import table_folder

SECTIONS = "term string, crn string, course_id bigint, section_id bigint, sis_course_id string, sis_section_id string"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture
def campus(spark):
    return small_campus.write(spark, scratch())


def tracked(spark, *rows):
    return spark.createDataFrame([(term, crn, 1, n, None, None) for term, crn, n in rows], SECTIONS)


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_a_merge_reads_only_the_terms_of_its_rows(spark):
    target = f"{scratch()}/sections"
    backfill.create_section_tracking_table(spark, target)
    backfill.merge_sections(spark, tracked(spark, ("202610", "1", 1), ("202620", "1", 2), (None, "1", 3)), target)
    fresh = backfill.merge_sections(spark, tracked(spark, ("202620", "1", 2), ("202620", "2", 4)), target, dry_run=True)
    assert [r["section_id"] for r in fresh.collect()] == [4]
    filters = re.findall(r"PartitionFilters: \[(.*?)\], ", plan_of(fresh))
    assert filters and all(re.search(r"term#\d+ = 202620", f) for f in filters)
    assert backfill.merge_sections(spark, tracked(spark, (None, "1", 3)), target).count() == 0
    assert merge.open_table(spark, target).read(spark).count() == 3


def test_merge_into_a_catalog_table(spark):
    rows = tracked(spark, ("202620", "1", 2), ("202620", "1", 2), ("202610", "1", 2))
    with pytest.raises(merge.MissingTableError):
        merge.named_table(spark, "no_such_tracking")
    spark.sql(f"CREATE TABLE tracking_by_name (crn STRING, course_id BIGINT, section_id BIGINT, term STRING) USING parquet PARTITIONED BY (term) LOCATION '{scratch()}/t'")
    try:
        target = merge.named_table(spark, "tracking_by_name")
        assert backfill.merge_sections(spark, rows, target).count() == 2
        assert backfill.merge_sections(spark, rows, target).count() == 0
        assert sorted(map(tuple, spark.table("tracking_by_name").collect())) == [("1", 1, 2, "202610"), ("1", 1, 2, "202620")]
    finally:
        spark.sql("DROP TABLE tracking_by_name")


def test_each_load_is_in_the_ledger_once(spark, campus):
    for _ in range(2):
        assert [tuple(r)[:3] for r in jobs.import_ledger(spark, campus).collect()] == [("202620", 1, 10)]
    ledger = merge.open_table(spark, session.kept_folder(spark, campus, "runs") + "/loads").read(spark)
    assert [(r["run_id"], r["term"]) for r in ledger.collect()] == [(1, "202620")]


def test_one_part_of_a_listing_is_replaced(spark):
    root, schema = f"{scratch()}/listing", "id bigint, term bigint"
    store = lambda rows, parts=None: sinks.replace_listing(spark.createDataFrame(rows, schema), root, F.col("term"), parts)
    read = lambda: {tuple(r) for r in sinks.read_listing(spark, root, spark.createDataFrame([], schema).schema).collect()}
    store([(1, 10), (2, 10), (3, 20), (4, None)])
    store([(5, 10)])
    assert read() == {(3, 20), (4, None), (5, 10)}
    store([], spark.createDataFrame([(20,)], "term bigint"))
    assert read() == {(4, None), (5, 10)}


def test_courses_of_one_term_are_stored_again(spark):
    folder = table_folder("sf0.001")
    whole = sorted(map(tuple, jobs.term_course_snapshot(spark, folder).collect()))
    assert whole == sorted(map(tuple, jobs.term_course_snapshot(spark, folder, [18]).collect())) != []
    assert jobs.active_terms_snapshot(spark, folder).count() == jobs.active_terms_snapshot(spark, folder).count() > 0


def course(i, term, account, state="unpublished", name="C", starts=()):
    sections = [(10 * i + k, f"S{k}", at, None, None) for k, at in enumerate(starts)] or None
    return (i, name, None, None, account, term, state, sections)


def test_briefing(spark):
    rows = [
        course(1, 5, 7, starts=["2026-07-07T23:30:00-05:00", "2026-07-08", "2026-07-07"]),
        course(2, 5, None, name=None), course(2, 5, None, name=None), course(3, 5, 7), course(4, 5, 7, "available"), course(5, 6, 7, "available"),
    ]
    (got,) = reports.unpublished_briefing(spark.createDataFrame(rows, schemas.LMS_COURSES)).collect()
    listed = lambda i, name="C": (i, name, "N/A", "unpublished")
    assert got["enrollment_term_id"] == 5 and got["date"] == "2026-07-07" and tuple(got["summary"]) == (3, 1, 2)
    assert {k: [tuple(c) for c in v] for k, v in got["courses_by_department"].items()} == {"7": [listed(1), listed(3)], "Unknown": [listed(2, None)]}
    assert [tuple(c) for c in got["critical_items"]] == [(1, "C", 2, ["S0", "S2"])]


def test_briefing_documents_are_replaced(spark):
    folder, text = scratch(), spark.createDataFrame([], "value string").schema
    def write(rows):
        path = f"{folder}/lms_courses.parquet"
        spark.createDataFrame(rows, schemas.LMS_COURSES).write.mode("overwrite").parquet(path)
        jobs.unpublished_briefing(spark, folder)
        documents = sinks.read_listing(spark, session.kept_folder(spark, folder, "briefings"), text, "text")
        return {d["enrollment_term_id"]: d for d in (json.loads(r[0]) for r in documents.collect())}

    first = write([course(1, 5, 7, name=None), course(2, 6, 7)])
    assert first.keys() == {5, 6}
    assert first[5]["courses_by_department"] == {"7": [{"id": 1, "name": None, "course_code": "N/A", "workflow_state": "unpublished"}]}
    second = write([course(1, 5, 7, "available"), course(2, 6, 7), course(3, 6, 8)])
    assert second.keys() == {6} and second[6]["summary"]["unpublished_courses"] == 2


def run_rows(spark, campus, *options):
    columns = ["run", "term", "outcome", "mode", *daily.COUNTS, "previous_rows", *daily.TRACKING.values()]
    series = jobs.run_series(spark, campus, options) if options else jobs.run_series(spark, campus)
    assert series.columns == columns
    return sorted(map(tuple, series.collect()))


def test_runs_build_on_each_other(spark, campus, caplog):
    new, old = ("incremental", 1, 1, 1, 5), ("batch", 0, 0, 0, 5)
    with caplog.at_level(logging.ERROR):
        got = run_rows(spark, campus)
    # The platform has no term 202610, and what isn't loaded stays new.
    assert [row for row in got if row[1] == "202610"] == [(n, "202610", "unresolved", "batch", 0, 0, 0, 1, None, 0, 0) for n in (1, 2, 3, 4)]
    assert [row for row in got if row[1] == "202620"] == [
        (1, "202620", "dry", *new, 10, 0, 0),
        (2, "202620", "loaded", *new, 10, 0, 0),
        (3, "202620", "loaded", *old, 5, 1, 1),
        (4, "202620", "loaded", *old, 5, 0, 0),
    ]
    assert "no active platform term for SIS term 202610" in caplog.text


def shrunken(spark, campus):
    """The small campus once everything is on the platform, with a last import of twice the rows."""
    day = small_campus.DAY
    spark.createDataFrame([(1, "A", None, "900000002", "a", day), (1, "A", None, "900000001", "a", day)], schemas.LMS_USERS).write.mode("overwrite").parquet(f"{campus}/lms_users.parquet")
    taken = [(i, "C", "C", sis, 1, 5, "available", [(700, "S", "", "", "20262010001")]) for i, sis in enumerate(("202620MATH101E0110001", "202620MATH1020110002"))]
    spark.createDataFrame(taken, schemas.LMS_COURSES).write.mode("overwrite").parquet(f"{campus}/lms_courses.parquet")
    return campus


def test_a_blocked_load_changes_nothing_unless_forced(spark, campus):
    shrunken(spark, campus)
    outputs = lambda **o: {r["output"] for r in jobs.run_terms(spark, campus, ["202620"], daily.RunOptions(**o)).collect()}
    feeds = set(provisioning.FEED_NAMES)
    assert outputs() == feeds
    assert outputs(force=True) == outputs(limit=50.0) == feeds | set(daily.TRACKING)
    assert outputs(force=True, track=False) == outputs(force=True, dry_run=True) == feeds
    verdicts = {r["term"]: (r["outcome"], r["verdict"]) for r in jobs.provision_term(spark, campus).collect()}
    assert verdicts == {"202620": ("blocked", "block"), "202610": ("ready", "pass")}


def test_a_term_without_roster_is_aborted(spark, campus):
    spark.createDataFrame([(4, "202620", "10001", "RE", None, small_campus.DAY)], schemas.REGISTRATIONS).write.mode("overwrite").parquet(f"{campus}/registrations.parquet")
    (row,) = jobs.provision_term(spark, campus).collect()
    assert tuple(row) == ("202620", 0, 1, 1, 2, "aborted", None, None)
    assert jobs.feed_files(spark, campus).count() == 0


def test_a_chosen_term_that_the_platform_lacks_ends_the_run(spark, campus):
    state = daily.RunState(spark, f"{scratch()}/state")
    with pytest.raises(Exception, match="no active platform term for SIS term 202610"):
        jobs.run_terms(spark, campus, ["202610", "202620"], state=state).collect()
    assert not state.table("section_tracking").read(spark).count() and not state.table("loads").read(spark).count()


def test_course_files_go_section_by_section(spark):
    manifest = provisioning.write_feed_files(spark, provisioning.build_feeds(TableSource(spark, table_folder("sf0.01"))), scratch())[1]
    largest = manifest.where("feed = 'courses'").orderBy(F.desc("rows")).first()
    ids = [r["integration_id"] for r in sinks.read_feed_csv(spark, largest["path"]).collect()]
    assert len(ids) == largest["rows"] > 2 and ids == sorted(ids)


def test_feeds_are_written_at_once_from_kept_extracts(spark, tmp_path, monkeypatch):
    extracted = provisioning.read_extracts(TableSource(spark, small_campus.write(spark, f"{tmp_path}/in"))).persist(enrollments=True)
    assert extracted.enrollments.storageLevel.useDisk
    every_feed, write = threading.Barrier(len(provisioning.FEED_NAMES), timeout=60), sinks.write_partitioned_csv

    def together(*args, **kwargs):
        every_feed.wait()
        return write(*args, **kwargs)

    monkeypatch.setattr(sinks, "write_partitioned_csv", together)
    nothing = spark.createDataFrame([], "sis_user_id string, sis_course_id string")
    _, manifest = provisioning.write_feed_files(spark, provisioning.feeds_against(extracted, nothing, nothing), f"{tmp_path}/out")
    assert {r["feed"] for r in manifest.collect()} == set(provisioning.FEED_NAMES)
    extracted.unpersist()
    assert not extracted.enrollments.storageLevel.useDisk
