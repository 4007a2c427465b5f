"""Laws the jobs must keep: idempotent merges, exact file round trips, resumable
runs and streams, partition-independent results, and plans without slow paths."""

from __future__ import annotations

import contextlib
import io
import json
import os
import subprocess
import sys
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterline import jobs
from rosterline.operators import merge
from rosterline.operators.filters import counted_registrations
from rosterline.plans import backfill, feeds, provisioning
from rosterline.sources import sinks
from rosterline.sources.tables import TableSource
from rosterline.streaming import enrollment_stream
from tests.compare import spark_rows
from tests.conftest import table_folder


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="module")
def small(spark):
    return TableSource(spark, table_folder("sf0.001"))


@pytest.fixture(scope="module")
def odd(spark):
    return TableSource(spark, table_folder("odd"))


def test_second_merge_inserts_nothing(spark, odd):
    resolution = backfill.resolve_term(backfill.sis_terms(odd.registrations), odd.lms_terms)
    tracked = backfill.section_tracking(backfill.backfill_scope(resolution, odd.lms_courses))
    target = os.path.join(scratch(), "sections")
    backfill.create_section_tracking_table(spark, target)
    doubled = tracked.unionByName(tracked)
    first = backfill.merge_sections(spark, doubled, target)
    keys = tracked.select(*backfill.SECTION_TRACKING_KEY).distinct().count()
    assert first.count() == keys
    assert backfill.merge_sections(spark, doubled, target).count() == 0
    assert merge.open_table(spark, target).read(spark).count() == keys


def test_merge_fails_before_writing_when_target_is_missing(spark, small):
    rows = jobs.section_tracking(spark, table_folder("sf0.001"))
    missing = os.path.join(scratch(), "absent")
    with pytest.raises(Exception):
        backfill.merge_sections(spark, rows, missing)
    assert not os.path.exists(missing)


def test_merge_keeps_narrow_target_layout(spark, small):
    rows = jobs.section_tracking(spark, table_folder("sf0.001"))
    target = os.path.join(scratch(), "narrow")
    backfill.create_section_tracking_table(spark, target, with_sis_columns=False)
    inserted = backfill.merge_sections(spark, rows, target)
    assert inserted.columns == rows.columns
    stored = merge.open_table(spark, target).read(spark)
    assert stored.columns == ["term", "crn", "course_id", "section_id"] and stored.count() == inserted.count()


def test_dry_run_writes_nothing(spark, small):
    rows = jobs.enrollment_tracking(spark, table_folder("sf0.001"))
    target = os.path.join(scratch(), "enrollments")
    backfill.create_enrollment_tracking_table(spark, target)
    would = backfill.merge_enrollments(spark, rows, target)
    assert would.count() > 0
    assert merge.open_table(spark, target).read(spark).count() == 0


def test_null_keys_merge_once(spark):
    rows = spark.createDataFrame(
        [("202620", None, 1, 10, "a", "b"), ("202620", None, 1, 10, "a", "b"), (None, "", 2, 20, None, None)],
        "term string, crn string, course_id bigint, section_id bigint, sis_course_id string, sis_section_id string",
    )
    target = os.path.join(scratch(), "nulls")
    backfill.create_section_tracking_table(spark, target)
    assert backfill.merge_sections(spark, rows, target).count() == 2
    assert backfill.merge_sections(spark, rows, target).count() == 0


def test_feed_files_read_back_exactly(spark, odd):
    out = scratch()
    f = provisioning.build_feeds(odd)
    run_id, manifest = provisioning.write_feed_files(spark, f, out)
    rows = {(r["term"], r["feed"]): r for r in manifest.collect()}
    assert rows
    columns = provisioning.feed_columns()
    for (term, feed), m in rows.items():
        back = sinks.read_feed_csv(spark, m["path"])
        assert back.columns == columns[feed]
        assert back.count() == m["rows"]
        expected = f.by_name()[feed].where(F.col("term") == term).select(
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns[feed]]
        )
        got = back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns[feed]])
        assert spark_rows(got)[1] == spark_rows(expected)[1], (term, feed)


def test_long_feed_file_needs_little_memory(tmp_path):
    """Writes one file of 300,000 rows in a session of its own, whose event log tells the memory of each task."""
    (tmp_path / "log").mkdir()
    conf = {
        "spark.ui.enabled": "false", "spark.buffer.pageSize": "256k", "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{tmp_path}/log",
        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false",
    }
    code = f"""
from pyspark.sql import SparkSession, functions as F
from rosterline.sources import sinks
spark = SparkSession.builder.master("local[2]").config(map={conf}).getOrCreate()
rows = spark.range(300_000).select(F.lit("202620").alias("term"), F.format_string("%06d", F.col("id") * 7919 % 300_000).alias("user_id"), F.lit("é").alias("role"))
assert sinks.write_partitioned_csv(rows, "{tmp_path}/out", ["user_id", "role"], "term", ["user_id"], count=["202620"]) == {{"202620": 300_000}}
spark.stop()
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300)
    (file,) = (tmp_path / "out" / "term=202620").glob("*.csv")
    assert file.read_text(encoding="utf-8") == "user_id,role\n" + "".join(f"{i:06d},é\n" for i in range(300_000))
    (log,) = (tmp_path / "log").iterdir()
    tasks = [e["Task Metrics"] for e in map(json.loads, log.open()) if e["Event"] == "SparkListenerTaskEnd"]
    assert max(t["Peak Execution Memory"] for t in tasks) < 8_000_000


@pytest.mark.parametrize("feed", ["users", "courses"])
def test_what_the_platform_has_leaves_a_feed_before_rows_are_grouped(spark, small, feed):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were too many to broadcast
    try:
        rows = provisioning.build_feeds(small).by_name()[feed]
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 < plan.index("min(struct(") < plan.index("Join LeftAnti")  # parents come first


def test_resume_finishes_missing_terms_only(spark, small):
    out = scratch()
    f = provisioning.build_feeds(small)
    terms = sorted(r["term"] for r in f.roster_terms.collect())
    first_half = spark.createDataFrame([(t,) for t in terms[: len(terms) // 2]], "term string")
    provisioning.write_feed_files(spark, f, out, terms=first_half)
    # a stopped attempt: files for another term without a completion marker
    sinks.write_partitioned_csv(
        f.users.where(F.col("term") == terms[-1]), f"{out}/stopped/users", feeds.USERS_FEED_COLUMNS, "term"
    )
    resumed = provisioning.resume_feed_files(spark, small, out)
    full = provisioning.feed_files(spark, small, scratch())

    def triple(df):
        return sorted((r["term"], r["feed"], r["rows"]) for r in df.collect())

    assert triple(resumed) == triple(full)
    newly = {r["term"] for r in resumed.where("resumed").collect()}
    assert newly == set(terms[len(terms) // 2:])
    again = provisioning.resume_feed_files(spark, small, out)
    assert again.where("resumed").count() == 0
    assert triple(again) == triple(full)


def test_shrink_guard_branches(spark):
    modes = spark.createDataFrame(
        [("a", "batch"), ("b", "batch"), ("c", "batch"), ("d", "batch"), ("e", "incremental"), ("f", "batch")],
        "term string, mode string",
    )
    current = {"a": 80, "b": 79, "c": 5, "e": 3, "f": 10}
    feed = spark.createDataFrame([(t, i) for t, n in current.items() for i in range(n)], "term string, i int")
    ledger = spark.createDataFrame([("a", 100), ("b", 100), ("c", 0), ("d", 50), ("e", 100)],
                                   "term string, enrollment_rows bigint")
    got = {r["term"]: r["verdict"] for r in provisioning.shrink_guard(modes, feed, ledger).collect()}
    assert got == {"a": "pass", "b": "block", "c": "pass", "d": "block", "e": "skipped", "f": "pass"}
    forced = {r["term"]: r["verdict"] for r in provisioning.shrink_guard(modes, feed, ledger, force=True).collect()}
    assert forced["b"] == "pass" and forced["d"] == "pass" and forced["e"] == "skipped"


def test_stream_restart_neither_loses_nor_repeats(spark, small):
    base = scratch()
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(table_folder("odd"), "registrations.parquet"))
    chunks = 5
    step = -(-table.num_rows // chunks)
    # rows land in reverse order, one file per arrival
    for i in reversed(range(chunks)):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"part-{chunks - i}.parquet"))
    odd = TableSource(spark, table_folder("odd"))
    paths = enrollment_stream.StreamPaths(os.path.join(base, "out"), os.path.join(base, "ckpt"))
    q = enrollment_stream.start(spark, landing, odd.identities, odd.registration_statuses, paths,
                                max_files_per_trigger=1, available_now=False, processing_time="0 seconds")
    q.processAllAvailable()
    q.stop()
    pq.write_table(table.slice(0, 50), os.path.join(landing, "part-late.parquet"))
    feed = enrollment_stream.run_to_completion(
        spark, landing, odd.identities, odd.registration_statuses, paths, max_files_per_trigger=2
    )
    expected = jobs.enrollments_feed(spark, table_folder("odd")).where(F.col("role") == "student").select(
        "section_id", "user_id", "status"
    )
    assert spark_rows(feed)[1] == spark_rows(expected)[1]


def test_headcount_estimate_within_five_percent(spark):
    folder = table_folder("sf0.01")
    approx = {r["term_code"]: r["students"] for r in jobs.approx_term_headcount(spark, folder).collect()}
    t = TableSource(spark, folder)
    exact = {
        r["term_code"]: r["n"]
        for r in counted_registrations(t.registrations, t.registration_statuses)
        .groupBy("term_code").agg(F.count_distinct("pidm").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for term, n in exact.items():
        assert abs(approx[term] - n) <= 0.05 * n


@pytest.mark.parametrize("name", ["student_roster", "enrollments_feed", "section_tracking", "listing_preview"])
def test_result_does_not_depend_on_partitioning(spark, name):
    folder = table_folder("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    few = spark_rows(getattr(jobs, name)(spark, folder))[1]
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = spark_rows(getattr(jobs, name)(spark, folder))[1]
    assert few == many


def test_many_terms_equal_union_of_single_terms(spark, small):
    roster = jobs.student_roster(spark, table_folder("sf0.001"))
    terms = [r["term_code"] for r in roster.select("term_code").distinct().collect()]
    whole = spark_rows(roster)[1]
    union = sum(
        (spark_rows(roster.where(F.col("term_code") == t))[1] for t in terms), start=type(whole)()
    )
    assert whole == union


SLOW_PATH_MARKERS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", [
    "student_roster", "course_extract", "enrollment_extract", "users_feed", "courses_feed", "sections_feed",
    "enrollments_feed", "section_tracking", "enrollment_tracking", "backfill_stats", "unpublished_summary",
    "listing_preview", "enrollment_reconciliation", "section_headcounts", "catalog_title_ties",
])
def test_plan_has_no_python_udf_or_cartesian_product(spark, name):
    df = getattr(jobs, name)(spark, table_folder("sf0.001"))
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    plan = printed.getvalue()
    for marker in SLOW_PATH_MARKERS + ("SinglePartition",):
        assert marker not in plan, (name, marker)


def test_run_folders_are_fresh(spark):
    from rosterline.session import new_run_folder

    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and uuid.UUID(a.rsplit("/", 1)[1])
