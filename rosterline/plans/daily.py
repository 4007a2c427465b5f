"""Daily runs: feeds, load check, then tracking rows, each run building on the ones before it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.operators import merge
from rosterline.plans import backfill, provisioning
from rosterline.sources import schemas
from rosterline.sources.tables import TableSource

log = logging.getLogger(__name__)

COUNTS = [f"{name}_rows" for name in provisioning.FEED_NAMES]
TRACKING = {"section_tracking": "new_sections", "enrollment_tracking": "new_enrollments"}


@dataclass(frozen=True)
class RunOptions:
    """A dry run only writes the feed files. ``limit`` (percent) and ``force`` are those of the shrink guard."""

    dry_run: bool = False
    track: bool = True
    limit: float = provisioning.DEFAULT_SHRINK_LIMIT
    force: bool = False


# Columns, and those that have a folder per value.
STATE_TABLES = {
    "loads": (schemas.IMPORT_RUNS, []),
    "users": (T.StructType([schemas.LMS_USERS["sis_user_id"]]), []),
    "courses": (T.StructType([schemas.LMS_COURSES["sis_course_id"]]), []),
    "section_tracking": (schemas.TRACKED_SECTIONS, ["term"]),
    "enrollment_tracking": (schemas.TRACKED_ENROLLMENTS, ["term"]),
}


@dataclass(frozen=True)
class RunState:
    """Tables in one folder that hold what earlier runs loaded and tracked; they are made when missing."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> merge.FolderTable:
        path = f"{self.root}/{name}"
        if merge.table_exists(self.spark, path):
            return merge.open_table(self.spark, path)
        return merge.create_table(self.spark, path, *STATE_TABLES[name])


def record_load(
    t: TableSource, tables: dict[str, merge.FolderTable], f: provisioning.TermFeeds, loaded: DataFrame
) -> None:
    """Remember the users and courses that the feeds of ``loaded`` created, and one import run per term with enrollments."""
    runs = t.import_runs.unionByName(tables["loads"].read(t.spark))
    last = runs.agg(F.max("run_id")).first()[0] or 0
    entries = loaded.where("enrollments_rows > 0").select(
        F.lit(last + 1).cast("bigint").alias("run_id"), "term", F.col("enrollments_rows").alias("enrollment_rows"),
        F.lit("imported").alias("workflow_state"), F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )
    merge.insert_only_merge(t.spark, entries, tables["loads"], ["run_id", "term"])
    for name, feed, key in (("users", f.users, "user_id"), ("courses", f.courses, "course_id")):
        (column,) = tables[name].schema.names
        ids = feed.join(loaded, "term", "left_semi").select(F.col(key).alias(column))
        merge.insert_only_merge(t.spark, ids, tables[name], [column])


def track(t: TableSource, state: RunState, resolution: DataFrame) -> list[DataFrame]:
    """Merge the tracking rows of the resolved terms; returns the inserted sections and enrollments."""
    tracked = backfill.section_tracking(backfill.backfill_scope(resolution, t.lms_courses))
    gathered = backfill.with_person_keys(backfill.gathered_enrollments(tracked, t.lms_enrollments), t.identities)
    return [
        backfill.merge_sections(t.spark, tracked, state.table("section_tracking")),
        backfill.merge_enrollments(
            t.spark, backfill.enrollment_tracking(gathered), state.table("enrollment_tracking"), dry_run=False
        ),
    ]


def run_once(
    t: TableSource, extracted: provisioning.TermExtracts, state: RunState, out: str, options: RunOptions, strict: bool = False
) -> DataFrame:
    """Write the feeds of every term with roster rows, and load and track those that nothing speaks against.

    Returns one row per term: outcome ('unresolved', 'dry', 'blocked' or
    'loaded'), mode, rows per feed, previous_rows, new_sections and
    new_enrollments. Only loaded terms change ``state``. A term that the platform
    doesn't have is logged as an error; if ``strict``, it ends the run before
    anything is loaded or tracked.
    """
    spark = t.spark
    tables = {name: state.table(name) for name in ("loads", "users", "courses")}
    users = t.lms_users.select("sis_user_id").union(tables["users"].read(spark))
    courses = t.lms_courses.select("sis_course_id").union(tables["courses"].read(spark))
    f = provisioning.feeds_against(extracted, users, courses)
    _, manifest = provisioning.write_feed_files(spark, f, out)

    counts = provisioning.feed_counts(f.roster_terms, manifest).withColumns(
        {"mode": provisioning.mode_of_counts(), "current_rows": F.col("enrollments_rows")}
    )
    ledger = provisioning.import_ledger(t.import_runs.unionByName(tables["loads"].read(spark)))
    guard = provisioning.guard_counts(counts, ledger, options.limit, options.force).drop("mode", "current_rows")
    resolution = backfill.resolve_term(f.roster_terms, t.lms_terms)
    if strict:
        resolution = backfill.required_terms(resolution)
    outcome = (
        F.when(F.col("lms_term_id").isNull(), F.lit("unresolved"))
        .when(F.lit(options.dry_run), F.lit("dry"))
        .when(F.col("verdict") == "block", F.lit("blocked"))
        .otherwise(F.lit("loaded"))
    )
    status = counts.join(guard, "term").join(resolution, "term").withColumn("outcome", outcome).checkpoint()
    for row in status.where("outcome = 'unresolved'").collect():
        log.error("no active platform term for SIS term %s; it is not loaded", row["term"])

    loaded = status.where("outcome = 'loaded'")
    inserted = [None, None]
    if not loaded.isEmpty():
        record_load(t, tables, f, loaded)
        if options.track:
            inserted = track(t, state, loaded.select("term", "lms_term_id", "resolved"))
    for name, rows in zip(TRACKING.values(), inserted):
        if rows is None:
            status = status.withColumn(name, F.lit(0).cast("bigint"))
        else:
            new = rows.groupBy("term").agg(F.count(F.lit(1)).alias(name))
            status = status.join(new, "term", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return status.select("term", "outcome", "mode", *COUNTS, "previous_rows", *TRACKING.values())


def run_terms(t: TableSource, state: RunState, out: str, options: RunOptions = RunOptions()) -> DataFrame:
    """One run over the terms of ``t``, as one row (term, output, rows) per feed and tracking table.

    A term without roster rows is logged as an error and gives none; only loaded
    terms have rows for the tracking tables. Other terms are neither read nor changed.
    """
    extracted = provisioning.read_extracts(t).persist()
    done = run_once(t, extracted, state, out, options, strict=True).checkpoint()
    extracted.unpersist()
    for term in sorted(set(t.terms or ()) - {r["term"] for r in done.collect()}):
        log.error("term %s has no roster rows; nothing is written for it", term)
    outputs = {name: f"{name}_rows" for name in provisioning.FEED_NAMES}
    outputs |= TRACKING if options.track else {}
    each = F.explode(F.array(*[F.struct(F.lit(o).alias("output"), F.col(c).alias("rows")) for o, c in outputs.items()]))
    rows = done.select("term", "outcome", each.alias("o")).select("term", "outcome", "o.*")
    return rows.where((F.col("outcome") == "loaded") | ~F.col("output").isin(*TRACKING)).select("term", "output", "rows")


def run_series(t: TableSource, state: RunState, out: str, runs: Sequence[RunOptions]) -> DataFrame:
    """Several runs over all terms, one after the other, numbered from 1. The SIS tables are extracted once."""
    extracted = provisioning.read_extracts(t).persist(enrollments=len(runs) > 1)
    sis_terms = backfill.sis_terms(t.registrations)
    for row in sis_terms.join(extracted.roster.select(F.col("term_code").alias("term")), "term", "left_anti").collect():
        log.error("term %s has no roster rows; nothing is written for it", row["term"])
    series = None
    for number, options in enumerate(runs, 1):
        done = run_once(t, extracted, state, f"{out}/{number}", options).select(F.lit(number).alias("run"), "*").checkpoint()
        series = done if series is None else series.unionByName(done)
    extracted.unpersist()
    return series
