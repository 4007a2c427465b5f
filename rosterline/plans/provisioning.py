"""Provisioning of every term: feed files, load mode, shrink guard and resume.

A run writes the four feeds of each term with roster rows as header CSV
files under ``<out>/<run_id>/<feed>/term=<T>/``, then the manifest rows of
the files written, then one completion marker per term. Readers (and a
resumed run) trust only terms with a completion marker, so a run that stops
part-way leaves nothing that is mistaken for finished output.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.plans import extracts, feeds
from rosterline.sources import sinks
from rosterline.sources.tables import TableSource

SUCCESSFUL_IMPORT_STATES = ("imported", "imported_with_messages")
DEFAULT_SHRINK_LIMIT = 20.0

FEED_NAMES = ("users", "courses", "sections", "enrollments")

MANIFEST_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()),
])
COMPLETION_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("run_id", T.StringType()),
])


@dataclass
class TermExtracts:
    """What the SIS says about all terms. The roster and the courses each go into several feeds."""

    roster: DataFrame
    courses: DataFrame
    enrollments: DataFrame

    def persist(self, enrollments: bool = False) -> "TermExtracts":
        """Keep the roster and the courses, and for several runs over the same extracts the ``enrollments`` too."""
        self.roster.persist(StorageLevel.MEMORY_AND_DISK)
        self.courses.persist(StorageLevel.MEMORY_AND_DISK)
        if enrollments:
            self.enrollments.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for kept in (self.roster, self.courses, self.enrollments):
            kept.unpersist()


@dataclass
class TermFeeds:
    """The four feeds of all terms, plus the terms that have roster rows."""

    roster_terms: DataFrame
    users: DataFrame
    courses: DataFrame
    sections: DataFrame
    enrollments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"users": self.users, "courses": self.courses, "sections": self.sections,
                "enrollments": self.enrollments}


def read_extracts(t: TableSource, email_domain: str | None = None) -> TermExtracts:
    kwargs = {"email_domain": email_domain} if email_domain else {}
    return TermExtracts(
        roster=extracts.student_roster(t.registrations, t.identities, t.registration_statuses, **kwargs),
        courses=extracts.course_extract(t.sections, t.course_catalog),
        enrollments=extracts.enrollment_pairs(
            t.registrations, t.identities, t.registration_statuses, t.sections, t.instructor_assignments
        ),
    )


def feeds_against(extracted: TermExtracts, lms_users: DataFrame, lms_courses: DataFrame) -> TermFeeds:
    """The feeds of what the platform lacks; of its tables, only the SIS ids are used."""
    courses = feeds.courses_feed(extracted.courses, lms_courses)
    return TermFeeds(
        roster_terms=extracted.roster.select(F.col("term_code").alias("term")).distinct(),
        users=feeds.users_feed(extracted.roster, lms_users).withColumnRenamed("term_code", "term"),
        courses=courses.withColumn("term", F.col("term_id")),
        sections=feeds.sections_feed(extracted.courses, lms_courses).withColumn("term", F.col("term_id")),
        enrollments=feeds.enrollments_feed_from_pairs(extracted.enrollments),
    )


def build_feeds(t: TableSource, email_domain: str | None = None) -> TermFeeds:
    return feeds_against(read_extracts(t, email_domain), t.lms_users, t.lms_courses)


def _count_per_term(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("term").agg(F.count(F.lit(1)).alias(name))


def mode_of_counts() -> F.Column:
    """'batch' (full replace) when the feeds have no new course and no new section."""
    nothing_new = (F.col("courses_rows") == 0) & (F.col("sections_rows") == 0)
    return F.when(nothing_new, F.lit("batch")).otherwise(F.lit("incremental"))


def load_mode(roster_terms: DataFrame, courses_feed_rows: DataFrame, sections_feed_rows: DataFrame) -> DataFrame:
    """Per roster term: 'batch' (full replace) when no course and no section is new."""
    c = _count_per_term(courses_feed_rows.withColumn("term", F.col("term_id")), "courses_rows")
    s = _count_per_term(sections_feed_rows.withColumn("term", F.col("term_id")), "sections_rows")
    counts = roster_terms.join(c, "term", "left").join(s, "term", "left").select(
        "term",
        F.coalesce("courses_rows", F.lit(0)).alias("courses_rows"),
        F.coalesce("sections_rows", F.lit(0)).alias("sections_rows"),
    )
    return counts.withColumn("mode", mode_of_counts())


def successful_loads(import_runs: DataFrame) -> DataFrame:
    """Import runs that loaded an enrollment feed."""
    return import_runs.where(
        F.col("term").isNotNull()
        & F.col("workflow_state").isin(*SUCCESSFUL_IMPORT_STATES)
        & F.col("enrollment_rows").isNotNull()
    )


def import_ledger(import_runs: DataFrame) -> DataFrame:
    """Last successful import per term that carried an enrollment feed."""
    last = successful_loads(import_runs).groupBy("term").agg(F.max(F.struct("run_id", "enrollment_rows", "created_at")).alias("r"))
    return last.select("term", "r.run_id", "r.enrollment_rows", "r.created_at")


def shrink_guard(
    modes: DataFrame,
    enrollments_feed_rows: DataFrame,
    ledger: DataFrame,
    limit: float = DEFAULT_SHRINK_LIMIT,
    force: bool = False,
) -> DataFrame:
    """Verdict per roster term on a full-replace load.

    Only batch loads are guarded. Forced loads pass; otherwise a load
    without enrollment rows blocks, a term without history or with a
    previous count of 0 passes, and a shrink of more than ``limit`` percent
    against the last successful import blocks. Exactly the limit passes.
    """
    current = _count_per_term(enrollments_feed_rows, "current_rows")
    counted = modes.select("term", "mode").join(current, "term", "left").withColumn(
        "current_rows", F.coalesce("current_rows", F.lit(0))
    )
    return guard_counts(counted, ledger, limit, force)


def guard_counts(counted: DataFrame, ledger: DataFrame, limit: float, force: bool) -> DataFrame:
    """The verdicts of :func:`shrink_guard` from the ``current_rows`` and ``mode`` of each term."""
    prev = ledger.select("term", F.col("enrollment_rows").alias("previous_rows"))
    rows = counted.select("term", "mode", "current_rows").join(prev, "term", "left")
    cur, prv = F.col("current_rows"), F.col("previous_rows")
    computed = (F.col("mode") == "batch") & F.lit(not force) & (cur != 0) & prv.isNotNull() & (prv != 0)
    pct = F.when(computed, (prv - cur).cast("double") / prv.cast("double") * F.lit(100.0))
    verdict = (
        F.when(F.col("mode") != "batch", F.lit("skipped"))
        .when(F.lit(force), F.lit("pass"))
        .when(cur == 0, F.lit("block"))
        .when(prv.isNull(), F.lit("pass"))
        .when(prv == 0, F.lit("pass"))
        .when(F.col("shrink_pct") > F.lit(float(limit)), F.lit("block"))
        .otherwise(F.lit("pass"))
    )
    return (
        rows.withColumn("shrink_pct", pct)
        .withColumn("verdict", verdict)
        .select("term", "mode", "current_rows", "previous_rows", "shrink_pct", "verdict")
    )


def feed_columns() -> dict[str, list[str]]:
    return {
        "users": feeds.USERS_FEED_COLUMNS,
        "courses": feeds.COURSES_FEED_COLUMNS,
        "sections": feeds.SECTIONS_FEED_COLUMNS,
        "enrollments": feeds.ENROLLMENTS_FEED_COLUMNS,
    }


def file_order(name: str) -> list[str]:
    """Columns that the rows of a feed file are sorted by; courses and enrollments go section by section."""
    if name == "courses":
        return ["integration_id", "course_id"]  # the integration id of a course is its section's id
    return ["section_id", "role", "user_id", "status"] if name == "enrollments" else feed_columns()[name]


def write_feed_files(
    spark: SparkSession, f: TermFeeds, out_root: str, terms: DataFrame | None = None
) -> tuple[str, DataFrame]:
    """Write each non-empty feed of each roster term (optionally only ``terms``)
    and return this run's id and manifest rows (term, feed, rows, path, run_id).

    Every file is a CSV with header in a fixed order of rows, so that equal feeds
    give equal files. Rows are counted while they are written. A feed has one writer
    per term, so all feeds are written at once. The manifest is appended after the
    files, and a completion marker per term after the manifest.
    """
    run_id = uuid.uuid4().hex
    scope = f.roster_terms if terms is None else f.roster_terms.join(terms.select("term"), "term", "left_semi")
    chosen = sorted(r["term"] for r in scope.collect())  # a campus has a few terms a year
    path = f"{out_root}/{run_id}"

    def write(name: str) -> list[tuple]:
        rows = f.by_name()[name].where(F.col("term").isin(chosen))
        written = sinks.write_partitioned_csv(rows, f"{path}/{name}", feed_columns()[name], "term", file_order(name), count=chosen)
        return [(term, name, n, f"{path}/{name}/term={term}", run_id) for term, n in written.items() if n]

    with ThreadPoolExecutor(len(FEED_NAMES)) as pool:
        manifest = [row for rows in pool.map(inheritable_thread_target(spark)(write), FEED_NAMES) for row in rows]
    _append_small(spark.createDataFrame(manifest, MANIFEST_SCHEMA), f"{out_root}/_manifest")
    _append_small(spark.createDataFrame([(term, run_id) for term in chosen], COMPLETION_SCHEMA), f"{out_root}/_complete")
    return run_id, read_manifest(spark, out_root).where(F.col("run_id") == run_id)


def _append_small(rows: DataFrame, path: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(path)


def feed_counts(terms: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows of each feed for every one of ``terms``: users_rows, courses_rows, sections_rows, enrollments_rows."""
    counted = [F.coalesce(F.sum(F.when(F.col("feed") == n, F.col("rows"))), F.lit(0)).alias(f"{n}_rows") for n in FEED_NAMES]
    return terms.join(manifest.select("term", "feed", "rows"), "term", "left").groupBy("term").agg(*counted)


def read_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """Manifest rows of completed terms only (term and run both marked complete)."""
    manifest = sinks.read_optional_parquet(spark, f"{out_root}/_manifest", MANIFEST_SCHEMA)
    done = sinks.read_optional_parquet(spark, f"{out_root}/_complete", COMPLETION_SCHEMA)
    return manifest.join(done, ["term", "run_id"], "left_semi")


def completed_terms(spark: SparkSession, out_root: str) -> DataFrame:
    done = sinks.read_optional_parquet(spark, f"{out_root}/_complete", COMPLETION_SCHEMA)
    return done.select("term").distinct()


def feed_files(spark: SparkSession, t: TableSource, out_root: str) -> DataFrame:
    """Write every term's feeds and return the manifest (term, feed, rows)."""
    extracted = read_extracts(t).persist()
    _, written = write_feed_files(spark, feeds_against(extracted, t.lms_users, t.lms_courses), out_root)
    extracted.unpersist()
    return written.select("term", "feed", "rows")


def resume_feed_files(spark: SparkSession, t: TableSource, out_root: str) -> DataFrame:
    """Finish an interrupted run: write feeds only for terms without a completion
    marker, then return the whole manifest with ``resumed`` true for rows
    written now. Only the missing terms are read; a second call writes nothing."""
    done = {r["term"] for r in completed_terms(spark, out_root).collect()}
    known = {r[0] for r in t.registrations.select("term_code").distinct().collect()} - {None}
    run_id = None
    if known - done:
        missing = TableSource(spark, t.folder, sorted(known - done))
        extracted = read_extracts(missing).persist()
        if not extracted.roster.isEmpty():
            run_id, _ = write_feed_files(spark, feeds_against(extracted, t.lms_users, t.lms_courses), out_root)
        extracted.unpersist()
    manifest = read_manifest(spark, out_root)
    resumed = (F.col("run_id") == F.lit(run_id)) if run_id else F.lit(False)
    return manifest.select("term", "feed", "rows", F.coalesce(resumed, F.lit(False)).alias("resumed"))


def provision_terms(
    spark: SparkSession,
    t: TableSource,
    out_root: str,
    limit: float = DEFAULT_SHRINK_LIMIT,
    force: bool = False,
) -> DataFrame:
    """Provision every term: write the feeds and manifest, decide mode and verdict.

    Terms are the registration terms. A term without roster rows is
    'aborted': nothing is written for it and it has no mode or verdict.
    """
    extracted = read_extracts(t).persist()
    f = feeds_against(extracted, t.lms_users, t.lms_courses)
    _, manifest = write_feed_files(spark, f, out_root)
    terms = t.registrations.where(F.col("term_code").isNotNull()).select(F.col("term_code").alias("term")).distinct().checkpoint()
    aborted = [r["term"] for r in terms.join(f.roster_terms, "term", "left_anti").collect()]
    for name, rows in f.by_name().items() if aborted else ():
        unwritten = _count_per_term(rows.where(F.col("term").isin(aborted)), "rows")
        manifest = manifest.unionByName(unwritten.withColumn("feed", F.lit(name)), allowMissingColumns=True)
    counts = feed_counts(terms, manifest).checkpoint()
    extracted.unpersist()
    ready = counts.where(~F.col("term").isin(aborted)).withColumns({"mode": mode_of_counts(), "current_rows": F.col("enrollments_rows")})
    guard = guard_counts(ready, import_ledger(t.import_runs), limit, force)
    return counts.join(guard.select("term", "mode", "verdict"), "term", "left").select(
        "term", *[f"{n}_rows" for n in FEED_NAMES],
        F.when(F.col("mode").isNull(), F.lit("aborted"))
        .when(F.col("verdict") == "block", F.lit("blocked"))
        .otherwise(F.lit("ready"))
        .alias("outcome"),
        "mode", "verdict",
    )
