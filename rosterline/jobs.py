"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads whole tables from ``folder`` (``<folder>/<table>.parquet``)
and returns a DataFrame. Jobs that write (feed files, reports, snapshots,
tracking tables, stream state) write into a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline import session
from rosterline.functions import codes, dates, text
from rosterline.operators import filters, merge
from rosterline.plans import backfill, changes, daily, extracts, feeds, platform, provisioning, quality, reports
from rosterline.sources import landed, sinks
from rosterline.sources.tables import TableSource
from rosterline.streaming import enrollment_stream

APPROX_DISTINCT_RSD = 0.01


def _t(spark: SparkSession, folder: str, terms: Sequence[str] | None = None) -> TableSource:
    return TableSource(spark, folder, terms)


# SIS extract -----------------------------------------------------------------

def student_roster(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return extracts.student_roster(t.registrations, t.identities, t.registration_statuses)


def course_extract(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return extracts.course_extract(t.sections, t.course_catalog)


def enrollment_extract(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return extracts.enrollment_extract(
        t.registrations, t.identities, t.registration_statuses, t.sections, t.instructor_assignments
    )


def credit_load(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return extracts.credit_load(t.registrations, t.registration_statuses)


def catalog_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return extracts.catalog_asof_join(t.sections, t.course_catalog)


def registration_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return extracts.registration_join(t.registrations, t.identities, t.registration_statuses)


def instructor_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return extracts.instructor_join(t.instructor_assignments, t.sections, t.identities)


def current_identities(spark: SparkSession, folder: str) -> DataFrame:
    return filters.current_identities(_t(spark, folder).identities)


def drop_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    return filters.named_identities(_t(spark, folder).identities)


def primary_instructors(spark: SparkSession, folder: str) -> DataFrame:
    return filters.primary_instructors(_t(spark, folder).instructor_assignments)


def approx_term_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counted students per term (HyperLogLog++, about 1% error)."""
    t = _t(spark, folder)
    counted = filters.counted_registrations(t.registrations, t.registration_statuses)
    return counted.where(F.col("term_code").isNotNull()).groupBy("term_code").agg(
        F.approx_count_distinct("pidm", APPROX_DISTINCT_RSD).cast("double").alias("students")
    )


# Column rules over whole tables ------------------------------------------------

def derive_email(spark: SparkSession, folder: str) -> DataFrame:
    current = filters.current_identities(_t(spark, folder).identities)
    return current.select(
        "pidm", "id", "first_name", "last_name",
        text.derive_email(F.col("first_name"), F.col("last_name")).alias("email"),
    )


def display_names(spark: SparkSession, folder: str) -> DataFrame:
    current = filters.current_identities(_t(spark, folder).identities)
    first = text.clean_text(F.col("first_name"))
    last = text.clean_text(F.col("last_name"))
    return current.select(
        "pidm", "id", first.alias("first"), last.alias("last"),
        text.full_name(first, last).alias("full_name"),
        text.sortable_name(first, last).alias("sortable_name"),
    )


def composite_ids(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.composite_ids(_t(spark, folder).sections)


def subject_account(spark: SparkSession, folder: str) -> DataFrame:
    subjects = _t(spark, folder).sections.select("subj_code").distinct()
    return subjects.select("subj_code", codes.subject_account(F.col("subj_code")).alias("account_id"))


def course_format(spark: SparkSession, folder: str) -> DataFrame:
    seqs = _t(spark, folder).sections.select("seq_numb").distinct()
    return seqs.select("seq_numb", codes.course_format(F.col("seq_numb")).alias("format"))


def iso_section_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).sections.select(
        "term_code", "crn",
        dates.section_start_text(F.col("ptrm_start_date")).alias("start_date"),
        dates.section_end_text(F.col("ptrm_end_date")).alias("end_date"),
    )


def status_decode(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    regs = t.registrations.select(F.lit("registration").alias("kind"), F.col("rsts_code").alias("code")).distinct()
    secs = t.sections.select(F.lit("section").alias("kind"), F.col("ssts_code").alias("code")).distinct()
    status = F.when(F.col("kind") == "registration", codes.registration_status(F.col("code"))).otherwise(
        codes.section_status(F.col("code"))
    )
    return regs.unionByName(secs).select("kind", "code", status.alias("status"))


def term_from_date(spark: SparkSession, folder: str) -> DataFrame:
    secs = _t(spark, folder).sections.where(F.col("ptrm_start_date").isNotNull())
    start = F.to_date(F.col("ptrm_start_date"))
    return secs.select(
        "term_code", "crn", start.alias("start_date"), dates.term_of_date(start).alias("computed_term")
    )


def iso_local_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.iso_local_dates(_t(spark, folder).lms_courses)


def enrollment_fields(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.enrollment_fields(_t(spark, folder).lms_enrollments)


def field_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return reports.field_defaults(_t(spark, folder).lms_courses)


# Feeds and provisioning -------------------------------------------------------

def users_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    roster = extracts.student_roster(t.registrations, t.identities, t.registration_statuses)
    return feeds.users_feed(roster, t.lms_users)


def new_users(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    roster = extracts.student_roster(t.registrations, t.identities, t.registration_statuses)
    return feeds.new_users(roster, t.lms_users)


def instructor_users_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Instructors without a platform account, also written as one CSV file per term."""
    t = _t(spark, folder)
    session.checkpoint_root(spark)
    teaching = filters.primary_instructors(t.instructor_assignments).join(t.sections.select("term_code", "crn"), ["term_code", "crn"], "left_semi")
    instructors = teaching.select("term_code", "pidm").distinct().join(filters.named_identities(t.identities), "pidm")
    feed = feeds.instructor_users_feed(instructors, student_roster(spark, folder), t.lms_users).checkpoint()
    sinks.write_partitioned_csv(
        feed, session.new_run_folder(spark, "instructors"), feeds.USERS_FEED_COLUMNS, "term_code", ["user_id"]
    )
    return feed


def courses_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feeds.courses_feed(extracts.course_extract(t.sections, t.course_catalog), t.lms_courses)


def new_courses(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feeds.new_courses(extracts.course_extract(t.sections, t.course_catalog), t.lms_courses)


def sections_of_new_courses(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feeds.sections_of_new_courses(extracts.course_extract(t.sections, t.course_catalog), t.lms_courses)


def sections_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    extract = extracts.course_extract(t.sections, t.course_catalog)
    return feeds.sections_feed(extract, t.lms_courses)


def enrollments_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feeds.enrollments_feed_from_pairs(extracts.enrollment_pairs(
        t.registrations, t.identities, t.registration_statuses, t.sections, t.instructor_assignments
    ))


def existing_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.existing_user_ids(_t(spark, folder).lms_users)


def existing_course_ids(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.existing_course_ids(_t(spark, folder).lms_courses)


def delta_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    roster = extracts.student_roster(t.registrations, t.identities, t.registration_statuses)
    extract = extracts.course_extract(t.sections, t.course_catalog)
    return feeds.delta_counts(
        feeds.roster_users(roster), t.lms_users, feeds.extract_courses(extract), t.lms_courses
    )


def role_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.role_counts(enrollments_feed(spark, folder))


def ordered_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Course and enrollment extract rows in delivery order (feed, section_id, a, b)."""
    courses = course_extract(spark, folder).select(
        F.lit("courses").alias("feed"), "section_id", F.col("course_id").alias("a"), F.col("long_name").alias("b")
    )
    enrolls = enrollment_extract(spark, folder).select(
        F.lit("enrollments").alias("feed"), "section_id", F.col("role").alias("a"), F.col("user_id").alias("b")
    )
    return courses.unionByName(enrolls).orderBy(
        *[F.col(c).asc_nulls_first() for c in ("feed", "section_id", "a", "b")]
    )


def load_mode(spark: SparkSession, folder: str) -> DataFrame:
    f = provisioning.build_feeds(_t(spark, folder))
    return provisioning.load_mode(f.roster_terms, f.courses, f.sections)


def import_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Add the successful loads of the import history to the ledger kept for ``folder``; returns the last one per term."""
    runs = _t(spark, folder).import_runs
    loads = _kept_state(spark, folder).table("loads")
    merge.insert_only_merge(spark, provisioning.successful_loads(runs), loads, ["run_id", "term"])
    return provisioning.import_ledger(runs)


def shrink_guard(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    f = provisioning.build_feeds(t)
    modes = provisioning.load_mode(f.roster_terms, f.courses, f.sections)
    return provisioning.shrink_guard(modes, f.enrollments, provisioning.import_ledger(t.import_runs))


def feed_files(spark: SparkSession, folder: str, terms: Sequence[str] | None = None) -> DataFrame:
    """Write the feeds of ``terms`` (default: all) and return the manifest."""
    out = session.new_run_folder(spark, "feeds")
    return provisioning.feed_files(spark, _t(spark, folder, terms), out)


def provision_term(spark: SparkSession, folder: str, terms: Sequence[str] | None = None) -> DataFrame:
    """Write the feeds of ``terms`` (default: all) and decide load mode and verdict of each."""
    out = session.new_run_folder(spark, "provision")
    return provisioning.provision_terms(spark, _t(spark, folder, terms), out)


# Backfill ----------------------------------------------------------------------

def _resolution(t: TableSource) -> DataFrame:
    return backfill.resolve_term(backfill.sis_terms(t.registrations), t.lms_terms)


def resolve_term(spark: SparkSession, folder: str) -> DataFrame:
    return _resolution(_t(spark, folder))


def parse_section_ids(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.parse_section_ids(_t(spark, folder).lms_courses)


def _scope(t: TableSource) -> DataFrame:
    return backfill.backfill_scope(_resolution(t), t.lms_courses)


def section_tracking(spark: SparkSession, folder: str, terms: Sequence[str] | None = None) -> DataFrame:
    return backfill.section_tracking(_scope(_t(spark, folder, terms)))


def untracked_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Active sections that the backfill can't link, with the students whose events would be rejected."""
    t = _t(spark, folder)
    return quality.untracked_sections(t.sections, section_tracking(spark, folder), t.registrations, t.lms_courses)


def skipped_lms_sections(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.skipped_sections(_scope(_t(spark, folder)))


def resolve_person_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return backfill.resolve_person_keys(t.lms_users, t.identities)


def _resolved_gathered(t: TableSource) -> DataFrame:
    tracked = backfill.section_tracking(_scope(t))
    gathered = backfill.gathered_enrollments(tracked, t.lms_enrollments)
    return backfill.with_person_keys(gathered, t.identities)


def enrollment_tracking(spark: SparkSession, folder: str, terms: Sequence[str] | None = None) -> DataFrame:
    return backfill.enrollment_tracking(_resolved_gathered(_t(spark, folder, terms)))


def unresolved_campus_ids(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.unresolved_campus_ids(_resolved_gathered(_t(spark, folder)))


def backfill_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    session.checkpoint_root(spark)
    resolution = _resolution(t).checkpoint()  # a row per term, used in every count
    scope = backfill.backfill_scope(resolution, t.lms_courses)
    tracked = backfill.section_tracking(scope)
    gathered = backfill.with_person_keys(backfill.gathered_enrollments(tracked, t.lms_enrollments), t.identities)
    return backfill.backfill_stats(resolution, tracked, backfill.skipped_sections(scope), gathered)


def _kept_state(spark: SparkSession, folder: str) -> daily.RunState:
    """Ledger and tracking tables kept for ``folder`` from run to run."""
    session.checkpoint_root(spark)
    return daily.RunState(spark, session.kept_folder(spark, folder, "runs"))


def merge_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Add new section tracking rows to the tracking table kept for ``folder``; a second run adds none."""
    target = _kept_state(spark, folder).table("section_tracking")
    return backfill.merge_sections(spark, section_tracking(spark, folder), target)


def merge_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Add new enrollment tracking rows to the tracking table kept for ``folder``; a second run adds none."""
    target = _kept_state(spark, folder).table("enrollment_tracking")
    return backfill.merge_enrollments(spark, enrollment_tracking(spark, folder), target, dry_run=False)


def run_terms(
    spark: SparkSession, folder: str, terms: Sequence[str] = ("202620",), options: daily.RunOptions = daily.RunOptions(),
    state: daily.RunState | None = None,
) -> DataFrame:
    """The daily run for chosen terms. Unless ``state`` is given, it starts from empty tracking tables."""
    out = session.new_run_folder(spark, "daily")
    t = _t(spark, folder, sorted({term.strip() for term in terms}))
    return daily.run_terms(t, state or daily.RunState(spark, f"{out}/state"), f"{out}/feeds", options)


DEFAULT_SERIES = (daily.RunOptions(dry_run=True), daily.RunOptions(track=False), daily.RunOptions(), daily.RunOptions())


def run_series(spark: SparkSession, folder: str, runs: Sequence[daily.RunOptions] = DEFAULT_SERIES) -> DataFrame:
    """Daily runs over all terms, one after the other: by default one dry, one without tracking, and two full ones."""
    out = session.new_run_folder(spark, "series")
    return daily.run_series(_t(spark, folder), daily.RunState(spark, f"{out}/state"), f"{out}/feeds", runs)


# Platform reports and change sets ----------------------------------------------

def unpublished_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unpublished_summary(_t(spark, folder).lms_courses)


def unpublished_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unpublished_by_department(_t(spark, folder).lms_courses)


def critical_courses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.critical_courses(_t(spark, folder).lms_courses)


def unpublished_report(spark: SparkSession, folder: str) -> DataFrame:
    """The detailed report, also written as one JSON document per platform term."""
    out = session.new_run_folder(spark, "reports") + "/unpublished"
    report = reports.unpublished_report(_t(spark, folder).lms_courses).checkpoint()
    sinks.write_json_arrays(
        report, out, "enrollment_term_id", [F.coalesce(F.col("name"), F.lit("")), F.col("id")]
    )
    return report


def unpublished_briefing(spark: SparkSession, folder: str) -> DataFrame:
    """The daily briefing, also kept as one JSON document per platform term."""
    courses = _t(spark, folder).lms_courses
    root = session.kept_folder(spark, folder, "briefings")
    briefing = reports.unpublished_briefing(courses).checkpoint()
    document = F.to_json(F.struct(*briefing.columns), {"ignoreNullFields": "false"})
    sinks.replace_listing(
        briefing.withColumn("value", document), root, F.col("enrollment_term_id"),
        parts=courses.select("enrollment_term_id").distinct(), columns=["value"], kind="text",
    )
    return briefing


def sections_starting_on(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sections_starting_on(_t(spark, folder).lms_courses)


def course_end_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.course_end_changes(_t(spark, folder).lms_courses)


def term_prefix_courses(spark: SparkSession, folder: str) -> DataFrame:
    return changes.term_prefix_courses(_t(spark, folder).lms_courses)


def section_date_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.section_date_changes(_t(spark, folder).section_date_requests)


def section_date_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return changes.section_date_rejects(_t(spark, folder).section_date_requests)


def section_date_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Date requests that bring platform sections in line with the SIS, also written as one CSV file per term."""
    t = _t(spark, folder)
    out = session.new_run_folder(spark, "date_requests")
    requests = changes.section_date_drift(section_tracking(spark, folder), t.sections, t.lms_courses).checkpoint()
    sinks.write_partitioned_csv(requests, out, landed.DATE_REQUEST_COLUMNS, "term", ["lms_section_id"])
    return requests


def section_date_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the platform accepted each requested section date change."""
    t = _t(spark, folder)
    return changes.section_date_outcomes(t.section_date_requests, t.update_results)


def course_end_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the platform applied the new end date of each course of the change set."""
    t = _t(spark, folder)
    return changes.course_end_outcomes(changes.course_end_changes(t.lms_courses), t.update_results)


def invitation_acceptances(spark: SparkSession, folder: str) -> DataFrame:
    """Course invitations to accept for everyone whom the SIS counts as enrolled."""
    t = _t(spark, folder)
    return changes.invitation_acceptances(t.lms_enrollments, t.lms_courses, enrollments_feed(spark, folder))


def update_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return changes.update_outcomes(changes.section_update_results(t.section_date_requests, t.lms_courses))


def failed_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Courses whose sections have date requests that would fail, with the failure count."""
    t = _t(spark, folder)
    return changes.failed_courses(changes.section_update_results(t.section_date_requests, t.lms_courses))


def unresolved_terms(spark: SparkSession, folder: str) -> DataFrame:
    """One error row per SIS term that no active platform term carries."""
    return backfill.unresolved_term_errors(_resolution(_t(spark, folder)))


def active_terms_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the active-terms listing in place of the earlier one and read it back."""
    root = session.kept_folder(spark, folder, "terms")
    terms = platform.active_terms(_t(spark, folder).lms_terms)
    sinks.replace_listing(terms, root)
    return sinks.read_listing(spark, root, terms.schema)


def term_course_snapshot(spark: SparkSession, folder: str, lms_terms: Sequence[int] | None = None) -> DataFrame:
    """Store the courses of the given platform terms (default: all) in place of their earlier ones; returns the whole listing."""
    t = _t(spark, folder)
    root = session.kept_folder(spark, folder, "term_courses")
    courses, terms = t.lms_courses, t.lms_terms.select("id")
    if lms_terms is not None:
        courses, terms = courses.where(F.col("enrollment_term_id").isin(*lms_terms)), terms.where(F.col("id").isin(*lms_terms))
    listing = platform.term_course_snapshot(courses, t.lms_terms)
    sinks.replace_listing(listing, root, F.col("enrollment_term_id"), parts=terms)
    return sinks.read_listing(spark, root, listing.schema)


def enrollment_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every platform enrollment flattened: user fields as columns, id as enrollment_id."""
    return platform.flatten_enrollments(_t(spark, folder).as_stored("lms_enrollments"))


def section_listing(
    spark: SparkSession, folder: str, course_id: int | str = 4100000000, section_id: int | str | None = 5200000002
) -> DataFrame:
    """Enrollments of one course or section, also saved as one JSON document."""
    out = session.new_run_folder(spark, "listings")
    listing = platform.section_listing(_t(spark, folder).lms_enrollments, course_id, section_id).checkpoint()
    for course in listing.select("course_id").take(1):
        sinks.write_json_array(listing, f"{out}/course_id={course[0]}", ["enrollment_id"])
    return listing


def listing_preview(spark: SparkSession, folder: str) -> DataFrame:
    return platform.listing_preview(_t(spark, folder).lms_enrollments)


# Quality reports -----------------------------------------------------------------

def email_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.email_collisions(student_roster(spark, folder))


def catalog_title_ties(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.catalog_title_ties(t.sections, t.course_catalog)


def sections_without_catalog(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.sections_without_catalog(t.sections, t.course_catalog)


def sections_without_primary_instructor(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.sections_without_primary_instructor(t.sections, t.instructor_assignments, t.identities)


def enrollment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.enrollment_reconciliation(
        enrollments_feed(spark, folder), quality.platform_enrollment_keys(t.lms_enrollments, t.lms_courses)
    )


def feed_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment feed rows that the platform can't load, because it knows their user or section from no feed."""
    t = _t(spark, folder)
    return quality.feed_integrity(
        enrollments_feed(spark, folder), student_roster(spark, folder), t.lms_users,
        extracts.course_extract(t.sections, t.course_catalog), t.lms_courses,
    )


def user_profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Platform users whose names or login no longer match the SIS."""
    return quality.user_profile_drift(student_roster(spark, folder), _t(spark, folder).lms_users)


def orphan_lms_courses(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.orphan_lms_courses(t.lms_courses, extracts.course_extract(t.sections, t.course_catalog))


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.identity_conflicts(_t(spark, folder).identities)


def registration_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.registration_status_mix(t.registrations, t.registration_statuses)


def term_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """For every active section, whether its course is published and how many people still lack access."""
    t = _t(spark, folder)
    return quality.term_readiness(
        t.sections, t.registrations, t.instructor_assignments, t.identities,
        section_tracking(spark, folder), t.lms_courses, t.lms_enrollments,
    )


def section_headcounts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.section_headcounts(t.sections, t.registrations, t.instructor_assignments)


def account_term_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.account_term_summary(course_extract(spark, folder))


# Streaming -----------------------------------------------------------------------

def enrollment_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the registration stream over the landed registrations and return the feed."""
    t = _t(spark, folder)
    run = session.new_run_folder(spark, "stream")
    paths = enrollment_stream.StreamPaths(output=f"{run}/feed", checkpoint=f"{run}/checkpoint")
    return enrollment_stream.run_to_completion(
        spark, t.path("registrations"), t.identities, t.registration_statuses, paths
    )
