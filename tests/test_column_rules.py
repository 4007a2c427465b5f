"""Column rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.functions import codes, dates, ids, text
from rosterline.plans import extracts
from rosterline.sources import schemas


def one_column(spark, values, expr, dtype=T.StringType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v")).alias("r")).collect()]


def test_email_keeps_spaces_apostrophes_and_removes_only_hyphens(spark):
    # names are made up for the test
    rows = [("Mary", "Smith-Jones"), ("Li", "O'Neil Ray"), (" Ann", "Lee"), ("Émile", "ZOLA"), (None, "Kim"), ("Bo", None)]
    df = spark.createDataFrame(rows, "first string, last string")
    got = [r[0] for r in df.select(text.derive_email(F.col("first"), F.col("last"), "x.edu")).collect()]
    assert got == ["msmithjones1@x.edu", "lo'neil ray1@x.edu", " lee1@x.edu", "ézola1@x.edu", "kim1@x.edu", "b1@x.edu"]


def test_placeholder_names(spark):
    values = ["DO NOT USE", "donotuse", "Dup Record Do not use", "Do Not Use - Duplicate", "Smith", None, ""]
    got = one_column(spark, values, text.usable_name)
    assert got == [False, False, False, False, True, False, False]


def test_strip_removes_unicode_edge_space_only(spark):
    values = ["\t Ann \n", " Bo　", "in ner", None, "   "]
    assert one_column(spark, values, text.clean_text) == ["Ann", "Bo", "in ner", "", ""]


def test_display_names(spark):
    df = spark.createDataFrame([("Ann", ""), ("", "Lee"), ("Ann", "Lee"), ("", "")], "f string, l string")
    got = df.select(text.full_name(F.col("f"), F.col("l")), text.sortable_name(F.col("f"), F.col("l"))).collect()
    assert [tuple(r) for r in got] == [("Ann", "Ann"), ("Lee", "Lee"), ("Ann Lee", "Lee, Ann"), ("", "")]


def test_login_id_falls_back_to_campus_id(spark):
    df = spark.createDataFrame([("A.B@X.EDU", "1"), ("", "2")], "e string, u string")
    got = [r[0] for r in df.select(text.login_id(F.col("e"), F.col("u"))).collect()]
    assert got == ["a.b@x.edu", "2"]


def test_course_format_exact_lists(spark):
    values = ["E01", "E04", "E05", "e01", "HE3", "DE1", "DE10", "DE11", " E01", None]
    got = one_column(spark, values, codes.course_format)
    assert got == ["online", "online", "on_campus", "on_campus", "blended", "blended", "blended", "on_campus",
                   "on_campus", "on_campus"]


def test_subject_accounts(spark):
    values = ["FY", "PED", "OMP", "MS", "SW", "ZZ", "fy", None]
    assert one_column(spark, values, codes.subject_account) == ["UC", "HPER", "BA", "ROTC", "SW", "ROOT", "ROOT", "ROOT"]


def test_status_decode(spark):
    assert one_column(spark, ["RE", "RW", "AU", "re", None], codes.registration_status) == [
        "active", "active", "deleted", "deleted", "deleted"]
    assert one_column(spark, ["A", "C", "a", None], codes.section_status) == ["active", "deleted", "deleted", "deleted"]


def test_composite_ids_treat_null_as_empty(spark):
    df = spark.createDataFrame([("202620", "123", "MA", "101", None)], "t string, c string, s string, n string, q string")
    row = df.select(
        ids.course_id(F.col("t"), F.col("s"), F.col("n"), F.col("q"), F.col("c")),
        ids.section_id(F.col("t"), F.col("c")),
        ids.short_name(F.col("s"), F.col("n"), F.col("q")),
    ).first()
    assert tuple(row) == ("202620MA101123", "202620123", "MA 101 ")


def test_parse_section_ids(spark):
    values = ["20262012345", "202620:12345", "202620:12345:x", "", "202620", "a:b:c:d", "202620-1", "202620:", None,
              "2026201234\n"]
    got = one_column(spark, values, ids.parse_section_id)
    as_pairs = [None if r is None else (r["term"], r["crn"]) for r in got]
    assert as_pairs == [("202620", "12345"), ("202620", "12345"), ("202620", "12345"), None, None, None, None,
                        ("202620", ""), None, None]


def test_term_of_date(spark):
    values = [dt.date(2026, 4, 30), dt.date(2026, 5, 1), dt.date(2026, 7, 31), dt.date(2026, 8, 1), dt.date(2026, 12, 31)]
    got = one_column(spark, values, dates.term_of_date, T.DateType())
    assert got == ["202620", "202630", "202630", "202610", "202610"]


def test_iso_local_date_reads_the_written_date(spark):
    values = ["2026-07-07T23:30:00-05:00", "2026-07-07", "2026-07-07T05:00:00Z", "2026-07-07T08:00", "TBA", "2026",
              "07/07/2026", "2026-07-07T25:00:00Z", "", "2026-02-30", "2026-07-07T10:00:00.123+02:00", None]
    got = one_column(spark, values, dates.iso_local_date)
    d = dt.date(2026, 7, 7)
    assert got == [d, d, d, d, None, None, None, None, None, None, d, None]


def test_feed_date_text_without_zone_conversion(spark):
    values = [dt.datetime(2026, 1, 12, 23, 30), None]
    got = one_column(spark, values, dates.section_start_text, T.TimestampNTZType())
    assert got == ["2026-01-12T08:00:00Z", "T08:00:00Z"]


def test_credit_load_threshold_is_exact(spark):
    regs = spark.createDataFrame(
        [(1, "202620", "1", "RE", Decimal("6.000")), (1, "202620", "2", "RE", Decimal("6.000")),
         (2, "202620", "1", "RE", Decimal("11.999")), (3, "202620", "1", "RE", None),
         (4, "202620", "1", "DD", Decimal("15.000")), (5, "202620", "1", None, Decimal("15.000"))],
        "pidm bigint, term_code string, crn string, rsts_code string, credit_hr decimal(7,3)",
    ).withColumn("activity_date", F.lit(None).cast("timestamp_ntz"))
    statuses = spark.createDataFrame([("RE", "Y", "r"), ("DD", "N", "d"), ("RX", "y", "x")], schemas.REGISTRATION_STATUSES)
    got = {r["pidm"]: (r["total_hours"], r["ft_pt_status"]) for r in extracts.credit_load(regs, statuses).collect()}
    assert got == {1: (Decimal("12.000"), "F"), 2: (Decimal("11.999"), "P"), 3: (None, "P")}


def test_roster_hours_count_every_joined_identity_row(spark):
    # people and names are made up for the test
    regs = spark.createDataFrame(
        [(1, "202620", "10", "RE", Decimal("7.000")), (2, "202620", "10", "RE", Decimal("7.000")),
         (2, "202620", "11", "RE", Decimal("7.000")), (3, "202620", "10", "RE", None)],
        "pidm bigint, term_code string, crn string, rsts_code string, credit_hr decimal(7,3)",
    ).withColumn("activity_date", F.lit(None).cast("timestamp_ntz"))
    ident = spark.createDataFrame(
        [(1, "A1", "Ann", None, "Lee", None), (1, "A1", "Ann", None, "Lee", None),
         (1, "A2", "Ann", None, "DO NOT USE", None), (2, "B1", "Bo", "Q", "Kim", None),
         (2, "B0", "Bo", None, "Kim", "N"), (3, "C1", "Cy", None, "Day", None)],
        "pidm bigint, id string, first_name string, mi string, last_name string, change_ind string",
    ).withColumn("activity_date", F.lit(None).cast("timestamp_ntz"))
    statuses = spark.createDataFrame([("RE", "Y", "r")], schemas.REGISTRATION_STATUSES)
    got = sorted(tuple(r) for r in extracts.student_roster(regs, ident, statuses, "x.edu").collect())
    assert got == [
        (1, "202620", "A1", "Ann", None, "Lee", "alee1@x.edu", "F"),
        (2, "202620", "B1", "Bo", "Q", "Kim", "bkim1@x.edu", "F"),
        (3, "202620", "C1", "Cy", None, "Day", "cday1@x.edu", "P"),
    ]
