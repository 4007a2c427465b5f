"""A campus small enough to work out every result by hand. All people and courses are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from rosterline.sources import schemas

DAY = dt.datetime(2026, 1, 12)

ROWS = {
    "registrations": [
        (1, "202620", "10001", "RE", 9, DAY),
        (1, "202620", "10002", "RW", 3, DAY),
        (1, "202620", "10002", "DD", 3, DAY),
        (2, "202620", "10001", "RE", None, DAY),
        (2, "202620", "10001", "RE", None, DAY),
        (3, "202620", "10001", None, 3, DAY),
        (4, "202620", "10001", "RE", 3, DAY),
        (1, "202610", "10001", "RE", 3, DAY),
    ],
    "identities": [
        (1, "900000001", "Ada", None, "Lund", None, DAY),
        (1, "900000001", "Ada", None, "Old", "N", DAY),
        (2, "900000002", "Bo", None, "Ek", None, DAY),
        (3, "900000003", "Cy", None, "Ny", None, DAY),
        (4, "900000004", "Donothouse", None, "X", None, DAY),
        (9, "900000009", "Di", None, "Teach", None, DAY),
    ],
    "registration_statuses": [("RE", "Y", "r"), ("RW", "Y", "w"), ("DD", "N", "d")],
    "sections": [
        ("202620", "10001", "MATH", "101", "E01", "A", DAY, DAY),
        ("202620", "10002", "MATH", "102", "01", "A", DAY, None),
        ("202620", "10003", "ART", "100", "01", "C", DAY, DAY),
        ("202620", "10004", "ART", "999", None, "A", DAY, DAY),
    ],
    "course_catalog": [
        ("MATH", "101", "202010", "Old Algebra"),
        ("MATH", "101", "202610", "Algebra"),
        ("MATH", "101", "202710", "Future Algebra"),
        ("MATH", "102", "202620", "B Title"),
        ("MATH", "102", "202620", "A Title"),
        ("ART", "999", "202710", "Not Yet"),
    ],
    "instructor_assignments": [(9, "202620", "10001", "Y", DAY), (9, "202620", "10001", "Y", DAY), (9, "202620", "10002", "N", DAY)],
    "lms_users": [(1, "Ada", "Lund", "900000001", "ada", DAY), (2, "Guest", "G", None, "g", DAY)],
    "lms_courses": [
        (70, "Algebra", "M", "202620MATH101E0110001", 1, 5, "available", [(700, "S", "", "", "20262010001")]),
        (71, "Hub", "H", None, None, 5, "available", None),
    ],
    "lms_terms": [(5, "202620", "Spring", "active", None, None)],
    "lms_enrollments": [
        (1, (1 << 53), 700, 1, "StudentEnrollment", "active", True, "900000001", None, ("Ada", "900000001")),
        (2, (1 << 53) + 1, 700, 2, "StudentEnrollment", "deleted", None, None, None, None),
        (3, (1 << 53) + 1, 701, 2, "StudentEnrollment", "active", None, None, None, None),
    ],
    "import_runs": [(1, "202620", 10, "imported", DAY), (2, "202620", 99, "failed", DAY)],
    "section_date_requests": [(" 700 ", "2026-01-01", ""), ("701", "2026-01-01", None), ("", "x", "y"), ("702", "a", "b")],
    "update_results": [
        (1, "section", "700", "2026-01-01", None, False, "no", DAY),
        (2, "section", "700", "2026-01-01", "", True, "", DAY),
        (3, "section", "701", "2026-01-01", "", None, "cut", DAY),
        (4, "section", "702", "a", "c", True, "other dates", DAY),
    ],
}


def write(spark: SparkSession, folder: str) -> str:
    """Write every table as a folder of three part files."""
    from decimal import Decimal

    for name, rows in ROWS.items():
        if name == "registrations":
            rows = [(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows]
        spark.createDataFrame(rows, schemas.TABLES[name]).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
