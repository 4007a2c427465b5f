"""Every job with reference SQL returns exactly the rows the SQL states.

Runs on the smallest tables and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from rosterline import jobs
from rosterline.sql import oracle_queries
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import table_folder

QUERIES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, folder):
    path = table_folder(folder)
    expected_cols, expected = duck_rows(duck(path), QUERIES[name])
    actual_cols, actual = spark_rows(getattr(jobs, name)(spark, path))
    assert actual_cols == expected_cols
    assert actual == expected, diff(expected, actual)
