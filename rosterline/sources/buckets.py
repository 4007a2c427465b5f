"""SIS tables stored in buckets by person, so that joins and sums by person need no shuffle.

The tables are written once and read by any number of jobs: a
:class:`BucketSource` takes the place of a table source in every plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterline.sources.tables import TableSource

BY_PERSON = ("registrations", "identities", "instructor_assignments")


def store_by_person(t: TableSource, folder: str, prefix: str, buckets: int = 200) -> None:
    """Store the tables that have a person key below ``folder``, as catalog tables named ``<prefix>_<table>``.

    Rows go to the bucket of their ``pidm``, one file each, in order. Choose
    ``buckets`` so that a bucket of the registrations fits into a task.
    """
    for name in BY_PERSON:
        rows = t.table(name).repartition(buckets, "pidm")
        files = rows.write.bucketBy(buckets, "pidm").sortBy("pidm").option("path", f"{folder}/{name}")
        files.mode("errorifexists").saveAsTable(f"{prefix}_{name}")


class BucketSource(TableSource):
    """The tables of ``folder``, with those by person read from their buckets."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str, terms: Sequence[str] | None = None):
        super().__init__(spark, folder, terms)
        self.prefix = prefix

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}_{name}") if name in BY_PERSON else super().as_stored(name)
