"""Joins of the SIS extract and the platform snapshots.

No join is hinted. Spark broadcasts a side by its size in bytes, as it does
the code tables; larger sides take a shuffle join, where adaptive execution
can split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def registration_join(counted: DataFrame, current: DataFrame) -> DataFrame:
    """Counted registrations with every current identity of the person."""
    ids = current.select("pidm", "id", "first_name", "mi", "last_name")
    return counted.join(ids, "pidm", "inner")


def instructor_join(primary: DataFrame, sections: DataFrame, current: DataFrame) -> DataFrame:
    """Primary assignments with their section's status and the instructor's campus id."""
    secs = sections.select("term_code", "crn", "ssts_code")
    ids = current.select("pidm", "id")
    return (
        primary.join(secs, ["term_code", "crn"], "inner")
        .join(ids, "pidm", "inner")
        .select("term_code", "crn", "pidm", "id", "ssts_code")
    )


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """One row per (subject, number) with all its catalog versions as an array.

    The catalog is small and bounded, so folding it per course lets every
    section find its version in place, without shuffling the sections.
    """
    return catalog.groupBy("subj_code", "crse_numb").agg(
        F.collect_list(F.struct("eff_term", "title")).alias("versions")
    )


def with_catalog_in_force(sections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``in_force`` (the catalog rows at the greatest eff_term <= term_code,
    ties all kept, possibly empty) and ``future_version`` (a version with
    eff_term > term_code exists). Terms compare as strings."""
    versions = catalog_versions(catalog)
    joined = sections.join(versions, ["subj_code", "crse_numb"], "left")
    all_versions = F.coalesce(F.col("versions"), F.array().cast("array<struct<eff_term:string,title:string>>"))
    eligible = F.filter(all_versions, lambda v: v["eff_term"] <= F.col("term_code"))
    latest = F.array_max(F.transform(eligible, lambda v: v["eff_term"]))
    return (
        joined.withColumn("in_force", F.filter(eligible, lambda v: v["eff_term"] == latest))
        .withColumn("future_version", F.exists(all_versions, lambda v: v["eff_term"] > F.col("term_code")))
        .drop("versions")
    )


def catalog_asof_join(sections: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per section and in-force catalog row; sections without one drop."""
    return (
        with_catalog_in_force(sections, catalog)
        .select(*sections.columns, F.explode("in_force").alias("v"))
        .select(*sections.columns, F.col("v.eff_term").alias("eff_term"), F.col("v.title").alias("title"))
    )


def not_in_keys(rows: DataFrame, row_key: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``row_key`` equals no value of ``keys[key]`` (an anti-join).

    Unlike ``NOT IN``, a NULL in the key set excludes nothing.
    """
    k = keys.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull())
    return rows.join(k, rows[row_key] == k["__key"], "left_anti")
