"""Readers for landed files: platform JSON snapshots and the date-request CSV.

Both read with declared schemas (no inference). A missing snapshot reads as
an empty frame, which downstream diffs treat as "nothing to filter".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

DATE_REQUEST_COLUMNS = ("lms_section_id", "sectionStartDate", "sectionEndDate")


class MissingColumnsError(ValueError):
    """A landed file lacks columns the job needs."""


def read_json_snapshot(
    spark: SparkSession, path: str, schema: T.StructType, json_array: bool = True
) -> DataFrame:
    """Read a snapshot with ``schema`` plus a ``_corrupt_record`` column.

    ``json_array`` reads whole files holding one JSON array each (as the
    platform exports them); otherwise JSON Lines, which splits across tasks
    and is the layout to use for large snapshots. A missing path gives an
    empty frame.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    try:
        return (
            spark.read.schema(with_corrupt)
            .option("multiLine", "true" if json_array else "false")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .json(path)
        )
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], with_corrupt)
        raise


def read_json_lines_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot that has one record per line, whether the lines make up a JSON array or not.

    Unlike a document that may break its lines anywhere, such a file is split
    among tasks. Brackets and commas around the records are taken off, then each
    record is parsed with ``schema``. Columns and missing paths are as in
    :func:`read_json_snapshot`.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    try:
        lines = spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], with_corrupt)
        raise
    record = F.regexp_replace("value", r"^[\s\[,\ufeff]+|[\s\],]+$", "")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    parsed = lines.select(record.alias("record")).where("record != ''").select(F.from_json("record", with_corrupt, options).alias("r"))
    return parsed.select("r.*")


def snapshot_rows(df: DataFrame) -> DataFrame:
    """The well-formed records of a snapshot, without the corrupt-record column."""
    return df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def snapshot_counts(name: str, df: DataFrame) -> DataFrame:
    """One row: snapshot name, records read and records not matching the schema.

    ``df`` comes from :func:`read_json_lines_array`. Of whole documents, Spark
    answers no question about the corrupt-record column alone.
    """
    return df.agg(
        F.lit(name).alias("snapshot"),
        F.count_if(F.col(CORRUPT_COLUMN).isNull()).alias("rows"),
        F.count_if(F.col(CORRUPT_COLUMN).isNotNull()).alias("malformed"),
    )


def read_landed_csv(
    spark: SparkSession, path: str, required: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read a header CSV as text, all columns as typed, NULL and missing as ''.

    A byte-order mark before the header is ignored, short rows read as
    blanks, and a file lacking any ``required`` header name fails before any
    output is produced.
    """
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("encoding", "UTF-8")
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )
    names = {c.lstrip("\ufeff"): c for c in raw.columns}
    missing = [c for c in required if c not in names]
    if missing:
        raise MissingColumnsError(f"{path}: missing required columns {missing}; header has {list(names)}")
    return raw.select(*[F.coalesce(F.col(f"`{names[c]}`"), F.lit("")).alias(c) for c in required])


def read_date_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_landed_csv(spark, path, DATE_REQUEST_COLUMNS)
