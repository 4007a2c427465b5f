"""Writers for feeds, reports, snapshots and ledgers.

Writers never delete: every run writes into folders it names itself, and
readers follow manifests and indexes to find the current files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.session import change_file_endings

# CSV dialect of the import feeds: header line, fields quoted only when
# needed, embedded quotes doubled, empty strings and NULLs as empty fields,
# white space kept as is, UTF-8.
FEED_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Lines that are packed together while a long file is put in order.
BLOCK_LINES = 1000


def _packed_lines(ordered: DataFrame, line: Column, group: Column | None = None, joint: str = "\n") -> DataFrame:
    """The ``line`` of every row of a sorted frame, in compressed blocks of many lines joined by ``joint``.

    Blocks hold lines of one ``group`` only, and are in order by (part, number). One task
    can then put the blocks of a long file in order, where its rows would take it too much memory.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    schema = pa.schema({"group": pa.string(), "part": pa.int32(), "number": pa.int32(), "records": pa.int32(), "lines": pa.binary()})

    def packed(batches):
        number = 0
        for batch in batches:
            blocks, start, runs = [], 0, pc.run_end_encode(batch["group"])
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                for first in range(start, end, BLOCK_LINES):
                    lines = batch["line"][first : min(first + BLOCK_LINES, end)].cast(pa.string())
                    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), joint)[0]
                    text = zlib.compress(joined.as_buffer(), 1)
                    blocks.append({"group": name, "part": batch["part"][0].as_py(), "number": number, "records": len(lines), "lines": text})
                    number += 1
                start = end
            yield pa.RecordBatch.from_pylist(blocks, schema)

    group = F.lit(None).cast("string") if group is None else group
    lines = ordered.select(group.alias("group"), F.spark_partition_id().alias("part"), line.alias("line"))
    return lines.mapInArrow(packed, "group string, part int, number int, records int, lines binary")


def write_partitioned_csv(
    df: DataFrame, path: str, columns: Sequence[str], partition_col: str, order_by: Sequence[str] = (), count: Sequence[str] = ()
) -> dict[str, int]:
    """Write ``columns`` as one header CSV file per value of ``partition_col``.

    Many tasks sort the rows by ``order_by`` (default: all columns). Then each value is
    written by exactly one task into ``<path>/<partition_col>=<value>/``. It gets the
    lines in compressed blocks and unpacks a few at a time, so it needs little memory.
    Returns the rows written for each value in ``count``. They are counted by
    the tasks that write them, whose counts Spark takes once even if it runs one twice.
    """
    line = F.to_csv(F.struct(*columns), FEED_CSV_OPTIONS)
    ordered = df.select(F.col(partition_col), *columns).orderBy(partition_col, *(order_by or columns))
    value = F.col(partition_col).cast("string")
    blocks = _packed_lines(ordered, line, F.when(value != "", value)).repartition("group")  # an empty text and NULL share a folder
    written = Observation()
    if count:
        rows = [F.coalesce(F.sum(F.when(F.col("group") == value, F.col("records"))), F.lit(0)).alias(value) for value in count]
        blocks = blocks.observe(written, *rows)
    at = F.row_number().over(Window.partitionBy("group").orderBy("part", "number"))
    unpacked = F.udf(lambda lines: zlib.decompress(lines).decode(), "string", useArrow=False)  # Arrow would unpack thousands at once
    header = F.when(F.col("at") == 1, F.lit(",".join(columns) + "\n")).otherwise("")
    # The sort comes last before the text is unpacked: Spark sorts by the partition column itself where that isn't so.
    texts = blocks.withColumn("at", at).sortWithinPartitions("group", "at").select(
        F.col("group").alias(partition_col), F.concat(header, unpacked("lines")).alias("value")
    )
    texts.write.mode("errorifexists").partitionBy(partition_col).text(path)
    change_file_endings(df.sparkSession, path, ".txt", ".csv")
    return written.get if count else {}


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files back as text columns (empty fields as '')."""
    return (
        spark.read.options(**FEED_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(path)
    )


def write_json_arrays(df: DataFrame, path: str, group_by: str, order_by: Sequence) -> None:
    """One JSON array per value of ``group_by``, its rows in ``order_by`` order; nothing for a value without rows."""
    ranked = Window.partitionBy(group_by).orderBy(*order_by)
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    opening = F.when(F.row_number().over(ranked) == 1, "[").otherwise(",")
    closing = F.when(F.lead(F.lit(1)).over(ranked).isNull(), "]").otherwise("")
    lines = df.select(F.col(group_by).alias("__group"), F.row_number().over(ranked).alias("__at"), F.concat(opening, record, closing).alias("value"))
    ordered = lines.repartition("__group").sortWithinPartitions("__group", "__at")
    ordered.select(F.col("__group").alias(group_by), "value").write.mode("errorifexists").partitionBy(group_by).text(path)


def write_json_array(df: DataFrame, path: str, order_by: Sequence) -> None:
    """Write ``df`` as one JSON array in one file, a record a line in ``order_by`` order.

    The records are sorted by many tasks. The one that writes the file gets them in
    compressed blocks and unpacks one at a time, so it needs little memory for a long array.
    """
    import pyarrow as pa

    def document(batches):
        text = None
        for lines in (lines for batch in batches for lines in batch["lines"]):
            if text is not None:
                yield pa.RecordBatch.from_pydict({"value": [text]})
            text = ("[" if text is None else ",") + zlib.decompress(lines.as_py()).decode()
        yield pa.RecordBatch.from_pydict({"value": ["[]" if text is None else text + "]"]})

    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    blocks = _packed_lines(df.orderBy(*order_by), record, joint="\n,").repartition(1)
    blocks.sortWithinPartitions("part", "number").mapInArrow(document, "value string").write.mode("errorifexists").text(path)


# Columns that a stored listing adds: what part of it a row is in, and which write it comes from.
LISTING_PART, LISTING_VERSION = "listing_part", "listing_version"
LISTING_INDEX = T.StructType([T.StructField(LISTING_PART, T.StringType()), T.StructField(LISTING_VERSION, T.StringType())])
WHOLE = "all"


def new_version() -> str:
    """A sortable, unique label for a write."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def replace_listing(
    df: DataFrame, root: str, part: Column | None = None, parts: DataFrame | None = None, columns: Sequence[str] = (), kind: str = "parquet"
) -> None:
    """Store ``df`` in the listing at ``root``, in place of what is there for the same values of ``part``.

    Other parts stay as they are; without ``part``, the whole listing is
    replaced. ``parts`` (one column) names parts that are replaced even if no
    row is left for them. Nothing is deleted: each write goes to a folder of its
    own, and a small index, written last, says which one holds a part.
    """
    version = new_version()
    name = F.lit(WHOLE) if part is None else F.coalesce(part.cast("string"), F.lit("none"))
    stored = f"{root}/{LISTING_VERSION}={version}"
    rows = df.select(name.alias(LISTING_PART), *(columns or df.columns)).hint("rebalance", LISTING_PART)
    rows.write.partitionBy(LISTING_PART).format(kind).save(stored)
    spark = df.sparkSession
    replaced = spark.range(1).select(F.lit(WHOLE)) if part is None else spark.read.schema(LISTING_INDEX[:1]).format(kind).load(stored)
    if parts is not None:
        replaced = replaced.union(parts.select(F.coalesce(F.col(parts.columns[0]).cast("string"), F.lit("none"))))
    index = replaced.toDF(LISTING_PART).distinct().withColumn(LISTING_VERSION, F.lit(version))
    index.coalesce(1).write.mode("append").parquet(f"{root}/_index")


def read_listing(spark: SparkSession, root: str, schema: T.StructType, kind: str = "parquet") -> DataFrame:
    """The rows stored last for each part of a listing."""
    index = spark.read.schema(LISTING_INDEX).parquet(f"{root}/_index")
    current = index.groupBy(LISTING_PART).agg(F.max(LISTING_VERSION).alias(LISTING_VERSION))
    versions = [r[0] for r in current.select(LISTING_VERSION).distinct().collect()]  # one per part at most
    rows = spark.read.schema(T.StructType([*schema.fields, *LISTING_INDEX.fields])).format(kind).load(root)
    return rows.where(F.col(LISTING_VERSION).isin(versions)).join(current, LISTING_INDEX.names, "left_semi").select(*schema.names)


def read_optional_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty frame with ``schema`` when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
