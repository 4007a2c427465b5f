"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.session import new_run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays."""
    all_ascii = F.octet_length(text) == F.length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def utf8(docs: DataFrame, *columns: str) -> DataFrame:
    """The id and the text as UTF-8 bytes (null: empty), with any further columns named."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", *columns, text.alias("text"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation, and
    Spark knows the true size when it picks a join.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, schema: str, step: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``step`` to every Arrow batch; it returns the columns of ``schema`` by name."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = step(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[n]) for n in names], names=names)

    return df.mapInArrow(run, schema)
