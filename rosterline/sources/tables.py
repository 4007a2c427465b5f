"""Reading the SIS and platform tables.

Every table is a Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy: column pruning and filter pushdown reach the Parquet scan because each
table is only selected and cast here, never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.sources import schemas


def _conform_column(c: Column, actual: T.DataType, wanted: T.DataType) -> Column:
    if actual == wanted:
        return c
    return c.cast(wanted)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in declared order, cast to declared types.

    A cast is only added where the stored type differs, so the plan over a
    well-typed Parquet file is a plain column projection.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise ValueError(f"missing required columns {missing}; found {sorted(actual)}")
    return df.select(*[
        _conform_column(F.col(f"`{f.name}`"), actual[f.name], f.dataType).alias(f.name)
        for f in schema.fields
    ])


class TableSource:
    """The tables of one extract, read from a folder of Parquet files.

    With ``terms``, tables that have a ``term_code`` give the rows of those terms only; the filter reaches the scan.
    """

    def __init__(self, spark: SparkSession, folder: str, terms: Sequence[str] | None = None):
        self.terms = terms
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        """A table with all its stored columns, declared or not."""
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = schemas.TABLES[name]
            rows = conform(self.as_stored(name), schema)
            if self.terms is not None and "term_code" in rows.columns:
                rows = rows.where(F.col("term_code").isin(*self.terms))
            self._frames[name] = rows
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
