"""Insert-only merge into a persistent tracking table.

The table is a Parquet folder or a catalog table. A merge never updates: it
appends the rows whose key is not yet present, once per key, with one writer.
The new rows are checkpointed before the append, so the returned DataFrame still
shows what this run inserted after the table has changed; a re-run inserts
nothing. Of a table that is stored in parts, such as terms, a merge reads and
writes only those that its rows belong to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.operators.dedup import one_row_per_key
from rosterline.session import path_exists

# Holds the declared columns of a folder table; readers of the folder skip names with an underscore.
SCHEMA_FOLDER = "_schema"
PART = "part"


class MissingTableError(ValueError):
    """The target of a merge doesn't exist."""


@dataclass(frozen=True)
class NamedTable:
    """A table of the session's catalog, from :func:`named_table`."""

    name: str
    schema: T.StructType
    parts: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        rows.write.insertInto(self.name)


@dataclass(frozen=True)
class FolderTable:
    """A Parquet table in a folder, from :func:`create_table` or :func:`open_table`."""

    path: str
    schema: T.StructType

    @property
    def parts(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema if f.metadata.get(PART))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        if self.parts:
            rows = rows.repartition(*self.parts)
        rows.write.mode("append").partitionBy(*self.parts).parquet(self.path)


def named_table(spark: SparkSession, name: str) -> NamedTable:
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"there is no table {name}")
    parts = tuple(c.name for c in spark.catalog.listColumns(name) if c.isPartition)
    return NamedTable(name, spark.table(name).schema, parts)


def create_table(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[str] = ()) -> FolderTable:
    """Create an empty folder table, stored in a folder per value of ``parts``; fails if one is already there."""
    fields = [T.StructField(f.name, f.dataType, True, {PART: True} if f.name in parts else {}) for f in schema]
    marked = T.StructType(fields)
    spark.createDataFrame([], marked).write.mode("errorifexists").parquet(f"{path}/{SCHEMA_FOLDER}")
    return FolderTable(path, marked)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{SCHEMA_FOLDER}")


def open_table(spark: SparkSession, path: str) -> FolderTable:
    if not table_exists(spark, path):
        raise MissingTableError(f"there is no table in {path}")
    return FolderTable(path, spark.read.parquet(f"{path}/{SCHEMA_FOLDER}").schema)


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _same_parts(target: DataFrame, rows: DataFrame, parts: Sequence[str]) -> DataFrame:
    """``target`` in the parts that ``rows`` belong to. Their values go into the plan, so that other files aren't read."""
    for part in parts:
        values = [r[0] for r in rows.select(part).distinct().collect()]
        here = F.col(part).isin([v for v in values if v is not None])
        target = target.where(here | F.col(part).isNull() if None in values else here)
    return target


def insert_only_merge(
    spark: SparkSession,
    rows: DataFrame,
    target: str | FolderTable | NamedTable,
    keys: Sequence[str],
    *,
    optional_columns: Sequence[str] = (),
    dry_run: bool = False,
) -> DataFrame:
    """Append to ``target`` the rows of ``rows`` whose key (NULL equal to NULL) is new.

    A ``target`` given as text is the path of a folder table. A missing one
    fails before anything is computed or written. ``optional_columns`` are
    written only when the target has all of them; otherwise it keeps its
    narrower layout. Returns the inserted rows (or, on a dry run, the rows that
    would be inserted, with nothing written).
    """
    table = open_table(spark, target) if isinstance(target, str) else target
    columns = table.schema
    missing_keys = [k for k in keys if k not in columns.names]
    if missing_keys:
        raise ValueError(f"{target} lacks key columns {missing_keys}")
    unique = one_row_per_key(rows, keys)
    parts = [p for p in table.parts if p in keys]
    if parts:
        unique = unique.checkpoint()
    existing = _same_parts(table.read(spark), unique, parts).select(*keys)
    fresh = unique.join(existing, _null_safe_match(unique, existing, keys), "left_anti")
    if dry_run:
        return fresh
    inserted = fresh.checkpoint(eager=True)
    keep_optional = all(c in columns.names for c in optional_columns)
    written = [c for c in rows.columns if c in columns.names and (keep_optional or c not in optional_columns)]
    table.append(inserted.select(*[
        F.col(f.name) if f.name in written else F.lit(None).cast(f.dataType).alias(f.name) for f in columns
    ]))
    return inserted
