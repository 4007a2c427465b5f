"""Nested records as flat tables, whatever fields they have."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaves(schema: T.StructType, above: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """The path of every field that is no struct itself."""
    for field in schema:
        path = (*above, field.name)
        if isinstance(field.dataType, T.StructType):
            yield from leaves(field.dataType, path)
        else:
            yield path


def flatten(df: DataFrame, names: Mapping[str, str] = {}) -> DataFrame:
    """One column per field, named by its path joined with '_'; arrays and maps stay whole.

    ``names`` renames top-level columns. Where a nested field would take the name
    of another column, its path is joined with '.' instead.
    """
    paths = sorted(leaves(df.schema), key=len)
    taken: dict[str, tuple[str, ...]] = {}
    for path in paths:
        name = names.get(path[0], path[0]) if len(path) == 1 else "_".join(path)
        taken[name if name not in taken else ".".join(path)] = path
    order = {path: i for i, path in enumerate(leaves(df.schema))}
    columns = sorted(taken.items(), key=lambda item: order[item[1]])
    return df.select(*[F.col(".".join(f"`{p}`" for p in path)).alias(name) for name, path in columns])
