"""Deduplication by key.

Keeping one row per key is an aggregation, not a window: ``min`` over a
struct of the remaining columns is deterministic and is pre-aggregated on the
map side, so a key repeated in a third of all rows still shuffles one row per
task instead of landing in one sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``keys``: the row whose (``prefer``, then the other
    columns in order) is smallest, NULLs first. Column order is preserved."""
    keys = list(keys)
    rest = [c for c in prefer] + [c for c in df.columns if c not in keys and c not in prefer]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)
