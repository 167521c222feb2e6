"""Key-based maintenance of tables kept as DataFrames: insert-if-absent,
upsert and column write-back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_new_members(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``existing`` plus the ``incoming`` rows whose key it lacks; existing rows
    never change (insert-if-absent)."""
    fresh = incoming.join(existing.select(*keys), list(keys), "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def upsert_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` replace target rows with the same key; target rows with
    no match are kept; new keys are inserted."""
    kept = target.join(rows.select(*keys), list(keys), "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def update_from(target: DataFrame, values: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Overwrite ``column`` of ``target`` where ``values`` (keys, column) has a
    row for the key; other rows keep their value."""
    renamed = values.select(*keys, F.col(column).alias("_new"))
    joined = target.join(renamed, list(keys), "left")
    return joined.select(
        *[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == column else F.col(c) for c in target.columns]
    )
