"""Validation with a quarantine: one tagged plan, two filtered outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_id(c: str) -> Column:
    """An identifier is valid when it is non-null and positive."""
    return F.col(c).isNotNull() & (F.col(c) > 0)


def split_valid(
    df: DataFrame,
    rules: Sequence[tuple[Column, str]],
    reason_col: str = "reject_reason",
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows passing every rule and rows failing one.

    ``rules`` are (condition, reason) pairs checked in order; a row gets the
    reason of the first condition it fails.  A NULL condition counts as a
    failure, so three-valued logic never makes a row vanish from both sides.
    Returns (kept rows without the reason column, rejected rows with it).
    """
    reason = F.lit(None).cast("string")
    for cond, why in reversed(list(rules)):
        reason = F.when(~F.coalesce(cond, F.lit(False)), F.lit(why)).otherwise(reason)
    tagged = df.withColumn(reason_col, reason)
    kept = tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    rejected = tagged.where(F.col(reason_col).isNotNull())
    return kept, rejected
