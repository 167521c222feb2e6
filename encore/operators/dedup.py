"""Ordered de-duplication: keep one row per key, chosen by an ordering.

Every cleaner keeps "the first row per key" under an explicit order, with the
remaining ties broken by the least row (output columns compared in order,
NULLs last).  That makes the survivor a pure function of the rows, so the
result never depends on partitioning or arrival order.

It is written as ``groupBy(keys).agg(min(struct(...)))``, which Spark runs on
sorted rows.  Rows are dealt by key first, so that a task sorts one shuffle
partition: a file split of well-compressed rows can hold tens of millions of
them.  It also shuffles plain columns, which are smaller than the structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.time import micros_before_epoch


def _descending(c: Column, dtype: T.DataType) -> Column:
    """An expression whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return micros_before_epoch(c.cast("timestamp_ntz"))
    if isinstance(dtype, T.DateType):
        return F.datediff(F.lit("1970-01-01").cast("date"), c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def keep_first(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str] = (),
    deal_by: Sequence[str] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``, then the least row.

    ``order`` lists column names, ascending, or prefixed with ``-`` for
    descending; NULLs sort last in both directions.  After ``order`` the
    remaining ties go to the least row, comparing all columns of ``df`` in
    order with NULLs last.  Keys may be expressions (for example a fallback
    key that is NULL when the id is present).  The output has the columns of
    ``df`` in their order.  ``deal_by`` names keys that alone decide which rows
    meet in a task, for a result that is stored by them.  With ``in_ranges`` a
    task gets a range of keys instead of a share of all, so that a result stored
    by its first key, for example by date, needs no further shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    key_cols: list[Column] = []
    fields: list[Column] = []
    # Where each output column is found after the aggregate.  Key columns are
    # equal within a group, so they are neither compared nor carried.
    found: dict[str, str] = {}
    rows = df.withColumns({f"_e{i}": k for i, k in enumerate(keys) if not isinstance(k, str)})
    names = [k if isinstance(k, str) else f"_e{i}" for i, k in enumerate(keys)]
    for i, k in enumerate(names):
        key_cols.append(F.col(k).alias(f"_k{i}"))
        if k in types:
            found[k] = f"_k{i}"

    def compare(c: Column) -> str:
        i = len(fields)
        fields.extend([c.isNull().alias(f"_n{i}"), c.alias(f"_v{i}")])
        return f"_best._v{i}"

    for name in order:
        column = name.removeprefix("-")
        if column in found:
            continue
        if name.startswith("-"):
            compare(_descending(F.col(column), types[column]))
        else:
            found[column] = compare(F.col(column))
    for name in df.columns:
        if name not in found:
            found[name] = compare(F.col(name))

    deal = rows.repartitionByRange if in_ranges else rows.repartition
    best = deal(*(deal_by or names)).groupBy(*key_cols).agg(F.min(F.struct(*(fields or [F.lit(True)]))).alias("_best"))
    return best.select(*[F.col(found[name]).alias(name) for name in df.columns])
