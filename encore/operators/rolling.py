"""Gap-free calendars and distinct counts over trailing day windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar(bounds: DataFrame, lo: str, hi: str, day_col: str = "day") -> DataFrame:
    """Every day from ``lo`` to ``hi`` of a one-row DataFrame, inclusive.  The
    result has one row per calendar day, so it is small at any data size."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias(day_col)).where(
        F.col(day_col).isNotNull()
    )


def trailing_distinct(
    active: DataFrame, entity: str, day_col: str, widths: dict[str, int], cal: DataFrame
) -> DataFrame:
    """Per day d of ``cal`` (one ``day_col`` per row, gap-free, starting no
    later than the first active day): for each (name, w) in ``widths``, the
    number of distinct ``entity`` values active on a day in [d - w + 1, d].
    Width 1 gives the daily count.

    Spark has no distinct window aggregate.  Instead each active day a of an
    entity covers the days a .. a + w - 1; after the entity's previous active
    day p only the days from max(a, p + w) are new.  Those per-entity
    intervals are disjoint, so the count per day is a running sum of +1/-1
    interval edges over the calendar.  One per-entity window (one row per
    active day) serves every width, and the running sums run over the
    calendar, which has one row per day."""
    distinct_days = active.select(entity, day_col).where(F.col(entity).isNotNull()).distinct()
    w = Window.partitionBy(entity).orderBy(day_col)
    with_prev = distinct_days.withColumn("_prev", F.lag(day_col).over(w))
    edges = []
    for name, width in widths.items():
        start = F.when(F.col("_prev").isNull(), F.col(day_col)).otherwise(
            F.greatest(F.col(day_col), F.date_add("_prev", width))
        )
        edges.append(F.struct(start.alias("d"), F.lit(name).alias("k"), F.lit(1).alias("v")))
        edges.append(F.struct(F.date_add(F.col(day_col), width).alias("d"), F.lit(name).alias("k"), F.lit(-1).alias("v")))
    exploded = with_prev.select(F.explode(F.array(*edges)).alias("_e")).select("_e.*")
    deltas = exploded.groupBy(F.col("d").alias(day_col)).agg(
        *[F.sum(F.when(F.col("k") == name, F.col("v")).otherwise(0)).alias(f"_d_{name}") for name in widths]
    )
    days_in = cal.join(F.broadcast(deltas), day_col, "left").fillna(0)
    running = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days_in.select(
        day_col, *[F.sum(f"_d_{name}").over(running).cast("long").alias(name) for name in widths]
    )
