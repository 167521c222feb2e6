"""Gaps between consecutive events and gap-based sessions, per entity.

A session opens on an entity's first event and on every event that starts
more than ``gap_minutes`` after the previous one; a gap of exactly
``gap_minutes`` stays in the session.

The obvious plan, a window over all of an entity's events, sends a heavy
user's whole history to one task.  Here the history is cut into day buckets
and scanned in two levels: a window per (entity, day) finds in-day gaps and a
running count, and a much smaller window per entity over day summaries
(first and last start, in-day openings) carries the previous day's last start
and the number of sessions opened before the day.  One task then holds at
most one entity-day of events, and the per-entity window holds one row per
active day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import minutes_between


def gaps_and_sessions(
    df: DataFrame,
    by: Sequence[str],
    ts: str,
    gap_minutes: float = 30.0,
) -> DataFrame:
    """Add ``prev_ts``, ``tied``, ``opens_session`` and ``session_no``.

    ``prev_ts`` is the start of the entity's previous event in time order
    (equal to ``ts`` when events share a start), NULL for the first.
    ``tied`` is true when another event of the entity starts at the same
    moment.  ``session_no`` counts the entity's sessions from 1.  Rows with a
    NULL ``ts`` must be removed beforehand.
    """
    by = list(by)
    gap = F.lit(float(gap_minutes))
    rows = df.withColumn("_bucket", F.to_date(F.col(ts)))
    w_in = Window.partitionBy(*by, "_bucket").orderBy(F.col(ts))
    rows = (
        rows.withColumn("_prev_in", F.lag(ts).over(w_in))
        .withColumn("_next_in", F.lead(ts).over(w_in))
        .withColumn(
            "_f_in",
            (F.col("_prev_in").isNotNull() & (minutes_between("_prev_in", ts) > gap)).cast("int"),
        )
        .withColumn("_run_in", F.sum("_f_in").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )

    days = rows.groupBy(*by, "_bucket").agg(
        F.min(ts).alias("_bmin"),
        F.max(ts).alias("_bmax"),
        F.sum("_f_in").alias("_n_in"),
    )
    w_day = Window.partitionBy(*by).orderBy("_bucket")
    days = (
        days.withColumn("_prev_bmax", F.lag("_bmax").over(w_day))
        .withColumn(
            "_first_flag",
            (F.col("_prev_bmax").isNull() | (minutes_between("_prev_bmax", "_bmin") > gap)).cast("int"),
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_n_in") + F.col("_first_flag")).over(
                    w_day.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*by, "_bucket", "_prev_bmax", "_first_flag", "_offset")
    )

    out = rows.join(days, [*by, "_bucket"], "inner")
    first_in_day = F.col("_prev_in").isNull()
    return (
        out.withColumn("prev_ts", F.when(first_in_day, F.col("_prev_bmax")).otherwise(F.col("_prev_in")))
        .withColumn(
            "tied",
            F.coalesce(F.col("_prev_in") == F.col(ts), F.lit(False))
            | F.coalesce(F.col("_next_in") == F.col(ts), F.lit(False)),
        )
        .withColumn(
            "opens_session",
            F.when(first_in_day, F.col("_first_flag") == 1).otherwise(F.col("_f_in") == 1),
        )
        .withColumn("session_no", (F.col("_offset") + F.col("_first_flag") + F.col("_run_in")).cast("long"))
        .drop("_bucket", "_prev_in", "_next_in", "_f_in", "_run_in", "_prev_bmax", "_first_flag", "_offset")
    )


def session_numbers(df: DataFrame, by: Sequence[str], ts: str, gap_minutes: float = 30.0) -> DataFrame:
    """Add ``session_no`` as :func:`gaps_and_sessions` does, in one scan of ``df``: for entities
    with few events each, such as the users of one processing date."""
    ordered = Window.partitionBy(*by).orderBy(ts)
    opens = F.col("_prev").isNull() | (minutes_between("_prev", ts) > F.lit(float(gap_minutes)))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_prev", F.lag(ts).over(ordered)).withColumn("session_no", F.count_if(opens).over(so_far)).drop("_prev")


def session_rollup(
    df: DataFrame,
    by: Sequence[str],
    ts: str,
    seconds: str,
    gap_minutes: float = 30.0,
) -> DataFrame:
    """One row per session: ``by`` columns, session_start, session_end (the
    last event's start), plays and seconds_listened."""
    numbered = gaps_and_sessions(df.select(*by, ts, seconds), by, ts, gap_minutes)
    return numbered.groupBy(*by, "session_no").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.sum(seconds).cast("long").alias("seconds_listened"),
    ).drop("session_no")
