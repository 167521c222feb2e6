"""Row accounting for the cleaners: quarantine counts and per-date balances
of rows in, kept, rejected and removed as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_TABLES = ("play_history", "payments", "likes", "follows", "ad_impressions")


def rejected_row_counts(rejected: dict[str, DataFrame]) -> DataFrame:
    """Per table, processing date and reason: the number of quarantined input
    rows (repeats counted each time).  ``rejected`` maps table names to their
    cleaner's rejected rows."""
    parts = [
        df.groupBy(F.lit(t).alias("table_name"), "batch_date", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))
        for t, df in rejected.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_audit(raw: dict[str, DataFrame], clean: dict[str, DataFrame], rejected: dict[str, DataFrame],
              by: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """Per table (and ``by`` columns): rows_in, rows_out, rows_error and
    rows_duplicate = in - out - error.  The three counts come from one union
    of tagged partial counts and one aggregate, with no joins."""
    parts = []
    for t in raw:
        for kind, df in (("in", raw[t]), ("out", clean[t]), ("err", rejected[t])):
            parts.append(
                df.groupBy(F.lit(t).alias("table_name"), *by).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_kind", F.lit(kind))
            )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    agg = u.groupBy("table_name", *by).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_kind") == k, F.col("_n"))), F.lit(0)).cast("long").alias(name)
            for k, name in (("in", "rows_in"), ("out", "rows_out"), ("err", "rows_error"))
        ]
    )
    agg = agg.where(F.col("rows_in") > 0)
    return agg.withColumn("rows_duplicate", F.col("rows_in") - F.col("rows_out") - F.col("rows_error"))
