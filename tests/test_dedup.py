"""One row per key, whatever the order and number of its copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.operators.dedup import keep_first
from encore.sources import snapshots


def test_rows_are_dealt_by_key_before_they_are_sorted(spark):
    rows = spark.range(1000).select((F.col("id") % 10).alias("k"), F.col("id").cast("string").alias("v"))
    best = keep_first(rows, ["k"])
    plan = best._jdf.queryExecution().sparkPlan().toString() + best._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange"):]
    assert "Sort" not in below
    assert {r.k: r.v for r in best.collect()} == {k: min(str(n) for n in range(k, 1000, 10)) for k in range(10)}


def test_keys_may_be_expressions_and_null(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 6), (None, 2, 4), (3, 1, 9), (3, 2, 8)], "id long, user long, v long")
    fallback = F.when(F.col("id").isNull(), F.struct("user"))
    best = keep_first(rows, ["id", fallback], ("v",))
    assert sorted((r.id or 0, r.user, r.v) for r in best.collect()) == [(0, 1, 5), (0, 2, 4), (3, 2, 8)]


def test_rows_kept_in_ranges_are_stored_without_another_shuffle(spark, tmp_path):
    copies = spark.range(4000).select(
        F.expr("date'2024-01-15' + cast(id % 200 as int)").alias("batch_date"), (F.col("id") % 1000).alias("k"), F.col("id").alias("v")
    )
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        best = keep_first(copies, ["batch_date", "k"], in_ranges=True)
        tasks = best.groupBy(F.spark_partition_id()).agg(F.min("batch_date"), F.max("batch_date")).orderBy("min(batch_date)").collect()
        assert len(tasks) > 3 and all(a[2] <= b[1] for a, b in zip(tasks, tasks[1:]))
        assert snapshots.replace(best, str(tmp_path), "batch_date", dealt=True) == 1000
    finally:
        spark.conf.unset(name)
    # A month lies in the few tasks that hold its dates, not in all of them.
    files = list(tmp_path.glob("*/batch_month=*/*.parquet"))
    assert len(files) <= len(tasks) + 7
    stored = snapshots.read(spark, str(tmp_path))
    assert {(r.batch_date, r.k, r.v) for r in stored.collect()} == {(r.batch_date, r.k, r.v) for r in keep_first(copies, ["batch_date", "k"]).collect()}
