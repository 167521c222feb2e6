"""Laws that hold on any data: row balances, independence from partitioning,
user history shape, and the physical plan's shape."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from compare import diff
from folders import data_dir
from encore import jobs
from encore.inputs import Warehouse


def test_audit_balances(spark):
    audit = jobs.table_row_audit(spark, data_dir("odd")).collect()
    assert audit
    for r in audit:
        assert r.rows_in == r.rows_out + r.rows_error + r.rows_duplicate
        assert min(r.rows_in, r.rows_out, r.rows_error, r.rows_duplicate) >= 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.clean_play_history(spark, folder).toPandas()
        b = jobs.user_top_genres(spark, folder).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert diff(a, jobs.clean_play_history(spark, folder).toPandas()) is None
        assert diff(b, jobs.user_top_genres(spark, folder).toPandas()) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_user_history_laws(spark):
    dim = Warehouse(spark, data_dir("odd")).dim_user
    assert dim.groupBy("user_id").agg(F.count_if("is_current").alias("c")).where("c <> 1").count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlap = a.join(
        b,
        (F.col("a.user_id") == F.col("b.user_id"))
        & (F.col("a.effective_date") < F.col("b.effective_date"))
        & (F.coalesce(F.col("a.expiry_date"), F.lit("9999-12-31").cast("date")) >= F.col("b.effective_date")),
    )
    assert overlap.count() == 0
    assert dim.select("user_key").distinct().count() == dim.count()


def test_repeated_fact_load_adds_nothing(spark):
    from encore.plans import warehouse

    facts = Warehouse(spark, data_dir("sf0.001")).fact_plays
    n = facts.count()
    assert warehouse.append_new_facts(facts, facts, "fact_plays").count() == n


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_udf_in_plans(spark):
    folder = data_dir("sf0.001")
    for name in ("clean_play_history", "fact_plays", "dau_wau_mau", "song_recommendations", "play_sessions"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_are_pruned(spark):
    plan = _plan(jobs.daily_ad_stats(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("run_id" not in line for line in schemas)


def test_reports_read_no_descriptions(spark):
    plan = _plan(jobs.dau_trend(spark, data_dir("sf0.001")))
    read = " ".join(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "played_at" in read
    for column in ("lyrics", "bio", "image_url", "avatar_url", "total_tracks", "description"):
        assert column not in read, column


def test_approx_listeners_within_five_percent(spark):
    folder = data_dir("odd")
    w = Warehouse(spark, folder)
    exact = w.fact_plays.groupBy("song_id").agg(F.count_distinct("user_id").alias("exact"))
    approx = jobs.approx_song_listeners(spark, folder)
    bad = approx.join(exact, "song_id").where(F.abs(F.col("listeners_approx") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0
