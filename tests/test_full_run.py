"""A full run: its row totals, a restart after every stage, and no stale dates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from folders import data_dir

from encore.plans import stages
from encore.schemas import CATALOG_TABLES, EVENT_TABLES
from encore.sources import lake, snapshots
from encore.sources.tables import read_raw


def _totals(rows):
    return {r["stage"]: (r["rows_in"], r["rows_out"], r["rows_error"]) for r in rows.collect()}


def test_run_stopped_after_any_write_ends_like_an_unbroken_one(spark, tmp_path, monkeypatch):
    sources = {t: read_raw(spark, data_dir("sf0.001"), t) for t in (*EVENT_TABLES, *CATALOG_TABLES)}
    whole = _totals(stages.run_etl(spark, sources, str(tmp_path / "whole")))
    assert set(whole) == set(stages.STAGE_ORDER)
    landed, kept, rejected = whole["silver"]
    assert whole["extract"] == (landed, landed, 0) and kept + rejected <= landed

    def stop(*_args, **_kwargs):
        raise InterruptedError

    root = str(tmp_path / "broken")
    with monkeypatch.context() as patch:  # landed, but not recorded as such
        patch.setattr(stages, "_record_stage", stop)
        with pytest.raises(InterruptedError):
            stages.run_etl(spark, sources, root)
    for stage in ("bronze_to_silver", "silver_to_gold", "load_warehouse", "refresh_marts"):
        with monkeypatch.context() as patch:
            patch.setattr(stages, stage, stop)
            with pytest.raises(InterruptedError):
                stages.run_etl(spark, sources, root)
    with monkeypatch.context() as patch:  # everything is done but the mark
        patch.setattr(lake, "commit_mark", stop)
        with pytest.raises(InterruptedError):
            stages.run_etl(spark, sources, root)
    assert _totals(stages.run_etl(spark, sources, root)) == whole


def test_replaced_table_keeps_no_rows_of_a_date_that_lost_them_all(spark, tmp_path):
    target = os.path.join(tmp_path, "likes")
    rows = spark.sql("select id, date'2025-01-01' + id * 20 as batch_date from values (0), (1), (2) as t(id)")
    assert snapshots.replace(rows, target, "batch_date") == 3
    assert snapshots.replace(rows.where("id != 1"), target, "batch_date") == 2
    assert [r["id"] for r in snapshots.read(spark, target, [dt.date(2025, 1, 21), dt.date(2025, 2, 10)]).collect()] == [2]
    assert snapshots.replace(rows.where("id < 0"), target, "batch_date") == 0
    assert snapshots.read(spark, target).count() == 0
