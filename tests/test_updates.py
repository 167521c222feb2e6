"""Updates that touch some processing dates: they equal a load of everything, repeat
without effect, and leave the other dates alone.  All rows built here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from encore.schemas import CATALOG_TABLES, EVENT_TABLES
from encore.sources import lake, snapshots

START, CUT, END = dt.datetime(2000, 1, 1), dt.datetime(2025, 12, 1), dt.datetime(2027, 1, 1)


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def _held(spark, root):
    """What some tables of each layer hold."""
    tables = ("silver/play_history", "silver/_rejected/likes", "gold/hourly_stats", "warehouse/dim_user", "warehouse/fact_plays")
    return {t: _rows(snapshots.read(spark, lake.path(root, t))) for t in tables}


def _dated(spark, values):
    return spark.sql(f"select id, date'2025-01-01' + id * 20 as batch_date from values {values} as t(id)")


def _ids(spark, target):
    return sorted(r["id"] for r in snapshots.read(spark, target).collect())


def test_an_update_that_stops_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    target, first = str(tmp_path / "t"), [dt.date(2025, 1, 1)]
    snapshots.replace(_dated(spark, "(0), (1), (2)"), target, "batch_date")

    def stop(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "_record", stop)
        with pytest.raises(InterruptedError):
            snapshots.replace_days(_dated(spark, "(0), (0)"), target, first, "a")
    assert _ids(spark, target) == [0, 1, 2]
    assert snapshots.replace_days(_dated(spark, "(0), (0)"), target, first, "a") == 2
    assert _ids(spark, target) == [0, 0, 1, 2]
    assert snapshots.replace_days(_dated(spark, "(0)").where("false"), target, first, "b") == 0
    assert _ids(spark, target) == [1, 2]
    snapshots.replace_days(_dated(spark, "(0), (0)"), target, first, "a")  # an old update, repeated
    assert _ids(spark, target) == [1, 2]
    with pytest.raises(ValueError):
        snapshots.take_back(spark, target, "a")
    assert snapshots.take_back(spark, target, "b") == (2, 4) and _ids(spark, target) == [0, 0, 1, 2]
