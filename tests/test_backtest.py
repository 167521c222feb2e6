"""The backtest of recommendations over made-up plays."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from encore import jobs


def test_plays_are_built_once(spark, monkeypatch, tmp_path):
    """The backtest reads plays six times; their cleaning must not be repeated with each."""
    first = dt.datetime(2025, 1, 1, 12)
    # Song 2 is played by user 2 before the last 30 days, and by user 1 within them.
    rows = [(1, 1, 5, 50, first), (2, 2, 5, 50, first), (1, 2, 5, 50, first + dt.timedelta(days=60))]
    source = str(tmp_path / "plays")
    spark.createDataFrame(rows, "user_id bigint, song_id bigint, genre_id bigint, genre_key bigint, played_at timestamp_ntz").write.parquet(source)
    tables = {
        "songs": spark.createDataFrame([(1, 5), (2, 5)], "song_id bigint, genre_id bigint"),
        "genres": spark.createDataFrame([(5,)], "genre_id bigint"),
    }
    users = spark.createDataFrame([(1, True), (2, True)], "user_id bigint, is_current boolean")
    warehouse = SimpleNamespace(fact_plays=spark.read.parquet(source), dim_user=users, clean=tables.get)
    monkeypatch.setattr(jobs, "Warehouse", lambda *folder: warehouse)
    found = jobs.recommendation_backtest(spark, "made up")
    assert not [file for file in found.inputFiles() if source in file]
    assert {(r["method"], r["rank"], r["users"], r["hits"]) for r in found.collect()} == {("genre", 1, 1, 1), ("popular", 1, 1, 1)}
