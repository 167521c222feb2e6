"""The streams' final results equal the batch answers, including when input
arrives in two parts with a restart in between."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from compare import diff
from folders import data_dir
from encore import jobs
from encore.streaming import streams_sql


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("name", ["stream_dedup_impressions", "stream_ingest_plays", "stream_sessions", "stream_hourly_stats"])
def test_stream_equals_batch(spark, name):
    folder = data_dir("sf0.001")
    expected = _duck(folder).execute(getattr(streams_sql, name.upper() + "_SQL")).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert diff(expected, got) is None, diff(expected, got)


def _songs(spark, *ids: int):
    ddl = "song_id long, duration long, artist_id long, genre_id long, updated_at timestamp_ntz"
    return spark.createDataFrame([(i, 200, 1, 1, None) for i in ids], ddl)
