"""Plays are joined to their songs once, and sessions numbered in one scan.  The plays are made up."""

from __future__ import annotations

import datetime as dt
import random

from encore.operators.sessions import gaps_and_sessions, session_numbers
from encore.plans import plays
from encore.schemas import raw_schema
from encore.sources.scratch import stored

START = dt.datetime(2025, 3, 1, 20)


def test_sessions_in_one_scan_are_numbered_alike(spark):
    draw = random.Random(3)
    minutes = [0, 30, 60, 60, 91, *(draw.randint(0, 5000) for _ in range(300))]
    rows = [(draw.randint(1, 3), START + dt.timedelta(minutes=m)) for m in minutes]
    df = spark.createDataFrame(rows, "user_id bigint, played_at timestamp_ntz")
    one = session_numbers(df, ["user_id"], "played_at").select("user_id", "played_at", "session_no")
    two = gaps_and_sessions(df, ["user_id"], "played_at").select("user_id", "played_at", "session_no")
    assert one.schema["session_no"].dataType == two.schema["session_no"].dataType
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_stored_plays_serve_clean_and_rejected_rows(spark, tmp_path):
    schema, source = raw_schema("play_history"), str(tmp_path / "plays")
    play = {"user_id": 1, "played_at": START, "duration_played": 50, "run_id": 1, "batch_date": START.date()}
    rows = [play | {"play_id": 1, "song_id": 1}, play | {"play_id": 2, "song_id": 9}]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(source)
    songs = spark.createDataFrame([(1, 100, 1, 1, START)], "song_id bigint, duration bigint, artist_id bigint, genre_id bigint, updated_at timestamp_ntz")
    raw = spark.read.schema(schema).parquet(source)
    clean, rejected = plays.clean_play_history(raw, songs, store=lambda joined: stored(joined, "plays"))
    assert not [file for df in (clean, rejected) for file in df.inputFiles() if source in file]
    assert [(r["play_id"], r["session_id"]) for r in clean.collect()] == [(1, "u1_20250301_s1")]
    assert [(r["play_id"], r["reject_reason"]) for r in rejected.collect()] == [(2, "unknown_song")]
