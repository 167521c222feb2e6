"""Results do not depend on the session time zone: times are wall-clock
values (TIMESTAMP_NTZ) and gaps are measured without zone conversion."""

from __future__ import annotations

import datetime as dt

from compare import diff
from folders import data_dir
from encore import jobs
from encore.functions.time import hour_start
from encore.operators.sessions import gaps_and_sessions


def test_gaps_ignore_daylight_saving(spark):
    # Made-up plays either side of the 2025-03-09 spring-forward in New York.
    rows = [(1, dt.datetime(2025, 3, 9, 1, 50)), (1, dt.datetime(2025, 3, 9, 2, 20)), (1, dt.datetime(2025, 3, 9, 3, 10))]
    df = spark.createDataFrame(rows, "user_id long, played_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted((r.played_at, r.session_no) for r in gaps_and_sessions(df, ["user_id"], "played_at").collect())
        hours = [r[0].hour for r in df.select(hour_start("played_at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [n for _, n in got] == [1, 1, 2]
    assert hours == [1, 2, 3]


def test_cleaning_same_in_any_zone(spark):
    folder = data_dir("sf0.001")
    utc = jobs.clean_play_history(spark, folder).toPandas()
    songs = jobs.clean_songs(spark, folder).toPandas()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert diff(utc, jobs.clean_play_history(spark, folder).toPandas()) is None
        assert diff(songs, jobs.clean_songs(spark, folder).toPandas()) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
