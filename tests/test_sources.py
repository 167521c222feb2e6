"""Round trips of the sources and sinks, in fresh folders.  Rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import diff
from folders import data_dir
from encore.schemas import raw_schema
from encore.sources import lake
from encore.sources.tables import read_raw


def test_json_landing_round_trip(spark):
    plays = read_raw(spark, data_dir("sf0.001"), "play_history")
    folder = tempfile.mkdtemp(prefix="encore-json-")
    lake.write_landed_json(plays, os.path.join(folder, "plays"))
    back = lake.read_landed_json(spark, os.path.join(folder, "plays"), "play_history")
    assert diff(plays.toPandas(), back.toPandas()) is None


def test_json_number_parsing(spark):
    folder = tempfile.mkdtemp(prefix="encore-json-")
    p = os.path.join(folder, "likes.json")
    with open(p, "w") as fh:
        fh.write('[{"like_id": "12.0", "user_id": "1.5", "song_id": "abc", "liked_at": "2025-01-01T10:00:00", '
                 '"run_id": 3, "batch_date": "2025-01-02"}]')
    row = lake.read_landed_json(spark, p, "likes", shape="array").first()
    assert row.like_id == 12 and row.user_id is None and row.song_id is None
    assert row.liked_at == dt.datetime(2025, 1, 1, 10) and row.batch_date == dt.date(2025, 1, 2)


def test_landing_windows_add_up(spark):
    plays = read_raw(spark, data_dir("sf0.001"), "play_history")
    root = tempfile.mkdtemp(prefix="encore-lake-")
    a, b, c = dt.datetime(2000, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2026, 2, 1)
    m1 = lake.land_bronze(spark, {"play_history": plays}, root, 1, a, b).first().row_count
    m2 = lake.land_bronze(spark, {"play_history": plays}, root, 2, b, c).first().row_count
    assert m1 + m2 == lake.extract_window(plays, "played_at", a, c).count()
    window = lake.next_extract_window(spark, root, ("play_history",)).first()
    assert window.next_extract_from == c and window.next_run_id == 3
    landed = lake.read_bronze(spark, root, "play_history").drop("extract_run")
    assert landed.count() == m1 + m2


def test_window_bounds(spark):
    rows = [(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 1, 2)), (3, None)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    got = lake.extract_window(df, "ts", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)).collect()
    assert [r.id for r in got] == [2]


def test_csv_side_tables(spark):
    root = tempfile.mkdtemp(prefix="encore-csv-")
    side = spark.createDataFrame([(1, "heavy", "Viet Nam"), (2, "casual", None)], "user_id long, segment string, country string")
    lake.write_csv_table(side, os.path.join(root, "segments"))
    back = lake.read_csv_table(spark, os.path.join(root, "segments"), "user_id long, segment string, country string")
    assert diff(side.toPandas(), back.toPandas()) is None
    assert set(raw_schema("likes").fieldNames()) == set(read_raw(spark, data_dir("sf0.001"), "likes").columns)
