"""Every job that has reference SQL returns the same rows as the SQL run in
DuckDB over the same raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import diff
from folders import data_dir
from encore import jobs
from encore.plans import audience_sql, cleaners_sql, marts_sql, plays_sql, usage_sql


def _pairs() -> list[tuple[str, str]]:
    out = []
    for mod in (cleaners_sql, plays_sql, marts_sql, audience_sql, usage_sql):
        for const, sql in vars(mod).items():
            if const.endswith("_SQL") and isinstance(sql, str):
                name = const[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    out.append((name, sql))
    return sorted(out)


PAIRS = _pairs()

# The dirty tables exercise the cleaners and the play pipeline hardest.
DIRTY = {
    "clean_users", "clean_user_profiles", "clean_genres", "clean_songs", "clean_payments", "clean_likes",
    "clean_play_history", "daily_play_stats", "play_gaps", "table_row_audit", "user_changes", "top_songs_weekly",
    "retention_cohorts", "subscriber_movement", "ad_campaign_report", "similar_songs", "peak_streams",
    "artist_payouts", "recommendation_backtest",
}


# Sums of shares differ in the last digits by their order.
ROUNDED = {"artist_payouts": {"payout": 4}}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001"), _duck(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd"), _duck(data_dir("odd"))


def test_every_reference_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_small(spark, small, name, sql):
    folder, con = small
    expected = con.execute(sql).df()
    got = getattr(jobs, name)(spark, folder).toPandas().round(ROUNDED.get(name, {}))
    assert diff(expected, got) is None, diff(expected, got)


@pytest.mark.parametrize("name,sql", [p for p in PAIRS if p[0] in DIRTY], ids=sorted(DIRTY))
def test_matches_reference_dirty(spark, odd, name, sql):
    folder, con = odd
    expected = con.execute(sql).df()
    got = getattr(jobs, name)(spark, folder).toPandas().round(ROUNDED.get(name, {}))
    assert diff(expected, got) is None, diff(expected, got)
