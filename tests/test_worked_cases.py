"""Hand-worked boundary cases for the cleaners, the play pipeline, gold, the
user dimension and the fact loads.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.plans import cleaners, plays, warehouse
from encore.plans.marts import _half_up_money, user_preferences
from encore.schemas import raw_schema

T = dt.datetime
D = dt.date


def _raw(spark, table, rows):
    schema = raw_schema(table)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def worked_plays(spark):
    songs = _raw(spark, "songs", [
        dict(song_id=1, duration=200, artist_id=10, genre_id=5, title="a", file_url="u"),
        dict(song_id=2, duration=100, artist_id=11, genre_id=None, title="b", file_url="u"),
        dict(song_id=3, duration=0, artist_id=12, genre_id=5, title="c", file_url="u"),
    ])
    day = D(2026, 4, 22)
    rows = [
        (1, 1, 1, T(2026, 4, 21, 10, 0), 160),
        (1, 1, 1, T(2026, 4, 21, 10, 0), 160),
        (2, 1, 1, T(2026, 4, 21, 10, 30), 60),
        (3, 1, 2, T(2026, 4, 21, 11, 0, 1), 150),
        (4, 2, 1, T(2026, 4, 22, 0, 10), 20),
        (5, 2, 99, T(2026, 4, 21, 12, 0), 50),
        (6, 2, 3, T(2026, 4, 21, 12, 5), 50),
        (7, 0, 1, T(2026, 4, 21, 12, 10), 50),
        (8, 2, 1, T(2026, 4, 21, 12, 15), -1),
    ]
    ph = _raw(spark, "play_history", [
        dict(play_id=p, user_id=u, song_id=s, played_at=t, duration_played=d, source=" Home ", device_type=None,
             run_id=1, batch_date=day)
        for p, u, s, t, d in rows
    ])
    clean, rejected = plays.clean_play_history(ph, songs)
    return clean, rejected


def test_plays_balance(worked_plays):
    clean, rejected = worked_plays
    assert clean.count() == 4
    assert rejected.count() == 4
    reasons = {r.play_id: r.reject_reason for r in rejected.collect()}
    assert reasons == {5: "unknown_song", 6: "unknown_song", 7: "invalid", 8: "invalid"}


def test_plays_derived_columns(worked_plays):
    clean, _ = worked_plays
    got = {r.play_id: r for r in clean.collect()}
    assert got[1].completion_rate == 0.8 and got[1].is_completed and not got[1].is_skipped
    assert got[1].session_id == "u1_20260421_s1"
    assert got[2].completion_rate == 0.3 and got[2].is_skipped
    assert got[2].session_id == "u1_20260421_s1"  # a gap of exactly 30 minutes stays in the session
    assert got[3].completion_rate == 1.0 and got[3].session_id == "u1_20260421_s2"
    assert got[4].completion_rate == 0.1 and got[4].session_id == "u2_20260421_s1"
    assert got[1].day_of_week == 1 and got[1].hour_of_day == 10
    assert got[1].source == "home" and got[1].device_type == "web"


def test_completion_rounds_half_even(spark):
    songs = _raw(spark, "songs", [dict(song_id=1, duration=160, artist_id=1, title="a", file_url="u")])
    ph = _raw(spark, "play_history", [dict(play_id=1, user_id=1, song_id=1, played_at=T(2025, 1, 1), duration_played=5,
                                           run_id=1, batch_date=D(2025, 1, 2))])
    clean, _ = plays.clean_play_history(ph, songs)
    assert clean.first().completion_rate == 0.0312


def test_users_email_and_latest(spark):
    users = _raw(spark, "users", [
        dict(user_id=1, email=" A@X.com ", display_name="a", updated_at=None, batch_date=D(2025, 3, 31), password_hash="x"),
        dict(user_id=1, email=" A@X.com ", display_name="a", updated_at=T(2025, 1, 1), batch_date=D(2025, 3, 31), password_hash="x"),
        dict(user_id=2, email="a@x.com", display_name="b", updated_at=T(2025, 2, 1), batch_date=D(2025, 3, 31), password_hash="x"),
    ])
    clean, rejected = cleaners.clean(users, "users")
    rows = clean.collect()
    assert [(r.user_id, r.updated_at, r.email) for r in rows] == [(1, T(2025, 1, 1), "a@x.com")]
    assert "password_hash" not in clean.columns and "password_hash" not in rejected.columns


def test_profiles_keep_lowest_profile(spark):
    profiles = _raw(spark, "user_profiles", [
        dict(profile_id=1, user_id=5, updated_at=T(2025, 1, 1), country="viet nam", batch_date=D(2025, 3, 31)),
        dict(profile_id=2, user_id=5, updated_at=T(2025, 2, 1), country="USA", batch_date=D(2025, 3, 31)),
    ])
    rows = cleaners.clean(profiles, "user_profiles")[0].collect()
    assert [(r.profile_id, r.country) for r in rows] == [(1, "Viet Nam")]


def test_genres_title_case_and_names(spark):
    genres = _raw(spark, "genres", [
        dict(id=1, name=" hip-hop "), dict(id=2, name="HIP-HOP"), dict(id=3, name="r&b"), dict(id=4, name="　 "),
    ])
    clean, rejected = cleaners.clean(genres, "genres")
    assert sorted((r.genre_id, r.name) for r in clean.collect()) == [(1, "Hip-Hop"), (3, "R&B")]
    assert [r.id for r in rejected.collect()] == [4]


def test_payments_rules(spark):
    base = dict(user_id=1, plan="premium_30days", duration_days=30, paid_at=T(2025, 1, 1), batch_date=D(2025, 1, 2))
    payments = _raw(spark, "payments", [
        {**base, "payment_id": 1, "amount": "0"},
        {**base, "payment_id": 2, "amount": "-1"},
        {**base, "payment_id": 3, "amount": "5", "duration_days": 0},
        {**base, "payment_id": 4, "amount": " 59000.0 ", "currency": "  "},
        {**base, "payment_id": 5, "amount": "abc"},
        {**base, "payment_id": 6, "amount": "2.995"},
    ])
    clean = {r.payment_id: r for r in cleaners.clean(payments, "payments")[0].collect()}
    assert sorted(clean) == [1, 4, 6]
    assert clean[4].currency == "VND" and clean[4].amount == Decimal("59000.00")
    assert clean[6].amount == Decimal("3.00")


def test_likes_pass_order(spark):
    likes = _raw(spark, "likes", [
        dict(like_id=1, user_id=1, song_id=1, liked_at=T(2025, 1, 1, 9), batch_date=D(2025, 1, 2)),
        dict(like_id=1, user_id=1, song_id=2, liked_at=T(2025, 1, 1, 8), batch_date=D(2025, 1, 2)),
        dict(like_id=2, user_id=1, song_id=2, liked_at=T(2025, 1, 1, 10), batch_date=D(2025, 1, 2)),
    ])
    rows = cleaners.clean(likes, "likes")[0].collect()
    assert sorted((r.like_id, r.song_id) for r in rows) == [(1, 1), (2, 2)]


def _snapshot(spark, rows):
    return spark.createDataFrame(
        rows,
        "batch_date date, user_id long, email string, display_name string, role string, plan string, "
        "is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz, last_login_at timestamp_ntz",
    )


def test_user_history(spark):
    d1, d2 = D(2026, 3, 31), D(2026, 4, 21)
    c = T(2025, 1, 1)
    users = _snapshot(spark, [
        (d1, 1, "a@x", "a", "user", "free", True, c, None, None),
        (d1, 2, "b@x", "b", "user", "free", True, c, None, None),
        (d1, 3, "c@x", "c", "user", "free", True, c, None, None),
        (d1, 5, "e@x", "e", "user", "free", True, c, None, None),
        (d2, 1, "a@x", "a", "user", "premium", True, c, None, None),
        (d2, 2, "new@x", "b", "user", "free", True, c, None, None),
        (d2, 3, "c@x", "c", "user", "free", True, c, None, None),
        (d2, 4, "d@x", "d", "user", "free", True, c, None, None),
    ])
    profiles = spark.createDataFrame([], "batch_date date, user_id long, country string, gender string")
    dim = warehouse.dim_user_scd2(users, profiles)
    rows = sorted((r.user_id, r.effective_date, r.expiry_date, r.is_current, r.plan) for r in dim.collect())
    assert rows == [
        (1, d1, D(2026, 4, 20), False, "free"),
        (1, d2, None, True, "premium"),
        (2, d1, None, True, "free"),
        (3, d1, None, True, "free"),
        (4, d2, None, True, "free"),
        (5, d1, None, True, "free"),
    ]
    # Applying the second snapshot to the first one's dimension gives the same history.
    first = warehouse.dim_user_scd2(users.where(F.col("batch_date") == d1), profiles)
    snap2 = warehouse.user_snapshots(users.where(F.col("batch_date") == d2), profiles)
    step = warehouse.apply_user_snapshot(first, snap2, d2)
    assert sorted((r.user_id, r.effective_date, r.expiry_date, r.is_current, r.plan) for r in step.collect()) == rows


def _members(dim, key, natural):
    """The members by natural key, without the surrogate keys, which must be unique."""
    rows = [r.asDict() for r in dim.collect()]
    assert len({r.pop(key) for r in rows}) == len(rows)
    return {r.pop(natural): r for r in rows}


def test_catalog_dimensions(spark):
    genres = spark.createDataFrame([(5, "Rock"), (6, "Pop")], "genre_id long, name string")
    artists = spark.createDataFrame([(10, "Ann", "DE", None), (11, "Bo", None, False)], "artist_id long, name string, country string, is_active boolean")
    ads = spark.createDataFrame([(1, "Buy", "Shop", 30)], "ad_id long, title string, sponsor string, duration long")
    albums = spark.createDataFrame([(7, "First")], "album_id long, title string")
    songs = spark.createDataFrame(
        [(1, "a", 10, 7, 5, 200, "calm", "de", D(2020, 1, 1), True), (2, "b", 99, None, 98, 100, None, None, None, False)],
        "song_id long, title string, artist_id long, album_id long, genre_id long, duration long, mood string, language string, release_date date, is_active boolean",
    )
    assert _members(warehouse.dim_genre(genres), "genre_key", "genre_id") == {5: {"name": "Rock"}, 6: {"name": "Pop"}}
    assert _members(warehouse.dim_artist(artists), "artist_key", "artist_id") == {
        10: {"name": "Ann", "country": "DE", "is_active": True}, 11: {"name": "Bo", "country": None, "is_active": False}}
    assert _members(warehouse.dim_ad(ads), "ad_key", "ad_id") == {1: {"title": "Buy", "sponsor": "Shop"}}
    dim = warehouse.dim_song(songs, artists, albums, genres)
    assert _members(dim, "song_key", "song_id") == {
        1: {"title": "a", "artist_name": "Ann", "album_title": "First", "genre_name": "Rock", "duration": 200, "mood": "calm",
            "language": "de", "release_date": D(2020, 1, 1), "is_active": True},
        2: {"title": "b", "artist_name": None, "album_title": None, "genre_name": None, "duration": 100, "mood": None,
            "language": None, "release_date": None, "is_active": False}}
    # A member that is known already keeps its values; a new one is added.
    later = spark.createDataFrame([(5, "Renamed"), (8, "Jazz")], "genre_id long, name string")
    both = _members(warehouse.dim_genre(later, warehouse.dim_genre(genres)), "genre_key", "genre_id")
    assert both == {5: {"name": "Rock"}, 6: {"name": "Pop"}, 8: {"name": "Jazz"}}


def test_preferences_count_each_value_apart(spark):
    """Ties go to the lowest number, not to the first in text order; a user whose
    plays have no genre still has the other values."""
    plays_ = spark.createDataFrame(
        [(1, 10, 3, 9, 100), (1, 9, 3, 10, 100), (1, None, 4, 10, 200), (2, None, 4, 0, 300)],
        "user_id long, genre_id long, artist_id long, hour_of_day int, song_key long",
    )
    songs = spark.createDataFrame([(100, "calm"), (200, "angry")], "song_key long, mood string")
    rows = {r.user_id: tuple(r)[1:] for r in user_preferences(plays_, songs).collect()}
    assert rows == {1: (9, 3, "calm", 10), 2: (None, 4, None, 0)}


def test_fact_plays_optional_genre(spark):
    plays_df = spark.createDataFrame(
        [(D(2025, 1, 2), 1, 1, 1, T(2025, 1, 1), 30, True, False, "home", "web", 10, 99, 100, 0.3, 0, 2, None),
         (D(2025, 1, 2), 2, 1, 1, T(2025, 1, 1, 1), 30, True, False, "home", "web", 77, 5, 100, 0.3, 1, 2, None)],
        "batch_date date, play_id long, user_id long, song_id long, played_at timestamp_ntz, duration_played long, "
        "is_completed boolean, is_skipped boolean, source string, device_type string, artist_id long, genre_id long, "
        "duration long, completion_rate double, hour_of_day int, day_of_week int, session_id string",
    )
    dim_user = spark.createDataFrame([(1, 100, True)], "user_id long, user_key long, is_current boolean")
    dim_song = spark.createDataFrame([(1, 200)], "song_id long, song_key long")
    dim_artist = spark.createDataFrame([(10, 300)], "artist_id long, artist_key long")
    dim_genre = spark.createDataFrame([(5, 400)], "genre_id long, genre_key long")
    facts, unmatched = warehouse.fact_plays(plays_df, dim_user, dim_song, dim_artist, dim_genre)
    assert [(r.play_id, r.genre_key) for r in facts.collect()] == [(1, None)]
    assert [(r.play_id, r.missing_key) for r in unmatched.collect()] == [(2, "artist")]
    again = warehouse.append_new_facts(facts, facts, "fact_plays")
    assert again.count() == 1


def test_revenue_per_payer_is_exact_for_very_many_payers(spark):
    pairs = [(99_999_999_999_999_949, 99_999_999), (10**17 + 5, 200_000_003), (5, 2), (0, 3)]
    rows = spark.createDataFrame(pairs, "cents bigint, payers bigint").select("cents", "payers", _half_up_money(F.col("cents"), F.col("payers")).alias("each"))
    assert all(int(r["each"] * 100) == (2 * r["cents"] + r["payers"]) // (2 * r["payers"]) for r in rows.collect())
