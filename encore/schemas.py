"""Declared schemas of the raw (landed) tables and of the silver tables.

Raw tables are read with these schemas rather than inferred ones, so a landed
batch with a missing column still yields the same typed columns (as NULLs).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Event tables carry the landing columns run_id and batch_date.
EVENT_TABLES = ("play_history", "payments", "likes", "follows", "ad_impressions")

# Catalog tables arrive as full snapshots.
CATALOG_TABLES = ("users", "user_profiles", "songs", "artists", "albums", "genres", "ads")

# Catalogs that the service also keeps but that are optional inputs here.
EXTRA_TABLES = ("song_genres", "playlists", "playlist_songs", "subscriptions")

# Event time column of each event table, the extraction cursor.
EVENT_TIME = {
    "play_history": "played_at",
    "payments": "paid_at",
    "likes": "liked_at",
    "follows": "followed_at",
    "ad_impressions": "shown_at",
}

RAW_DDL = {
    "play_history": (
        "play_id bigint, user_id bigint, song_id bigint, played_at timestamp_ntz, duration_played bigint, "
        "is_completed boolean, is_skipped boolean, source string, device_type string, run_id bigint, "
        "batch_date date"
    ),
    "payments": (
        "payment_id bigint, user_id bigint, amount string, currency string, plan string, duration_days bigint, "
        "status string, paid_at timestamp_ntz, note string, run_id bigint, batch_date date"
    ),
    "likes": "like_id bigint, user_id bigint, song_id bigint, liked_at timestamp_ntz, run_id bigint, batch_date date",
    "follows": (
        "follow_id bigint, user_id bigint, artist_id bigint, followed_at timestamp_ntz, run_id bigint, batch_date date"
    ),
    "ad_impressions": (
        "impression_id bigint, ad_id bigint, user_id bigint, shown_at timestamp_ntz, is_clicked boolean, "
        "run_id bigint, batch_date date"
    ),
    "songs": (
        "song_id bigint, title string, artist_id bigint, album_id bigint, genre_id bigint, duration bigint, "
        "file_url string, cover_url string, lyrics string, play_count bigint, like_count bigint, mood string, "
        "language string, is_active boolean, release_date date, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "artists": (
        "artist_id bigint, name string, bio string, image_url string, country string, is_active boolean, "
        "follower_count bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "albums": (
        "album_id bigint, title string, artist_id bigint, cover_url string, release_date date, total_tracks bigint, "
        "description string, is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "genres": "id bigint, name string, description string, created_at timestamp_ntz",
    "ads": (
        "ad_id bigint, title string, sponsor string, image_url string, target_url string, is_active boolean, "
        "start_date date, end_date date, created_at timestamp_ntz"
    ),
    "users": (
        "user_id bigint, email string, password_hash string, display_name string, role string, plan string, "
        "is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz, last_login_at timestamp_ntz, "
        "batch_date date"
    ),
    "user_profiles": (
        "profile_id bigint, user_id bigint, avatar_url string, bio string, country string, date_of_birth date, "
        "gender string, created_at timestamp_ntz, updated_at timestamp_ntz, batch_date date"
    ),
    "song_genres": "song_id bigint, genre_id bigint",
    "playlists": (
        "playlist_id bigint, user_id bigint, name string, description string, cover_url string, is_public boolean, "
        "total_songs bigint, total_duration bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "playlist_songs": "id bigint, playlist_id bigint, song_id bigint, position bigint, added_at timestamp_ntz",
    "subscriptions": (
        "subscription_id bigint, user_id bigint, plan string, start_date timestamp_ntz, end_date timestamp_ntz, "
        "status string, created_at timestamp_ntz"
    ),
}


def raw_schema(table: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType.fromDDL(RAW_DDL[table])


# Secret columns that must never reach any output, quarantine included.
SECRET_COLUMNS = {"users": ("password_hash",)}
