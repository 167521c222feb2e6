"""Cumulative silver tables kept by key across processing dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.operators.dedup import keep_first

USER_COLUMNS = (
    "user_id", "email", "display_name", "role", "plan", "is_active", "created_at", "updated_at",
    "last_login_at", "batch_date",
)


def merge_user_snapshots(clean_users: DataFrame) -> DataFrame:
    """The silver user table after upserting each cleaned snapshot in date
    order: one row per user, from the latest snapshot that contains it.

    Applying upserts in order leaves each user with its last snapshot's row,
    so the result is one ordered de-duplication over all snapshots rather than
    a chain of joins; :func:`encore.operators.upsert_by_key` applies a single
    new snapshot to a stored table."""
    return keep_first(clean_users.select(*USER_COLUMNS), ["user_id"], ("-batch_date",))


def accumulate_likes(clean_likes: DataFrame) -> DataFrame:
    """The cumulative like table after inserting each date's likes where the
    (user, song) pair is absent: the pair's row from its earliest date.
    :func:`encore.operators.insert_new_members` applies one new date."""
    rows = clean_likes.select("user_id", "song_id", "like_id", "liked_at", "batch_date")
    return keep_first(rows, ["user_id", "song_id"], ("batch_date",))
