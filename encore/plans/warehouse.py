"""The star schema: dimensions with surrogate keys, user history (type 2),
a calendar, and four fact tables loaded once per event.

Surrogate keys are 64-bit hashes of the natural key (for users, of the user
id and the version's effective date): the same member always gets the same
key, on any cluster and in any load order, with no global numbering pass.
:func:`assert_unique_keys` checks a dimension's keys after a load.

Dimensions other than users are insert-only: a load adds unseen natural
keys and never changes a member.  The user dimension tracks plan, role,
country and gender: a change closes the current version the day before the
snapshot and opens a new one.  Facts take the user's current version and
keep the source event id, so a repeated load adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import date_key
from encore.operators.dedup import keep_first
from encore.operators.rolling import calendar
from encore.operators.tables import insert_new_members

TRACKED = ("plan", "role", "country", "gender")

DIM_USER_COLUMNS = (
    "user_key", "user_id", "email", "display_name", "role", "plan", "country", "gender",
    "registration_date", "effective_date", "expiry_date", "is_current",
)


def surrogate_key(*cols: str | Column) -> Column:
    """A stable 64-bit key from natural key columns."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def assert_unique_keys(dim: DataFrame, key: str) -> None:
    """Raise if two members share a surrogate key (runs one aggregate)."""
    dupes = dim.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"surrogate key {key} is not unique")


def _load(existing: DataFrame | None, members: DataFrame, natural: str) -> DataFrame:
    if existing is None:
        return members
    return insert_new_members(existing, members, [natural])


def dim_genre(clean_genres: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(genre_key, genre_id, name): one member per clean genre, insert-only."""
    members = clean_genres.select(surrogate_key("genre_id").alias("genre_key"), "genre_id", "name")
    return _load(existing, members, "genre_id")


def dim_artist(clean_artists: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(artist_key, artist_id, name, country, is_active), insert-only."""
    members = clean_artists.select(
        surrogate_key("artist_id").alias("artist_key"), "artist_id", "name", "country",
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
    )
    return _load(existing, members, "artist_id")


def dim_ad(clean_ads: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(ad_key, ad_id, title, sponsor), insert-only."""
    members = clean_ads.select(surrogate_key("ad_id").alias("ad_key"), "ad_id", "title", "sponsor")
    return _load(existing, members, "ad_id")


def dim_song(
    clean_songs: DataFrame,
    clean_artists: DataFrame,
    clean_albums: DataFrame,
    clean_genres: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Songs with artist, album and genre names looked up by id (a missing
    match gives NULL and keeps the song); names, not foreign keys."""
    artists = clean_artists.select(F.col("artist_id").alias("_a"), F.col("name").alias("artist_name"))
    albums = clean_albums.select(F.col("album_id").alias("_b"), F.col("title").alias("album_title"))
    # Genres are a fixed, small list.
    genres = F.broadcast(clean_genres.select(F.col("genre_id").alias("_g"), F.col("name").alias("genre_name")))
    s = clean_songs
    joined = (
        s.join(artists, s["artist_id"] == artists["_a"], "left")
        .join(albums, s["album_id"] == albums["_b"], "left")
        .join(genres, s["genre_id"] == genres["_g"], "left")
    )
    members = joined.select(
        surrogate_key("song_id").alias("song_key"), "song_id", "title", "artist_name", "album_title",
        "genre_name", "duration", "mood", "language", "release_date", "is_active",
    )
    return _load(existing, members, "song_id")


def user_snapshots(clean_users: DataFrame, clean_profiles: DataFrame) -> DataFrame:
    """Each user snapshot with country and gender from the profile snapshot of
    the same day (NULL when the user has none)."""
    profiles = clean_profiles.select("batch_date", "user_id", "country", "gender")
    return clean_users.join(profiles, ["batch_date", "user_id"], "left")


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def _compared(snapshots: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Snapshots beside the user's previous one; whether a row is the user's
    first; and the names of its changed columns (empty for none)."""
    w = Window.partitionBy("user_id").orderBy("batch_date")
    rows = snapshots.select(
        "*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED], F.lag(F.lit(True)).over(w).alias("_seen")
    )
    changed = F.concat_ws(",", *[F.when(_differs(c, f"_prev_{c}"), F.lit(c)) for c in TRACKED])
    return rows, F.col("_seen").isNull(), changed


def user_versions(snapshots: DataFrame) -> DataFrame:
    """The snapshot rows on which a user's dimension row opens: the user's
    first snapshot and every snapshot whose tracked values differ (NULL equals
    NULL) from the user's previous snapshot.  Adds ``change_kind`` and
    ``changed_columns``.

    Applying snapshots one by one keeps the current row equal to the previous
    snapshot's tracked values, so comparing each snapshot with the user's
    previous one gives the same history in one pass; the window holds one row
    per snapshot of a user."""
    rows, first, changed = _compared(snapshots)
    return rows.where(first | (changed != "")).select(
        *snapshots.columns,
        F.when(first, "new").otherwise("changed").alias("change_kind"),
        F.when(~first, changed).alias("changed_columns"),
    )


def current_user_keys(clean_users: DataFrame, clean_profiles: DataFrame) -> DataFrame:
    """(user_id, user_key, is_current) of each user's current version, as in
    :func:`dim_user_scd2`.  Where a plan only asks whether a user exists,
    Spark drops the comparison of snapshots and the profiles altogether."""
    rows, first, changed = _compared(user_snapshots(clean_users, clean_profiles))
    opened = F.max(F.when(first | (changed != ""), F.col("batch_date")))
    return rows.groupBy("user_id").agg(opened.alias("_day")).select(
        "user_id", surrogate_key("user_id", "_day").alias("user_key"), F.lit(True).alias("is_current")
    )


def dim_user_scd2(clean_users: DataFrame, clean_profiles: DataFrame) -> DataFrame:
    """User dimension with type-2 history, from all snapshots applied in date
    order to an empty dimension.  A version expires the day before the next
    one opens; the last one is current."""
    opened = user_versions(user_snapshots(clean_users, clean_profiles))
    w = Window.partitionBy("user_id").orderBy("batch_date")
    nxt = F.lead("batch_date").over(w)
    return opened.select(
        surrogate_key("user_id", "batch_date").alias("user_key"),
        "user_id", "email", "display_name", "role", "plan", "country", "gender",
        F.col("created_at").alias("registration_date"),
        F.col("batch_date").alias("effective_date"),
        F.date_sub(nxt, 1).alias("expiry_date"),
        nxt.isNull().alias("is_current"),
    )


def apply_user_snapshot(dim: DataFrame, snapshot: DataFrame, day) -> DataFrame:
    """Apply one snapshot (user rows with tracked values) taken on ``day`` to
    an existing user dimension.  New users open a current row; users whose
    tracked values changed close their current row on ``day - 1`` and open a
    new one; others, and users missing from the snapshot, are unchanged.  A
    second change on a version's own opening day replaces that version in
    place and keeps its key, so versions never overlap."""
    day_col = F.lit(day).cast("date")
    cur = dim.where("is_current").select(
        "user_id", *[F.col(c).alias(f"_cur_{c}") for c in TRACKED], F.col("effective_date").alias("_cur_eff"),
        F.col("user_key").alias("_cur_key"),
    )
    j = snapshot.join(cur, "user_id", "left")
    any_change = F.lit(False)
    for c in TRACKED:
        any_change = any_change | _differs(c, f"_cur_{c}")
    is_new = F.col("_cur_key").isNull()
    moves = j.where(is_new | any_change)
    same_day = F.col("_cur_eff") == day_col
    opened = moves.select(
        F.when(same_day, F.col("_cur_key")).otherwise(surrogate_key(F.col("user_id"), day_col)).alias("user_key"),
        "user_id", "email", "display_name", "role", "plan", "country", "gender",
        F.col("created_at").alias("registration_date"),
        F.when(same_day, F.col("_cur_eff")).otherwise(day_col).alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )
    touched = moves.select("user_id").withColumn("_touched", F.lit(True))
    marked = dim.join(touched, "user_id", "left")
    hit = F.coalesce(F.col("_touched"), F.lit(False)) & F.col("is_current")
    kept = marked.where(~(hit & (F.col("effective_date") == day_col))).select(
        *[
            F.when(hit, F.date_sub(day_col, 1)).otherwise(F.col("expiry_date")).alias("expiry_date")
            if c == "expiry_date"
            else (F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current") if c == "is_current" else F.col(c))
            for c in DIM_USER_COLUMNS
        ]
    )
    return kept.unionByName(opened.select(*DIM_USER_COLUMNS))


EVENT_TIMES = {
    "play_history": "played_at",
    "payments": "paid_at",
    "likes": "liked_at",
    "follows": "followed_at",
    "ad_impressions": "shown_at",
}


def dim_date(clean_events: dict[str, DataFrame]) -> DataFrame:
    """Every day from the earliest to the latest event day of the clean event
    tables, with date_key yyyyMMdd.  One row per calendar day."""
    days = None
    for table, ts in EVENT_TIMES.items():
        if table not in clean_events:
            continue
        b = clean_events[table].agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
        days = b if days is None else days.unionByName(b)
    bounds = days.agg(F.to_date(F.min("_lo")).alias("_lo"), F.to_date(F.max("_hi")).alias("_hi"))
    cal = calendar(bounds, "_lo", "_hi", "full_date")
    return cal.select(date_key("full_date").alias("date_key"), "full_date")


# Facts -------------------------------------------------------------------------

def once_per_event(clean: DataFrame, identity: Sequence[str | Column]) -> DataFrame:
    """Each event once over all processing dates: the row of its earliest
    batch_date."""
    return keep_first(clean, list(identity), ("batch_date",))


def _with_missing(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    missing = F.lit(None).cast("string")
    for name, ok in reversed(list(checks)):
        missing = F.when(~ok, F.lit(name)).otherwise(missing)
    return df.withColumn("missing_key", missing)


def _current_users(dim_user: DataFrame) -> DataFrame:
    return dim_user.where("is_current").select(F.col("user_id").alias("_u"), "user_key")


def _date_check(df: DataFrame, ts: str, dates: DataFrame | None) -> tuple[DataFrame, Column]:
    """Attach date_key; when a calendar is given, require the day to be in it.
    The calendar has one row per day, so it is broadcast."""
    df = df.withColumn("date_key", date_key(ts))
    if dates is None:
        return df, F.col("date_key").isNotNull()
    cal = F.broadcast(dates.select(F.col("date_key").alias("_d")))
    df = df.join(cal, df["date_key"] == cal["_d"], "left")
    return df, F.col("_d").isNotNull()


def with_song_keys(df: DataFrame, dim_song_: DataFrame, dim_artist_: DataFrame, dim_genre_: DataFrame) -> DataFrame:
    """Add song_key, artist_key and genre_key by the ids in ``df``, NULL where
    the dimension has no such member."""
    songs = dim_song_.select(F.col("song_id").alias("_s"), "song_key")
    artists = dim_artist_.select(F.col("artist_id").alias("_a"), "artist_key")
    genres = F.broadcast(dim_genre_.select(F.col("genre_id").alias("_g"), "genre_key"))
    return (
        df.join(songs, df["song_id"] == songs["_s"], "left")
        .join(artists, df["artist_id"] == artists["_a"], "left")
        .join(genres, df["genre_id"] == genres["_g"], "left")
        .drop("_s", "_a", "_g")
    )


def fact_plays(
    plays: DataFrame,
    dim_user: DataFrame,
    dim_song_: DataFrame,
    dim_artist_: DataFrame,
    dim_genre_: DataFrame,
    dates: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(fact rows, unmatched rows with ``missing_key``) from clean plays of
    all dates.  Requires user, song, artist and day; genre is optional."""
    from encore.plans.plays import plays_once

    return keyed_fact_plays(with_song_keys(plays_once(plays), dim_song_, dim_artist_, dim_genre_), dim_user, dates)


def keyed_fact_plays(
    plays: DataFrame, dim_user: DataFrame, dates: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """:func:`fact_plays` from plays that are one row per play and already
    have the keys of :func:`with_song_keys`."""
    users = _current_users(dim_user)
    j = plays.join(users, plays["user_id"] == users["_u"], "left")
    j, date_ok = _date_check(j, "played_at", dates)
    j = _with_missing(
        j,
        [
            ("user", F.col("_u").isNotNull()),
            ("song", F.col("song_key").isNotNull()),
            ("artist", F.col("artist_key").isNotNull()),
            ("date", date_ok),
        ],
    )
    cols = [
        "play_id", "user_id", "song_id", "artist_id", "genre_id", "user_key", "song_key", "artist_key",
        "genre_key", "date_key", "hour_of_day", "day_of_week", "duration_played",
        F.col("duration").alias("song_duration"), "completion_rate", "is_completed", "is_skipped", "source",
        "played_at",
    ]
    return _split(j, cols, ["play_id", "user_id", "song_id", "played_at", "batch_date"])


def _split(j: DataFrame, cols: list, unmatched_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    facts = j.where(F.col("missing_key").isNull()).select(*cols)
    unmatched = j.where(F.col("missing_key").isNotNull()).select(*unmatched_cols, "missing_key")
    return facts, unmatched


def fact_payments(
    payments: DataFrame, dim_user: DataFrame, dates: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Payments of every status, once per payment_id; requires user and day."""
    p = once_per_event(payments, ["payment_id"])
    users = _current_users(dim_user)
    j = p.join(users, p["user_id"] == users["_u"], "left")
    j, date_ok = _date_check(j, "paid_at", dates)
    j = _with_missing(j, [("user", F.col("_u").isNotNull()), ("date", date_ok)])
    cols = [
        "payment_id", "user_id", "user_key", "date_key", "amount", "currency", "plan", "duration_days",
        "status", "paid_at",
    ]
    return _split(j, cols, ["payment_id", "user_id", "paid_at", "batch_date"])


def fact_likes(
    likes: DataFrame, dim_user: DataFrame, dim_song_: DataFrame, dates: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Likes once per like_id; requires user, song and day."""
    p = once_per_event(likes, ["like_id"])
    users = _current_users(dim_user)
    songs = dim_song_.select(F.col("song_id").alias("_s"), "song_key")
    j = p.join(users, p["user_id"] == users["_u"], "left").join(songs, p["song_id"] == songs["_s"], "left")
    j, date_ok = _date_check(j, "liked_at", dates)
    j = _with_missing(
        j, [("user", F.col("_u").isNotNull()), ("song", F.col("song_key").isNotNull()), ("date", date_ok)]
    )
    cols = ["like_id", "user_id", "song_id", "user_key", "song_key", "date_key", "liked_at"]
    return _split(j, cols, ["like_id", "user_id", "song_id", "liked_at", "batch_date"])


def fact_ad_impressions(
    impressions: DataFrame, dim_ad_: DataFrame, dim_user: DataFrame, dates: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Impressions once per impression_id; requires ad, user and day."""
    p = once_per_event(impressions, ["impression_id"])
    # Ads are a fixed, small catalog.
    ads = F.broadcast(dim_ad_.select(F.col("ad_id").alias("_ad"), "ad_key"))
    users = _current_users(dim_user)
    j = p.join(ads, p["ad_id"] == ads["_ad"], "left").join(users, p["user_id"] == users["_u"], "left")
    j, date_ok = _date_check(j, "shown_at", dates)
    j = _with_missing(
        j, [("user", F.col("_u").isNotNull()), ("ad", F.col("ad_key").isNotNull()), ("date", date_ok)]
    )
    cols = [
        "impression_id", "ad_id", "user_id", "ad_key", "user_key", "date_key",
        F.hour("shown_at").alias("hour_of_day"), "is_clicked", "shown_at",
    ]
    return _split(j, cols, ["impression_id", "ad_id", "user_id", "shown_at", "batch_date"])


def _identity_cols(df: DataFrame, fact: str) -> list[Column]:
    if fact == "fact_plays":
        return [
            df["play_id"],
            F.when(df["play_id"].isNull(), F.struct(df["user_id"], df["song_id"], df["played_at"])),
        ]
    return [df[c] for c in FACT_IDENTITY[fact]]


def new_fact_rows(existing: DataFrame, fresh: DataFrame, fact: str) -> DataFrame:
    """Rows of ``fresh`` whose event identity (NULL-safe) is not in
    ``existing``; a play without id is identified by user, song and start."""

    def identity(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[c.alias(f"{name}{i}") for i, c in enumerate(_identity_cols(df, fact))])

    def same(columns: list[Column], ids: DataFrame) -> Column:
        return reduce(Column.__and__, [a.eqNullSafe(ids[b]) for a, b in zip(columns, ids.columns)])

    # The fresh rows go to the history, not the history to them: few of its ids are left to compare.
    history, wanted = identity(existing, "_h"), identity(fresh, "_w")
    loaded = history.join(wanted, same([history[c] for c in history.columns], wanted), "left_semi")
    return fresh.join(loaded, same(_identity_cols(fresh, fact), loaded), "left_anti")


def append_new_facts(existing: DataFrame, fresh: DataFrame, fact: str) -> DataFrame:
    """Facts already loaded plus the fresh events not yet present; a repeated
    load adds nothing."""
    return existing.unionByName(new_fact_rows(existing, fresh, fact))


FACT_IDENTITY = {
    "fact_plays": ("play_id",),
    "fact_payments": ("payment_id",),
    "fact_likes": ("like_id",),
    "fact_ad_impressions": ("impression_id",),
}
