"""Table cleaners: raw rows to typed, valid, de-duplicated silver rows plus a
quarantine of rejected rows.

Each catalog and event table has a :class:`CleanSpec` (validity rules, output
columns and their normalisation, de-duplication passes) and one function,
:func:`apply_spec`, turns a spec into a Spark plan.  Validation tags every row
with the first rule it fails; kept rows are normalised and then
de-duplicated with :func:`encore.operators.keep_first`.  Rows removed as
duplicates are not rejects.

Event tables are cleaned per processing date (``batch_date``): every
de-duplication key includes it, so a day's silver rows depend only on that
day's landed rows.  User and profile snapshots are cleaned per snapshot day.
Plays have their own cleaner in :mod:`encore.plans.plays`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import fold_lower, fold_upper, nonblank, strip, title_case, to_decimal
from encore.operators.dedup import keep_first
from encore.operators.quality import split_valid, valid_id
from encore.schemas import SECRET_COLUMNS

# Time used to fill a missing created_at or added_at unless the caller passes one.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)

INVALID = "invalid"


def _as_of(as_of: dt.datetime | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp_ntz")


def _not_null(c: str) -> Column:
    return F.col(c).isNotNull()


@dataclass(frozen=True)
class CleanSpec:
    """What a cleaner keeps and how it shapes the rows.

    ``rules`` builds the validity conditions from the raw columns; ``derive``
    builds output expressions that differ from the default (string columns
    are stripped, others pass unchanged); ``passes`` are (keys, order)
    de-duplication passes applied in sequence (see ``keep_first``).
    """

    table: str
    columns: tuple[str, ...]
    rules: Callable[[], list[Column]]
    derive: Callable[[Column], dict[str, Column]] = lambda now: {}
    passes: tuple[tuple[tuple[str, ...], tuple[str, ...]], ...] = ()
    per_batch: bool = False
    rename: dict[str, str] = field(default_factory=dict)
    distinct: bool = False


def _deciding(spec: CleanSpec, wanted: Sequence[str]) -> list[str]:
    """The output columns that choose the survivors as far as ``wanted`` can
    tell: remaining ties go to the least row, compared column by column, so
    the columns after the last wanted one have no say in it."""
    later = [c.removeprefix("-") for keys, order in spec.passes[1:] for c in (*keys, *order)]
    last = max(spec.columns.index(c) for c in (*wanted, *spec.passes[0][0], *later))
    first_order = [c.removeprefix("-") for c in spec.passes[0][1]]
    return [c for i, c in enumerate(spec.columns) if i <= last or c in first_order]


def clean_columns(raw: DataFrame, table: str, wanted: Sequence[str]) -> DataFrame:
    """Only the ``wanted`` columns of a de-duplicated clean table, without
    reading the columns that neither validate nor choose its rows."""
    spec = SPECS[table]
    return apply_spec(raw, replace(spec, columns=tuple(_deciding(spec, wanted))))[0].select(*wanted)


def apply_spec(raw: DataFrame, spec: CleanSpec, as_of: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Run a cleaner: returns (clean rows, rejected rows with ``reject_reason``).

    Secret columns are dropped before anything else, so they reach neither
    output."""
    df = raw.drop(*SECRET_COLUMNS.get(spec.table, ()))
    added = []
    for old, new in spec.rename.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumn(new, F.col(old))
            added.append(new)
    rules = [(cond, INVALID) for cond in spec.rules()]
    kept, rejected = split_valid(df, rules)
    # Rejected rows keep the input columns under their input names.
    rejected = rejected.drop(*added)

    derived = spec.derive(_as_of(as_of))
    types = dict(kept.dtypes)
    cols = []
    for name in spec.columns:
        if name in derived:
            cols.append(derived[name].alias(name))
        elif types.get(name) == "string":
            cols.append(strip(name).alias(name))
        else:
            cols.append(F.col(name))
    clean = kept.select(*cols)
    batch = ("batch_date",) if spec.per_batch else ()
    if spec.distinct:
        clean = clean.distinct()
    for keys, order in spec.passes:
        clean = keep_first(clean, [*batch, *keys], order)
    return clean, rejected


def _ids(*names: str) -> list[Column]:
    return [valid_id(n) for n in names]


USERS = CleanSpec(
    table="users",
    columns=(
        "batch_date", "user_id", "email", "display_name", "role", "plan", "is_active",
        "created_at", "updated_at", "last_login_at",
    ),
    rules=lambda: [*_ids("user_id"), nonblank("email"), nonblank("display_name")],
    derive=lambda now: {
        "email": F.lower(strip("email")),
        "role": fold_lower("role", "user"),
        "plan": fold_lower("plan", "free"),
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)),
        "created_at": F.coalesce(F.col("created_at"), now),
    },
    passes=((("user_id",), ("-updated_at",)), (("email",), ("user_id",))),
    per_batch=True,
)

USER_PROFILES = CleanSpec(
    table="user_profiles",
    columns=(
        "batch_date", "profile_id", "user_id", "avatar_url", "bio", "country", "date_of_birth", "gender",
        "created_at", "updated_at",
    ),
    rules=lambda: _ids("profile_id", "user_id"),
    derive=lambda now: {
        "country": title_case("country"),
        "gender": title_case("gender"),
        "created_at": F.coalesce(F.col("created_at"), now),
    },
    passes=((("profile_id",), ("-updated_at",)), (("user_id",), ("profile_id",))),
    per_batch=True,
)

ARTISTS = CleanSpec(
    table="artists",
    columns=("artist_id", "name", "bio", "image_url", "country", "is_active", "created_at", "updated_at"),
    rules=lambda: [*_ids("artist_id"), nonblank("name")],
    derive=lambda now: {
        "country": title_case("country"),
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)),
    },
    passes=((("artist_id",), ("-updated_at",)),),
)

ALBUMS = CleanSpec(
    table="albums",
    columns=(
        "album_id", "title", "artist_id", "cover_url", "release_date", "total_tracks", "description",
        "is_active", "created_at", "updated_at",
    ),
    rules=lambda: [*_ids("album_id", "artist_id"), nonblank("title")],
    derive=lambda now: {
        "total_tracks": F.coalesce(F.col("total_tracks"), F.lit(0).cast("long")),
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)),
    },
    passes=((("album_id",), ("-updated_at",)),),
)

GENRES = CleanSpec(
    table="genres",
    columns=("genre_id", "name", "description", "created_at"),
    rules=lambda: [*_ids("genre_id"), nonblank("name")],
    derive=lambda now: {
        "name": title_case("name"),
        "created_at": F.coalesce(F.col("created_at"), now),
    },
    passes=((("genre_id",), ("created_at",)), (("name",), ("genre_id",))),
    rename={"id": "genre_id"},
)

SONGS = CleanSpec(
    table="songs",
    columns=(
        "song_id", "title", "artist_id", "album_id", "genre_id", "duration", "file_url", "cover_url", "lyrics",
        "play_count", "like_count", "mood", "language", "is_active", "release_date", "created_at", "updated_at",
    ),
    rules=lambda: [
        *_ids("song_id", "artist_id"),
        nonblank("title"),
        nonblank("file_url"),
        _not_null("duration") & (F.col("duration") >= 0),
    ],
    derive=lambda now: {
        "mood": title_case("mood"),
        "language": fold_lower("language", "en"),
        "play_count": F.coalesce(F.col("play_count"), F.lit(0).cast("long")),
        "like_count": F.coalesce(F.col("like_count"), F.lit(0).cast("long")),
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)),
    },
    passes=((("song_id",), ("-updated_at",)),),
)

ADS = CleanSpec(
    table="ads",
    columns=("ad_id", "title", "sponsor", "is_active", "start_date", "end_date", "created_at"),
    rules=lambda: [*_ids("ad_id"), nonblank("title")],
    derive=lambda now: {
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)),
        "created_at": F.coalesce(F.col("created_at"), now),
    },
    passes=((("ad_id",), ("-created_at",)),),
)

SONG_GENRES = CleanSpec(
    table="song_genres",
    columns=("song_id", "genre_id"),
    rules=lambda: _ids("song_id", "genre_id"),
    distinct=True,
)

PLAYLISTS = CleanSpec(
    table="playlists",
    columns=(
        "playlist_id", "user_id", "name", "description", "cover_url", "is_public", "total_songs",
        "total_duration", "created_at", "updated_at",
    ),
    rules=lambda: [*_ids("playlist_id", "user_id"), nonblank("name")],
    derive=lambda now: {
        "is_public": F.coalesce(F.col("is_public"), F.lit(False)),
        "total_songs": F.coalesce(F.col("total_songs"), F.lit(0).cast("long")),
        "total_duration": F.coalesce(F.col("total_duration"), F.lit(0).cast("long")),
    },
    passes=((("playlist_id",), ("-updated_at",)),),
)

SUBSCRIPTIONS = CleanSpec(
    table="subscriptions",
    columns=("subscription_id", "user_id", "plan", "start_date", "end_date", "status", "created_at"),
    rules=lambda: [*_ids("subscription_id", "user_id"), nonblank("plan"), _not_null("start_date")],
    derive=lambda now: {
        "plan": fold_lower("plan"),
        "status": fold_lower("status", "active"),
        "created_at": F.coalesce(F.col("created_at"), now),
    },
    passes=((("subscription_id",), ("-created_at",)),),
)

PAYMENTS = CleanSpec(
    table="payments",
    columns=(
        "batch_date", "payment_id", "user_id", "amount", "currency", "plan", "duration_days", "status",
        "paid_at", "note",
    ),
    rules=lambda: [
        *_ids("payment_id", "user_id"),
        to_decimal("amount", 38, 10) >= 0,
        to_decimal("amount").isNotNull(),
        _not_null("duration_days") & (F.col("duration_days") > 0),
        nonblank("plan"),
        _not_null("paid_at"),
    ],
    derive=lambda now: {
        "amount": to_decimal("amount"),
        "currency": fold_upper("currency", "VND"),
        "plan": fold_lower("plan"),
        "status": fold_lower("status", "success"),
    },
    passes=((("payment_id",), ("paid_at",)),),
    per_batch=True,
)

LIKES = CleanSpec(
    table="likes",
    columns=("batch_date", "like_id", "user_id", "song_id", "liked_at"),
    rules=lambda: [*_ids("like_id", "user_id", "song_id"), _not_null("liked_at")],
    passes=(
        (("like_id",), ("user_id", "song_id", "liked_at")),
        (("user_id", "song_id"), ("liked_at",)),
    ),
    per_batch=True,
)

FOLLOWS = CleanSpec(
    table="follows",
    columns=("batch_date", "follow_id", "user_id", "artist_id", "followed_at"),
    rules=lambda: [*_ids("follow_id", "user_id", "artist_id"), _not_null("followed_at")],
    passes=(
        (("follow_id",), ("user_id", "artist_id", "followed_at")),
        (("user_id", "artist_id"), ("followed_at",)),
    ),
    per_batch=True,
)

AD_IMPRESSIONS = CleanSpec(
    table="ad_impressions",
    columns=("batch_date", "impression_id", "ad_id", "user_id", "shown_at", "is_clicked"),
    rules=lambda: [*_ids("impression_id", "ad_id", "user_id"), _not_null("shown_at")],
    derive=lambda now: {"is_clicked": F.coalesce(F.col("is_clicked"), F.lit(False))},
    passes=((("impression_id",), ("shown_at",)),),
    per_batch=True,
)

SPECS: dict[str, CleanSpec] = {
    s.table: s
    for s in (
        USERS, USER_PROFILES, ARTISTS, ALBUMS, GENRES, SONGS, ADS, SONG_GENRES, PLAYLISTS, SUBSCRIPTIONS,
        PAYMENTS, LIKES, FOLLOWS, AD_IMPRESSIONS,
    )
}


def clean_playlist_songs(raw: DataFrame, as_of: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Playlist entries: valid playlist and song ids and a position (any
    sign); ``id`` is optional.  One entry per ``id`` where present (the
    earliest added_at, then the least row); then, among survivors, the
    earliest entry per (playlist_id, song_id).  Rows without an id skip the
    first pass, each on its own, rather than collapsing into one."""
    kept, rejected = split_valid(
        raw,
        [(valid_id("playlist_id"), INVALID), (valid_id("song_id"), INVALID), (_not_null("position"), INVALID)],
    )
    clean = kept.select(
        "id", "playlist_id", "song_id", "position",
        F.coalesce(F.col("added_at"), _as_of(as_of)).alias("added_at"),
    )
    fallback = F.when(F.col("id").isNull(), F.struct("playlist_id", "song_id", "position", "added_at"))
    clean = keep_first(clean, [F.col("id"), fallback], ("added_at",))
    clean = keep_first(clean, ["playlist_id", "song_id"], ("added_at",))
    return clean, rejected


def clean(raw: DataFrame, table: str, as_of: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean any table other than plays by name."""
    if table == "playlist_songs":
        return clean_playlist_songs(raw, as_of)
    return apply_spec(raw, SPECS[table], as_of)


__all__: Sequence[str] = ["CleanSpec", "SPECS", "apply_spec", "clean", "clean_playlist_songs"]
