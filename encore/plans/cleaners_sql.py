"""Reference SQL (DuckDB dialect) for the cleaners, used by the tests to check
the Spark plans.  Each constant is a WITH-chain fragment or a full query over
the raw tables registered as views under their table names.

The fragments are joined into larger queries by the other ``*_sql`` modules,
so every report can be stated from the raw tables in one statement.
"""

# Unicode whitespace at either end of a text (Python's str.strip set).
WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\p{Z}]"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def blank_to_sql(expr: str, default: str | None) -> str:
    d = "NULL" if default is None else f"'{default}'"
    s = strip_sql(expr)
    return f"CASE WHEN {s} IS NULL OR {s} = '' THEN {d} ELSE {s} END"


def nonblank_sql(col: str) -> str:
    return f"coalesce({strip_sql(col)} <> '', false)"


def title_sql(col: str) -> str:
    """Upper-case letters that start the text or follow a non-letter."""
    s = blank_to_sql(col, None)
    return (
        f"CASE WHEN {s} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({s}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr({s}, i - 1, 1), '\\p{{L}}') "
        f"THEN upper(substr({s}, i, 1)) ELSE lower(substr({s}, i, 1)) END), '') END"
    )


def valid_id_sql(*cols: str) -> str:
    return " AND ".join(f"coalesce({c} > 0, false)" for c in cols)


def dedup_sql(source: str, keys: list[str], order: list[str], columns: list[str]) -> str:
    """Rows of ``source`` that are first per ``keys`` under ``order`` and then
    the least row over ``columns`` (NULLs last)."""
    ob = ", ".join([*order, *[f"{c} ASC NULLS LAST" for c in columns]])
    part = ", ".join(keys)
    cols = ", ".join(columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {ob}) AS _rn "
        f"FROM {source}) WHERE _rn = 1"
    )


AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

USER_COLS = [
    "batch_date", "user_id", "email", "display_name", "role", "plan", "is_active", "created_at", "updated_at",
    "last_login_at",
]
CLEAN_USERS_CTE = f"""
u_norm AS (
  SELECT batch_date, user_id, lower({strip_sql('email')}) AS email, {strip_sql('display_name')} AS display_name,
    {blank_to_sql('lower(role)', 'user')} AS role, {blank_to_sql('lower(plan)', 'free')} AS plan,
    coalesce(is_active, true) AS is_active, coalesce(created_at, {AS_OF}) AS created_at, updated_at, last_login_at
  FROM users WHERE {valid_id_sql('user_id')} AND {nonblank_sql('email')} AND {nonblank_sql('display_name')}
),
u_pass1 AS ({dedup_sql('u_norm', ['batch_date', 'user_id'], ['updated_at DESC NULLS LAST'], USER_COLS)}),
clean_users AS ({dedup_sql('u_pass1', ['batch_date', 'email'], ['user_id ASC'], USER_COLS)})
"""

PROFILE_COLS = [
    "batch_date", "profile_id", "user_id", "avatar_url", "bio", "country", "date_of_birth", "gender", "created_at",
    "updated_at",
]
CLEAN_USER_PROFILES_CTE = f"""
p_norm AS (
  SELECT batch_date, profile_id, user_id, {strip_sql('avatar_url')} AS avatar_url, {strip_sql('bio')} AS bio,
    {title_sql('country')} AS country, date_of_birth, {title_sql('gender')} AS gender,
    coalesce(created_at, {AS_OF}) AS created_at, updated_at
  FROM user_profiles WHERE {valid_id_sql('profile_id', 'user_id')}
),
p_pass1 AS ({dedup_sql('p_norm', ['batch_date', 'profile_id'], ['updated_at DESC NULLS LAST'], PROFILE_COLS)}),
clean_user_profiles AS ({dedup_sql('p_pass1', ['batch_date', 'user_id'], ['profile_id ASC'], PROFILE_COLS)})
"""

ARTIST_COLS = ["artist_id", "name", "bio", "image_url", "country", "is_active", "created_at", "updated_at"]
CLEAN_ARTISTS_CTE = f"""
a_norm AS (
  SELECT artist_id, {strip_sql('name')} AS name, {strip_sql('bio')} AS bio, {strip_sql('image_url')} AS image_url,
    {title_sql('country')} AS country, coalesce(is_active, true) AS is_active, created_at, updated_at
  FROM artists WHERE {valid_id_sql('artist_id')} AND {nonblank_sql('name')}
),
clean_artists AS ({dedup_sql('a_norm', ['artist_id'], ['updated_at DESC NULLS LAST'], ARTIST_COLS)})
"""

ALBUM_COLS = [
    "album_id", "title", "artist_id", "cover_url", "release_date", "total_tracks", "description", "is_active",
    "created_at", "updated_at",
]
CLEAN_ALBUMS_CTE = f"""
al_norm AS (
  SELECT album_id, {strip_sql('title')} AS title, artist_id, {strip_sql('cover_url')} AS cover_url, release_date,
    coalesce(total_tracks, 0) AS total_tracks, {strip_sql('description')} AS description,
    coalesce(is_active, true) AS is_active, created_at, updated_at
  FROM albums WHERE {valid_id_sql('album_id', 'artist_id')} AND {nonblank_sql('title')}
),
clean_albums AS ({dedup_sql('al_norm', ['album_id'], ['updated_at DESC NULLS LAST'], ALBUM_COLS)})
"""

GENRE_COLS = ["genre_id", "name", "description", "created_at"]
CLEAN_GENRES_CTE = f"""
g_norm AS (
  SELECT id AS genre_id, {title_sql('name')} AS name, {strip_sql('description')} AS description,
    coalesce(created_at, {AS_OF}) AS created_at
  FROM genres WHERE {valid_id_sql('id')} AND {nonblank_sql('name')}
),
g_pass1 AS ({dedup_sql('g_norm', ['genre_id'], ['created_at ASC'], GENRE_COLS)}),
clean_genres AS ({dedup_sql('g_pass1', ['name'], ['genre_id ASC'], GENRE_COLS)})
"""

SONG_COLS = [
    "song_id", "title", "artist_id", "album_id", "genre_id", "duration", "file_url", "cover_url", "lyrics",
    "play_count", "like_count", "mood", "language", "is_active", "release_date", "created_at", "updated_at",
]
CLEAN_SONGS_CTE = f"""
s_norm AS (
  SELECT song_id, {strip_sql('title')} AS title, artist_id, album_id, genre_id, duration,
    {strip_sql('file_url')} AS file_url, {strip_sql('cover_url')} AS cover_url, {strip_sql('lyrics')} AS lyrics,
    coalesce(play_count, 0) AS play_count, coalesce(like_count, 0) AS like_count, {title_sql('mood')} AS mood,
    {blank_to_sql('lower(language)', 'en')} AS language, coalesce(is_active, true) AS is_active, release_date,
    created_at, updated_at
  FROM songs WHERE {valid_id_sql('song_id', 'artist_id')} AND {nonblank_sql('title')}
    AND {nonblank_sql('file_url')} AND coalesce(duration >= 0, false)
),
clean_songs AS ({dedup_sql('s_norm', ['song_id'], ['updated_at DESC NULLS LAST'], SONG_COLS)})
"""

AD_COLS = ["ad_id", "title", "sponsor", "is_active", "start_date", "end_date", "created_at"]
CLEAN_ADS_CTE = f"""
ad_norm AS (
  SELECT ad_id, {strip_sql('title')} AS title, {strip_sql('sponsor')} AS sponsor,
    coalesce(is_active, true) AS is_active, start_date, end_date, coalesce(created_at, {AS_OF}) AS created_at
  FROM ads WHERE {valid_id_sql('ad_id')} AND {nonblank_sql('title')}
),
clean_ads AS ({dedup_sql('ad_norm', ['ad_id'], ['created_at DESC NULLS LAST'], AD_COLS)})
"""

NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PAYMENT_COLS = [
    "batch_date", "payment_id", "user_id", "amount", "currency", "plan", "duration_days", "status", "paid_at",
    "note",
]
_AMOUNT = f"CASE WHEN regexp_matches({strip_sql('amount')}, '{NUMBER_RE}') THEN TRY_CAST({strip_sql('amount')} AS DOUBLE) END"
CLEAN_PAYMENTS_CTE = f"""
pay_parsed AS (
  SELECT *, {_AMOUNT} AS _amount FROM payments
),
pay_norm AS (
  SELECT batch_date, payment_id, user_id, CAST(round(_amount, 2) AS DECIMAL(18,2)) AS amount,
    {blank_to_sql('upper(currency)', 'VND')} AS currency, lower({strip_sql('plan')}) AS plan, duration_days,
    {blank_to_sql('lower(status)', 'success')} AS status, paid_at, {strip_sql('note')} AS note
  FROM pay_parsed WHERE {valid_id_sql('payment_id', 'user_id')} AND coalesce(_amount >= 0, false)
    AND coalesce(duration_days > 0, false) AND {nonblank_sql('plan')} AND paid_at IS NOT NULL
),
clean_payments AS ({dedup_sql('pay_norm', ['batch_date', 'payment_id'], ['paid_at ASC'], PAYMENT_COLS)})
"""

LIKE_COLS = ["batch_date", "like_id", "user_id", "song_id", "liked_at"]
CLEAN_LIKES_CTE = f"""
l_valid AS (
  SELECT {', '.join(LIKE_COLS)} FROM likes
  WHERE {valid_id_sql('like_id', 'user_id', 'song_id')} AND liked_at IS NOT NULL
),
l_pass1 AS ({dedup_sql('l_valid', ['batch_date', 'like_id'], ['user_id', 'song_id', 'liked_at'], LIKE_COLS)}),
clean_likes AS ({dedup_sql('l_pass1', ['batch_date', 'user_id', 'song_id'], ['liked_at'], LIKE_COLS)})
"""

FOLLOW_COLS = ["batch_date", "follow_id", "user_id", "artist_id", "followed_at"]
CLEAN_FOLLOWS_CTE = f"""
f_valid AS (
  SELECT {', '.join(FOLLOW_COLS)} FROM follows
  WHERE {valid_id_sql('follow_id', 'user_id', 'artist_id')} AND followed_at IS NOT NULL
),
f_pass1 AS ({dedup_sql('f_valid', ['batch_date', 'follow_id'], ['user_id', 'artist_id', 'followed_at'], FOLLOW_COLS)}),
clean_follows AS ({dedup_sql('f_pass1', ['batch_date', 'user_id', 'artist_id'], ['followed_at'], FOLLOW_COLS)})
"""

IMPRESSION_COLS = ["batch_date", "impression_id", "ad_id", "user_id", "shown_at", "is_clicked"]
CLEAN_AD_IMPRESSIONS_CTE = f"""
i_valid AS (
  SELECT batch_date, impression_id, ad_id, user_id, shown_at, coalesce(is_clicked, false) AS is_clicked
  FROM ad_impressions WHERE {valid_id_sql('impression_id', 'ad_id', 'user_id')} AND shown_at IS NOT NULL
),
clean_ad_impressions AS ({dedup_sql('i_valid', ['batch_date', 'impression_id'], ['shown_at ASC'], IMPRESSION_COLS)})
"""

CLEANER_CTES = {
    "users": CLEAN_USERS_CTE,
    "user_profiles": CLEAN_USER_PROFILES_CTE,
    "artists": CLEAN_ARTISTS_CTE,
    "albums": CLEAN_ALBUMS_CTE,
    "genres": CLEAN_GENRES_CTE,
    "songs": CLEAN_SONGS_CTE,
    "ads": CLEAN_ADS_CTE,
    "payments": CLEAN_PAYMENTS_CTE,
    "likes": CLEAN_LIKES_CTE,
    "follows": CLEAN_FOLLOWS_CTE,
    "ad_impressions": CLEAN_AD_IMPRESSIONS_CTE,
}


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def clean_table_sql(table: str) -> str:
    return with_ctes(CLEANER_CTES[table]) + f"SELECT * FROM clean_{table}"


CLEAN_USERS_SQL = clean_table_sql("users")
CLEAN_USER_PROFILES_SQL = clean_table_sql("user_profiles")
CLEAN_ARTISTS_SQL = clean_table_sql("artists")
CLEAN_ALBUMS_SQL = clean_table_sql("albums")
CLEAN_GENRES_SQL = clean_table_sql("genres")
CLEAN_SONGS_SQL = clean_table_sql("songs")
CLEAN_ADS_SQL = clean_table_sql("ads")
CLEAN_PAYMENTS_SQL = clean_table_sql("payments")
CLEAN_LIKES_SQL = clean_table_sql("likes")
CLEAN_FOLLOWS_SQL = clean_table_sql("follows")
CLEAN_AD_IMPRESSIONS_SQL = clean_table_sql("ad_impressions")

LATEST_BATCH_SQL = """
SELECT user_id, email, display_name, role, plan, is_active, created_at, updated_at, last_login_at, batch_date
FROM users WHERE batch_date = (SELECT max(batch_date) FROM users)
"""

EXTRACT_INCREMENTAL_SQL = """
SELECT * FROM play_history
WHERE played_at > TIMESTAMP '2000-01-01 00:00:00' AND played_at <= TIMESTAMP '2026-01-01 00:00:00'
"""
