"""Reference SQL (DuckDB dialect) for the play pipeline and gold aggregates,
used by the tests to check the Spark plans."""

from encore.plans.cleaners_sql import CLEANER_CTES, strip_sql, blank_to_sql, valid_id_sql, dedup_sql, with_ctes


def half_even_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    """num * scale / den rounded half-even to ``places``, exactly on integers."""
    n = f"(CAST({num} AS HUGEINT) * {scale * 10 ** places})"
    d = f"CAST({den} AS HUGEINT)"
    an, ad = f"abs({n})", f"abs({d})"
    q = f"({an} // {ad})"
    r = f"({an} % {ad})"
    bump = f"CASE WHEN 2 * {r} > {ad} OR (2 * {r} = {ad} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return (
        f"CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ({q} + {bump}) AS DOUBLE) / {10 ** places} END"
    )


def mean_rate_sql(rate: str = "completion_rate") -> str:
    return half_even_sql(f"sum(CAST(round({rate} * 10000) AS BIGINT))", f"count({rate}) * 10000", 4)


PLAY_COLS = [
    "batch_date", "play_id", "user_id", "song_id", "played_at", "duration_played", "is_completed", "is_skipped",
    "source", "device_type", "artist_id", "genre_id", "duration", "completion_rate", "hour_of_day", "day_of_week",
    "session_id",
]

SONG_LOOKUP_CTE = f"""
song_lookup AS (
  {dedup_sql('songs', ['song_id'], ['updated_at DESC NULLS LAST', 'duration ASC NULLS LAST'],
             ['song_id', 'updated_at', 'duration', 'artist_id', 'genre_id'])}
)
"""

_FIELDS_OK = (
    f"{valid_id_sql('p.user_id', 'p.song_id')} AND coalesce(p.duration_played >= 0, false) "
    "AND p.played_at IS NOT NULL"
)

CLEAN_PLAYS_CTE = SONG_LOOKUP_CTE + f"""
,
play_tagged AS (
  SELECT p.*, s.duration, s.artist_id, s.genre_id,
    CASE WHEN NOT ({_FIELDS_OK}) THEN 'invalid'
         WHEN NOT coalesce(s.duration > 0, false) THEN 'unknown_song' END AS reject_reason
  FROM play_history p LEFT JOIN song_lookup s ON p.song_id = s.song_id
),
play_kept AS (
  SELECT batch_date, play_id, user_id, song_id, played_at, duration_played, artist_id, genre_id, duration,
    round_even(least(duration_played / duration, 1.0) * 10000, 0) / 10000 AS completion_rate,
    lower({strip_sql('source')}) AS source, {blank_to_sql('lower(device_type)', 'web')} AS device_type
  FROM play_tagged WHERE reject_reason IS NULL
),
play_flags AS (
  SELECT *, CASE WHEN lag(played_at) OVER w IS NULL
      OR date_diff('microsecond', lag(played_at) OVER w, played_at) > 30 * 60000000 THEN 1 ELSE 0 END AS _open
  FROM play_kept WINDOW w AS (PARTITION BY batch_date, user_id ORDER BY played_at)
),
play_numbered AS (
  SELECT *, sum(_open) OVER (PARTITION BY batch_date, user_id ORDER BY played_at
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _session_no
  FROM play_flags
),
play_first_user AS (
  SELECT batch_date, min(user_id) AS _u FROM play_kept GROUP BY batch_date
),
play_label AS (
  SELECT k.batch_date, strftime(min(k.played_at), '%Y%m%d') AS _d
  FROM play_kept k JOIN play_first_user f ON k.batch_date = f.batch_date AND k.user_id = f._u
  GROUP BY k.batch_date
),
play_derived AS (
  SELECT n.batch_date, play_id, user_id, song_id, played_at, duration_played,
    completion_rate >= 0.8 AS is_completed, completion_rate <= 0.3 AS is_skipped, source, device_type,
    artist_id, genre_id, duration, completion_rate, CAST(hour(played_at) AS INTEGER) AS hour_of_day,
    CAST(isodow(played_at) - 1 AS INTEGER) AS day_of_week,
    'u' || user_id || '_' || l._d || '_s' || _session_no AS session_id,
    CASE WHEN play_id IS NULL THEN struct_pack(a := user_id, b := song_id, c := played_at) END AS _fallback
  FROM play_numbered n JOIN play_label l ON n.batch_date = l.batch_date
),
clean_play_history AS (
  {dedup_sql('play_derived', ['batch_date', 'play_id', '_fallback'],
             ['user_id', 'played_at', 'duration_played', 'source NULLS LAST', 'device_type NULLS LAST'], PLAY_COLS)}
)
"""

CLEAN_PLAY_HISTORY_SQL = with_ctes(CLEAN_PLAYS_CTE) + "SELECT * FROM clean_play_history"

QUALIFIED_CTE = """
qualified_plays AS (
  SELECT batch_date, play_id, user_id, song_id, played_at, duration_played,
    coalesce(completion_rate, 0) AS completion_rate, is_completed, is_skipped, artist_id, genre_id,
    coalesce(duration, 0) AS duration, hour_of_day, day_of_week
  FROM clean_play_history WHERE coalesce(duration_played, 0) > 20
)
"""

QUALIFIED_PLAYS_SQL = with_ctes(CLEAN_PLAYS_CTE, QUALIFIED_CTE) + "SELECT * FROM qualified_plays"

DAILY_PLAY_STATS_SQL = with_ctes(CLEAN_PLAYS_CTE, QUALIFIED_CTE) + f"""
SELECT batch_date, song_id, artist_id, genre_id, count(play_id) AS play_count,
  count(DISTINCT user_id) AS unique_listeners, sum(duration_played) AS total_duration,
  {mean_rate_sql()} AS avg_completion_rate, count_if(is_skipped) AS skip_count,
  count_if(is_completed) AS completed_count
FROM qualified_plays
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND genre_id IS NOT NULL
GROUP BY batch_date, song_id, artist_id, genre_id
"""

DAILY_USER_STATS_SQL = with_ctes(CLEAN_PLAYS_CTE, QUALIFIED_CTE) + f"""
SELECT batch_date, user_id, sum(duration_played) AS total_duration_played, count(play_id) AS total_songs,
  count(DISTINCT song_id) AS unique_songs, {mean_rate_sql()} AS avg_completion_rate,
  count_if(is_completed) AS completed_count, count_if(is_skipped) AS skip_count
FROM qualified_plays GROUP BY batch_date, user_id
"""

HOURLY_STATS_SQL = with_ctes(CLEAN_PLAYS_CTE, QUALIFIED_CTE) + f"""
SELECT batch_date, hour_of_day, day_of_week, count(play_id) AS play_count,
  count(DISTINCT user_id) AS unique_listeners, {mean_rate_sql()} AS avg_completion_rate
FROM qualified_plays GROUP BY batch_date, hour_of_day, day_of_week
"""

DAILY_GENRE_STATS_SQL = with_ctes(CLEAN_PLAYS_CTE, QUALIFIED_CTE) + f"""
SELECT batch_date, genre_id, count(play_id) AS play_count, count(DISTINCT user_id) AS unique_listeners,
  sum(duration_played) AS total_duration, {mean_rate_sql()} AS avg_completion_rate
FROM qualified_plays WHERE genre_id IS NOT NULL GROUP BY batch_date, genre_id
"""

DAILY_AD_STATS_SQL = with_ctes(CLEANER_CTES["ad_impressions"]) + f"""
SELECT batch_date, ad_id, count(*) AS total_impressions, count_if(is_clicked) AS total_clicks,
  {half_even_sql('count_if(is_clicked)', 'count(*)', 2, 100)} AS ctr
FROM clean_ad_impressions GROUP BY batch_date, ad_id
"""

PLAYS_ONCE_CTE = """
plays_once AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY play_id, CASE WHEN play_id IS NULL THEN struct_pack(a := user_id, b := song_id, c := played_at) END
      ORDER BY batch_date) AS _rn
    FROM clean_play_history) WHERE _rn = 1
)
"""

DAILY_PLAY_STATS_BY_EVENT_DAY_SQL = with_ctes(CLEAN_PLAYS_CTE, PLAYS_ONCE_CTE) + f"""
SELECT CAST(played_at AS DATE) AS day, song_id, artist_id, genre_id, count(play_id) AS play_count,
  count(DISTINCT user_id) AS unique_listeners, sum(duration_played) AS total_duration,
  {mean_rate_sql()} AS avg_completion_rate, count_if(is_skipped) AS skip_count,
  count_if(is_completed) AS completed_count
FROM plays_once
WHERE duration_played > 20 AND song_id IS NOT NULL AND artist_id IS NOT NULL AND genre_id IS NOT NULL
GROUP BY 1, song_id, artist_id, genre_id
"""

LATE_ARRIVALS_SQL = """
SELECT batch_date, count(*) AS late_rows, CAST(max(batch_date - CAST(played_at AS DATE)) AS INTEGER) AS max_lateness_days,
  min(CAST(played_at AS DATE)) AS earliest_event_day
FROM play_history
WHERE played_at IS NOT NULL AND batch_date - CAST(played_at AS DATE) > 1
GROUP BY batch_date
"""

PLAY_GAPS_SQL = with_ctes(CLEAN_PLAYS_CTE) + """,
g AS (
  SELECT batch_date, play_id, user_id, song_id, played_at,
    lag(played_at) OVER w AS _prev, lead(played_at) OVER w AS _next
  FROM clean_play_history WINDOW w AS (PARTITION BY batch_date, user_id ORDER BY played_at)
),
g2 AS (
  SELECT *, CASE WHEN _prev = played_at OR _next = played_at THEN 0.0
    ELSE date_diff('microsecond', _prev, played_at) / 60000000.0 END AS gap_minutes FROM g
)
SELECT batch_date, play_id, user_id, song_id, played_at, gap_minutes,
  gap_minutes IS NULL OR gap_minutes > 30 AS opens_session
FROM g2
"""

REJECTS_CTE = f"""
rejects AS (
  SELECT 'play_history' AS table_name, batch_date, reject_reason, count(*) AS rows
  FROM play_tagged WHERE reject_reason IS NOT NULL GROUP BY batch_date, reject_reason
  UNION ALL
  SELECT 'payments', batch_date, 'invalid', count(*) FROM pay_parsed
  WHERE NOT ({valid_id_sql('payment_id', 'user_id')} AND coalesce(_amount >= 0, false)
    AND coalesce(duration_days > 0, false) AND coalesce({strip_sql('plan')} <> '', false) AND paid_at IS NOT NULL)
  GROUP BY batch_date
  UNION ALL
  SELECT 'likes', batch_date, 'invalid', count(*) FROM likes
  WHERE NOT ({valid_id_sql('like_id', 'user_id', 'song_id')} AND liked_at IS NOT NULL) GROUP BY batch_date
  UNION ALL
  SELECT 'follows', batch_date, 'invalid', count(*) FROM follows
  WHERE NOT ({valid_id_sql('follow_id', 'user_id', 'artist_id')} AND followed_at IS NOT NULL) GROUP BY batch_date
  UNION ALL
  SELECT 'ad_impressions', batch_date, 'invalid', count(*) FROM ad_impressions
  WHERE NOT ({valid_id_sql('impression_id', 'ad_id', 'user_id')} AND shown_at IS NOT NULL) GROUP BY batch_date
)
"""

_EVENT_CTES = (
    CLEAN_PLAYS_CTE, CLEANER_CTES["payments"], CLEANER_CTES["likes"], CLEANER_CTES["follows"],
    CLEANER_CTES["ad_impressions"],
)

REJECTED_ROW_COUNTS_SQL = with_ctes(*_EVENT_CTES, REJECTS_CTE) + "SELECT * FROM rejects"

TABLE_ROW_AUDIT_SQL = with_ctes(*_EVENT_CTES, REJECTS_CTE) + """,
ins AS (
  SELECT 'play_history' AS table_name, batch_date, count(*) AS n FROM play_history GROUP BY batch_date
  UNION ALL SELECT 'payments', batch_date, count(*) FROM payments GROUP BY batch_date
  UNION ALL SELECT 'likes', batch_date, count(*) FROM likes GROUP BY batch_date
  UNION ALL SELECT 'follows', batch_date, count(*) FROM follows GROUP BY batch_date
  UNION ALL SELECT 'ad_impressions', batch_date, count(*) FROM ad_impressions GROUP BY batch_date
),
outs AS (
  SELECT 'play_history' AS table_name, batch_date, count(*) AS n FROM clean_play_history GROUP BY batch_date
  UNION ALL SELECT 'payments', batch_date, count(*) FROM clean_payments GROUP BY batch_date
  UNION ALL SELECT 'likes', batch_date, count(*) FROM clean_likes GROUP BY batch_date
  UNION ALL SELECT 'follows', batch_date, count(*) FROM clean_follows GROUP BY batch_date
  UNION ALL SELECT 'ad_impressions', batch_date, count(*) FROM clean_ad_impressions GROUP BY batch_date
),
errs AS (SELECT table_name, batch_date, sum(rows) AS n FROM rejects GROUP BY table_name, batch_date)
SELECT i.table_name, i.batch_date, i.n AS rows_in, coalesce(o.n, 0) AS rows_out, coalesce(e.n, 0) AS rows_error,
  i.n - coalesce(o.n, 0) - coalesce(e.n, 0) AS rows_duplicate
FROM ins i
LEFT JOIN outs o ON i.table_name = o.table_name AND i.batch_date = o.batch_date
LEFT JOIN errs e ON i.table_name = e.table_name AND i.batch_date = e.batch_date
"""
