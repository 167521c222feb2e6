"""Reference SQL (DuckDB dialect) for the final results of the streaming
jobs, stated over the whole tables at once; the tests compare the streams
with it."""

from encore.plans.cleaners_sql import valid_id_sql, with_ctes
from encore.plans.plays_sql import CLEAN_PLAYS_CTE, PLAYS_ONCE_CTE, PLAY_COLS

STREAM_INGEST_PLAYS_SQL = with_ctes(CLEAN_PLAYS_CTE) + f"SELECT {', '.join(PLAY_COLS)} FROM clean_play_history"

STREAM_DEDUP_IMPRESSIONS_SQL = f"""
SELECT impression_id, ad_id, user_id, shown_at, is_clicked FROM (
  SELECT impression_id, ad_id, user_id, shown_at, coalesce(is_clicked, false) AS is_clicked, run_id
  FROM ad_impressions
  WHERE {valid_id_sql('impression_id', 'ad_id', 'user_id')} AND shown_at IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY run_id, shown_at, ad_id NULLS LAST,
  user_id NULLS LAST, is_clicked NULLS LAST) = 1
"""

STREAM_SESSIONS_SQL = with_ctes(CLEAN_PLAYS_CTE, PLAYS_ONCE_CTE) + """,
f AS (
  SELECT user_id, played_at, duration_played,
    CASE WHEN lag(played_at) OVER w IS NULL
      OR date_diff('microsecond', lag(played_at) OVER w, played_at) > 30 * 60000000 THEN 1 ELSE 0 END AS o
  FROM plays_once WINDOW w AS (PARTITION BY user_id ORDER BY played_at)
),
n AS (SELECT *, sum(o) OVER (PARTITION BY user_id ORDER BY played_at ROWS UNBOUNDED PRECEDING) AS s FROM f)
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
  sum(duration_played) AS seconds_listened
FROM n GROUP BY user_id, s
"""

STREAM_HOURLY_STATS_SQL = with_ctes(CLEAN_PLAYS_CTE, PLAYS_ONCE_CTE) + """
SELECT date_trunc('hour', played_at) AS hour_start, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays_once WHERE duration_played > 20 GROUP BY 1
"""
