"""Reference SQL (DuckDB dialect) for the warehouse-based reports, used by
the tests to check the Spark plans.  Surrogate keys are hashes that SQL does
not reproduce, so these queries work on natural ids: a fact row exists when
its user, song and artist are clean members, and its genre is known when the
genre id is a clean genre."""

from encore.plans.cleaners_sql import CLEANER_CTES, with_ctes
from encore.plans.plays_sql import CLEAN_PLAYS_CTE, PLAYS_ONCE_CTE, half_even_sql, mean_rate_sql

FACT_PLAYS_CTE = """
fact_plays AS (
  SELECT p.*, p.genre_id IN (SELECT genre_id FROM clean_genres) AS genre_known,
    CAST(p.played_at AS DATE) AS day
  FROM plays_once p
  WHERE p.user_id IN (SELECT user_id FROM clean_users)
    AND p.song_id IN (SELECT song_id FROM clean_songs)
    AND p.artist_id IN (SELECT artist_id FROM clean_artists)
)
"""

_BASE = (
    CLEANER_CTES["users"], CLEANER_CTES["songs"], CLEANER_CTES["artists"], CLEANER_CTES["genres"],
    CLEAN_PLAYS_CTE, PLAYS_ONCE_CTE, FACT_PLAYS_CTE,
)


def _facts(*extra: str) -> str:
    return with_ctes(*_BASE, *extra)


def _top_songs(period: str) -> str:
    return _facts() + f"""
SELECT period_start, CAST(rank AS INTEGER) AS rank, song_id, plays, listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY plays DESC, song_id ASC) AS rank FROM (
    SELECT {period} AS period_start, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM fact_plays GROUP BY 1, song_id))
WHERE rank <= 50
"""


TOP_SONGS_DAILY_SQL = _top_songs("day")
TOP_SONGS_WEEKLY_SQL = _top_songs("CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE)")
TOP_SONGS_MONTHLY_SQL = _top_songs("CAST(date_trunc('month', day) AS DATE)")


def _genre_stats(period: str) -> str:
    return _facts() + f""",
p AS (SELECT *, {period} AS period_start FROM fact_plays),
totals AS (SELECT period_start, count(*) AS total FROM p GROUP BY period_start)
SELECT g.period_start, genre_id, plays, listeners, seconds, avg_completion,
  {half_even_sql('plays', 'total', 4)} AS share
FROM (
  SELECT period_start, genre_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    sum(duration_played) AS seconds, {mean_rate_sql()} AS avg_completion
  FROM p WHERE genre_known GROUP BY period_start, genre_id) g
JOIN totals t ON g.period_start = t.period_start
"""


GENRE_STATS_DAILY_SQL = _genre_stats("day")
GENRE_STATS_MONTHLY_SQL = _genre_stats("CAST(date_trunc('month', day) AS DATE)")

HOURLY_HEATMAP_SQL = _facts() + """
SELECT CAST(d AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour_of_day,
  coalesce(plays, 0) AS plays, coalesce(listeners, 0) AS listeners
FROM range(7) AS t1(d) JOIN range(24) AS t2(h) ON true
LEFT JOIN (SELECT day_of_week, hour_of_day, count(*) AS plays, count(DISTINCT user_id) AS listeners
           FROM fact_plays GROUP BY 1, 2) c ON c.day_of_week = d AND c.hour_of_day = h
"""

ARTIST_STATS_MONTHLY_SQL = _facts() + """
SELECT period_start, artist_id, plays, listeners, songs, seconds,
  CAST(row_number() OVER (PARTITION BY period_start ORDER BY plays DESC, artist_id ASC) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS period_start, artist_id, count(*) AS plays,
        count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs, sum(duration_played) AS seconds
      FROM fact_plays GROUP BY 1, 2)
"""

YOY_COMPARISON_SQL = _facts() + f""",
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS period_start, count(*) AS plays,
        count(DISTINCT user_id) AS listeners FROM fact_plays GROUP BY 1)
SELECT a.period_start, a.plays, a.listeners, b.plays AS prev_plays, b.listeners AS prev_listeners,
  {half_even_sql('a.plays - b.plays', 'b.plays', 2, 100)} AS plays_growth_pct,
  {half_even_sql('a.listeners - b.listeners', 'b.listeners', 2, 100)} AS listeners_growth_pct
FROM m a LEFT JOIN m b ON b.period_start = CAST(a.period_start - INTERVAL 12 MONTH AS DATE)
"""

COMPLETION_STATS_SQL = _facts() + f"""
SELECT song_id, count(*) AS plays, {mean_rate_sql()} AS avg_completion,
  {half_even_sql('count_if(is_completed)', 'count(*)', 4)} AS completed_share,
  {half_even_sql('count_if(is_skipped)', 'count(*)', 4)} AS skipped_share,
  {half_even_sql('count_if(NOT coalesce(is_completed, false) AND NOT coalesce(is_skipped, false))', 'count(*)', 4)}
    AS partial_share
FROM fact_plays GROUP BY song_id
"""

_CALENDAR = """,
ud AS (SELECT DISTINCT user_id, day FROM fact_plays),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM ud)
"""

DAU_WAU_MAU_SQL = _facts() + _CALENDAR + f""",
c AS (
  SELECT c.day,
    count(DISTINCT CASE WHEN ud.day = c.day THEN ud.user_id END) AS dau,
    count(DISTINCT CASE WHEN ud.day > c.day - 7 THEN ud.user_id END) AS wau,
    count(DISTINCT ud.user_id) AS mau
  FROM cal c LEFT JOIN ud ON ud.day <= c.day AND ud.day > c.day - 30
  GROUP BY c.day
)
SELECT day, dau, wau, mau, {half_even_sql('dau', 'mau', 4)} AS stickiness FROM c
"""

DAU_TREND_SQL = _facts() + _CALENDAR + f""",
d AS (SELECT c.day, count(DISTINCT ud.user_id) AS dau FROM cal c LEFT JOIN ud ON ud.day = c.day GROUP BY c.day)
SELECT day, dau,
  {half_even_sql('sum(dau) OVER w7', 'count(*) OVER w7', 2)} AS dau_7d_avg,
  dau - lag(dau) OVER (ORDER BY day) AS dod_change
FROM d WINDOW w7 AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DIM_USER_CTE = """
snap AS (
  SELECT u.*, p.country, p.gender FROM clean_users u
  LEFT JOIN clean_user_profiles p ON u.batch_date = p.batch_date AND u.user_id = p.user_id
),
snap_lag AS (
  SELECT *, lag(plan) OVER w AS _plan, lag(role) OVER w AS _role, lag(country) OVER w AS _country,
    lag(gender) OVER w AS _gender, lag(1) OVER w AS _seen
  FROM snap WINDOW w AS (PARTITION BY user_id ORDER BY batch_date)
),
opened AS (
  SELECT * FROM snap_lag
  WHERE _seen IS NULL OR plan IS DISTINCT FROM _plan OR role IS DISTINCT FROM _role
    OR country IS DISTINCT FROM _country OR gender IS DISTINCT FROM _gender
),
dim_user AS (
  SELECT user_id, email, display_name, role, plan, country, gender, created_at AS registration_date,
    batch_date AS effective_date,
    CAST(lead(batch_date) OVER (PARTITION BY user_id ORDER BY batch_date) - INTERVAL 1 DAY AS DATE) AS expiry_date,
    lead(batch_date) OVER (PARTITION BY user_id ORDER BY batch_date) IS NULL AS is_current
  FROM opened
)
"""

USER_CHANGES_SQL = with_ctes(CLEANER_CTES["users"], CLEANER_CTES["user_profiles"], DIM_USER_CTE) + """
SELECT user_id, batch_date, CASE WHEN _seen IS NULL THEN 'new' ELSE 'changed' END AS change_kind,
  CASE WHEN _seen IS NULL THEN NULL ELSE concat_ws(',',
    CASE WHEN plan IS DISTINCT FROM _plan THEN 'plan' END,
    CASE WHEN role IS DISTINCT FROM _role THEN 'role' END,
    CASE WHEN country IS DISTINCT FROM _country THEN 'country' END,
    CASE WHEN gender IS DISTINCT FROM _gender THEN 'gender' END) END AS changed_columns
FROM opened
"""

USER_PLAN_DISTRIBUTION_SQL = with_ctes(CLEANER_CTES["users"], CLEANER_CTES["user_profiles"], DIM_USER_CTE) + f"""
SELECT plan, count(*) AS users,
  {half_even_sql('count(*)', '(SELECT count(*) FROM dim_user WHERE is_current)', 4)} AS share
FROM dim_user WHERE is_current GROUP BY plan
"""

USER_PLAN_MONTHLY_SQL = with_ctes(CLEANER_CTES["users"], CLEANER_CTES["user_profiles"], DIM_USER_CTE) + """,
ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end FROM (
    SELECT unnest(generate_series(CAST(date_trunc('month', min(effective_date)) AS DATE),
                                  CAST(date_trunc('month', max(effective_date)) AS DATE), INTERVAL 1 MONTH)) AS m
    FROM dim_user))
SELECT e.month_end, d.plan, count(DISTINCT d.user_id) AS users
FROM ends e JOIN dim_user d ON d.effective_date <= e.month_end AND (d.expiry_date IS NULL OR d.expiry_date >= e.month_end)
GROUP BY e.month_end, d.plan
"""

_SEGMENTS_CTE = """
ref AS (SELECT max(day) AS as_of FROM fact_plays),
per AS (
  SELECT user_id, max(day) AS last_play_day, count_if(day >= (SELECT as_of FROM ref) - 29) AS plays_30d
  FROM fact_plays WHERE day <= (SELECT as_of FROM ref) GROUP BY user_id
),
seg AS (
  SELECT u.user_id, u.plan, p.last_play_day,
    CAST((SELECT as_of FROM ref) - p.last_play_day AS INTEGER) AS days_since, coalesce(p.plays_30d, 0) AS plays_30d
  FROM dim_user u LEFT JOIN per p ON u.user_id = p.user_id WHERE u.is_current
),
user_segmentation AS (
  SELECT *, CASE WHEN last_play_day IS NULL OR days_since > 30 THEN 'churned'
    WHEN days_since >= 15 THEN 'at_risk' WHEN days_since >= 5 THEN 'occasional'
    WHEN plays_30d >= 200 THEN 'heavy' WHEN plays_30d >= 100 THEN 'regular' ELSE 'casual' END AS segment
  FROM seg
)
"""

USER_SEGMENTATION_SQL = _facts(CLEANER_CTES["user_profiles"], DIM_USER_CTE, _SEGMENTS_CTE) + "SELECT * FROM user_segmentation"

SEGMENT_SUMMARY_SQL = _facts(CLEANER_CTES["user_profiles"], DIM_USER_CTE, _SEGMENTS_CTE) + f"""
SELECT segment, count(*) AS users,
  {half_even_sql('count(*)', '(SELECT count(*) FROM user_segmentation)', 4)} AS share,
  {half_even_sql('sum(plays_30d)', 'count(*)', 2)} AS avg_plays_30d,
  {half_even_sql("count_if(plan = 'premium')", 'count(*)', 4)} AS premium_share
FROM user_segmentation GROUP BY segment
"""

SESSIONS_CTE = """
ses_flags AS (
  SELECT user_id, played_at, duration_played,
    CASE WHEN lag(played_at) OVER w IS NULL
      OR date_diff('microsecond', lag(played_at) OVER w, played_at) > 30 * 60000000 THEN 1 ELSE 0 END AS _open
  FROM fact_plays WINDOW w AS (PARTITION BY user_id ORDER BY played_at)
),
ses_numbered AS (
  SELECT *, sum(_open) OVER (PARTITION BY user_id ORDER BY played_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM ses_flags
),
play_sessions AS (
  SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
    sum(duration_played) AS seconds_listened
  FROM ses_numbered GROUP BY user_id, n
)
"""

PLAY_SESSIONS_SQL = _facts(SESSIONS_CTE) + "SELECT * FROM play_sessions"

AVG_SESSION_LENGTH_SQL = _facts(SESSIONS_CTE) + f"""
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
  {half_even_sql('sum(seconds_listened)', 'count(*)', 2)} AS avg_seconds,
  {half_even_sql('sum(plays)', 'count(*)', 2)} AS avg_plays
FROM play_sessions GROUP BY 1
"""

FIRST_PLAY_SQL = _facts() + """
SELECT user_id, song_id, min(played_at) AS first_played_at, count(*) AS plays FROM fact_plays GROUP BY 1, 2
"""


def _user_top(item: str, n: int, where: str = "true") -> str:
    return _facts() + f"""
SELECT user_id, {item}, plays, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, {item} ASC) AS rank FROM (
    SELECT user_id, {item}, count(*) AS plays FROM fact_plays WHERE {where} GROUP BY 1, 2))
WHERE rank <= {n}
"""


USER_TOP_SONGS_SQL = _user_top("song_id", 50)
USER_TOP_ARTISTS_SQL = _user_top("artist_id", 20)
USER_TOP_GENRES_SQL = _user_top("genre_id", 3, "genre_known AND genre_id IS NOT NULL")

HOT_SONGS_CTE = """
hot_songs AS (
  SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id ASC) AS INTEGER) AS rank, song_id, genre_id, plays
  FROM (SELECT f.song_id, s.genre_id, count(*) AS plays FROM fact_plays f
        JOIN clean_songs s ON f.song_id = s.song_id
        WHERE s.genre_id IN (SELECT genre_id FROM clean_genres) GROUP BY 1, 2)
  QUALIFY rank <= 500
)
"""

HOT_SONGS_SQL = _facts(HOT_SONGS_CTE) + "SELECT * FROM hot_songs"

SONG_PLAY_COUNTS_SQL = _facts() + """
SELECT s.song_id, coalesce(c.n, s.play_count) AS play_count
FROM clean_songs s LEFT JOIN (SELECT song_id, count(*) AS n FROM fact_plays GROUP BY 1) c ON s.song_id = c.song_id
"""

LIKE_FACT_CTE = """
likes_once AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY like_id ORDER BY batch_date) AS _rn
  FROM clean_likes) WHERE _rn = 1
),
fact_likes AS (
  SELECT * FROM likes_once
  WHERE user_id IN (SELECT user_id FROM clean_users) AND song_id IN (SELECT song_id FROM clean_songs)
)
"""

USER_PERSONAL_STATS_SQL = _facts(CLEANER_CTES["likes"], LIKE_FACT_CTE) + """
SELECT f.user_id, count(*) AS plays, sum(duration_played) AS seconds, count(DISTINCT song_id) AS songs,
  count(DISTINCT artist_id) AS artists, count(DISTINCT day) AS active_days,
  coalesce(max(l.n), 0) AS likes, min(played_at) AS first_play, max(played_at) AS last_play
FROM fact_plays f LEFT JOIN (SELECT user_id, count(*) AS n FROM fact_likes GROUP BY 1) l ON f.user_id = l.user_id
GROUP BY f.user_id
"""

SONG_LIKE_COUNTS_SQL = _facts(CLEANER_CTES["likes"], LIKE_FACT_CTE) + """
SELECT s.song_id, coalesce(c.n, s.like_count) AS like_count
FROM clean_songs s LEFT JOIN (SELECT song_id, count(*) AS n FROM fact_likes GROUP BY 1) c ON s.song_id = c.song_id
"""


def _top_value(col: str, out: str) -> str:
    return f"""
(SELECT user_id, {col} AS {out} FROM (
   SELECT user_id, {col}, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, {col} ASC) AS r
   FROM fp WHERE {col} IS NOT NULL GROUP BY user_id, {col}) WHERE r = 1)
"""


USER_PREFERENCES_SQL = _facts() + f""",
fp AS (SELECT f.*, s.mood FROM fact_plays f LEFT JOIN clean_songs s ON f.song_id = s.song_id)
SELECT u.user_id, g.top_genre_id, a.top_artist_id, m.top_mood, CAST(h.top_hour AS INTEGER) AS top_hour
FROM (SELECT DISTINCT user_id FROM fact_plays) u
LEFT JOIN {_top_value('genre_id', 'top_genre_id')} g ON u.user_id = g.user_id
LEFT JOIN {_top_value('artist_id', 'top_artist_id')} a ON u.user_id = a.user_id
LEFT JOIN {_top_value('mood', 'top_mood')} m ON u.user_id = m.user_id
LEFT JOIN {_top_value('hour_of_day', 'top_hour')} h ON u.user_id = h.user_id
"""

PAY_FACT_CTE = """
pay_once AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY batch_date) AS _rn
  FROM clean_payments) WHERE _rn = 1
),
fact_payments AS (SELECT * FROM pay_once WHERE user_id IN (SELECT user_id FROM clean_users)),
paid AS (SELECT * FROM fact_payments WHERE status = 'success')
"""

_PAY = (CLEANER_CTES["users"], CLEANER_CTES["payments"], PAY_FACT_CTE)

REVENUE_DAILY_SQL = with_ctes(*_PAY) + """
SELECT CAST(paid_at AS DATE) AS day, currency, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS payments,
  count(DISTINCT user_id) AS payers
FROM paid GROUP BY 1, 2
"""

REVENUE_MONTHLY_SQL = with_ctes(*_PAY) + f""",
m AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS period_start, currency,
        CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS payments, count(DISTINCT user_id) AS payers
      FROM paid GROUP BY 1, 2)
SELECT a.period_start, a.currency, a.revenue, a.payments, a.payers, b.revenue AS prev_revenue,
  {half_even_sql('CAST(a.revenue * 100 AS BIGINT) - CAST(b.revenue * 100 AS BIGINT)', 'CAST(b.revenue * 100 AS BIGINT)', 2, 100)}
    AS growth_pct
FROM m a LEFT JOIN m b ON a.currency = b.currency
  AND b.period_start = CAST(a.period_start - INTERVAL 1 MONTH AS DATE)
"""

REVENUE_BY_PLAN_SQL = with_ctes(*_PAY) + f""",
r AS (SELECT plan, currency, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT user_id) AS payers
      FROM paid GROUP BY 1, 2)
SELECT plan, currency, revenue, payers,
  CAST(CAST(revenue AS DECIMAL(38,6)) / payers AS DECIMAL(18,2)) AS revenue_per_payer,
  {half_even_sql('CAST(revenue * 100 AS BIGINT)', 'sum(CAST(revenue * 100 AS BIGINT)) OVER (PARTITION BY currency)', 4)}
    AS share
FROM r
"""

FOLLOW_CTES = (CLEANER_CTES["follows"], CLEANER_CTES["artists"])

HOT_ARTISTS_SQL = with_ctes(*FOLLOW_CTES) + """
SELECT CAST(rank AS INTEGER) AS rank, artist_id, followers FROM (
  SELECT a.artist_id, coalesce(f.n, 0) AS followers,
    row_number() OVER (ORDER BY coalesce(f.n, 0) DESC, a.artist_id ASC) AS rank
  FROM clean_artists a LEFT JOIN (SELECT artist_id, count(DISTINCT user_id) AS n FROM clean_follows GROUP BY 1) f
    ON a.artist_id = f.artist_id)
WHERE rank <= 30
"""

TOP_GENRES_CTE = """
user_top_genres AS (
  SELECT user_id, genre_id, plays, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre_id ASC) AS rank FROM (
      SELECT user_id, genre_id, count(*) AS plays FROM fact_plays WHERE genre_known AND genre_id IS NOT NULL
      GROUP BY 1, 2)) WHERE rank <= 3
),
candidates AS (
  SELECT t.user_id, h.song_id, h.rank AS hot_rank FROM user_top_genres t JOIN hot_songs h ON t.genre_id = h.genre_id
  UNION
  SELECT u.user_id, h.song_id, h.rank FROM (SELECT DISTINCT user_id FROM clean_users) u
  JOIN hot_songs h ON true
  WHERE u.user_id NOT IN (SELECT user_id FROM user_top_genres)
)
"""

USER_CANDIDATE_SONGS_SQL = _facts(HOT_SONGS_CTE, TOP_GENRES_CTE) + "SELECT * FROM candidates"

SONG_RECOMMENDATIONS_SQL = _facts(HOT_SONGS_CTE, TOP_GENRES_CTE) + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT c.user_id, c.song_id, h.plays,
    row_number() OVER (PARTITION BY c.user_id ORDER BY h.plays DESC, c.song_id ASC) AS rank
  FROM candidates c JOIN hot_songs h ON c.song_id = h.song_id
  WHERE NOT EXISTS (SELECT 1 FROM fact_plays f WHERE f.user_id = c.user_id AND f.song_id = c.song_id))
WHERE rank <= 10
"""

MERGE_USER_SNAPSHOTS_SQL = with_ctes(CLEANER_CTES["users"]) + """
SELECT user_id, email, display_name, role, plan, is_active, created_at, updated_at, last_login_at, batch_date
FROM clean_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_date DESC) = 1
"""

ACCUMULATE_LIKES_SQL = with_ctes(CLEANER_CTES["likes"]) + """
SELECT user_id, song_id, like_id, liked_at, batch_date
FROM clean_likes QUALIFY row_number() OVER (PARTITION BY user_id, song_id ORDER BY batch_date) = 1
"""

DIM_DATE_SQL = with_ctes(
    CLEAN_PLAYS_CTE, CLEANER_CTES["payments"], CLEANER_CTES["likes"], CLEANER_CTES["follows"],
    CLEANER_CTES["ad_impressions"],
) + """,
b AS (
  SELECT min(t) AS lo, max(t) AS hi FROM (
    SELECT played_at AS t FROM clean_play_history UNION ALL SELECT paid_at FROM clean_payments
    UNION ALL SELECT liked_at FROM clean_likes UNION ALL SELECT followed_at FROM clean_follows
    UNION ALL SELECT shown_at FROM clean_ad_impressions)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
FROM (SELECT unnest(generate_series(CAST(lo AS DATE), CAST(hi AS DATE), INTERVAL 1 DAY)) AS d FROM b)
"""
