"""Reference SQL (DuckDB dialect) for server load, payouts and the recommendation backtest."""

from encore.plans.cleaners_sql import CLEANER_CTES, with_ctes
from encore.plans.marts_sql import _BASE, FACT_PLAYS_CTE, HOT_SONGS_CTE, PAY_FACT_CTE, TOP_GENRES_CTE, _facts
from encore.plans.plays_sql import half_even_sql

PEAK_STREAMS_SQL = _facts() + """,
r AS (SELECT played_at AS s, played_at + to_seconds(least(duration_played, duration)) AS e FROM fact_plays WHERE least(duration_played, duration) > 0),
days AS (SELECT unnest(generate_series((SELECT CAST(min(s) AS DATE) FROM r),
  (SELECT CAST(max(e) - INTERVAL 1 MICROSECOND AS DATE) FROM r), INTERVAL 1 DAY)) AS ts),
moments AS (SELECT ts, sum(change) AS change FROM (
  SELECT s AS ts, 1 AS change FROM r UNION ALL SELECT e, -1 FROM r UNION ALL SELECT ts, 0 FROM days) GROUP BY ts),
running AS (SELECT ts, CAST(ts AS DATE) AS day, sum(change) OVER (ORDER BY ts) AS n FROM moments)
SELECT day, CAST(n AS BIGINT) AS peak_streams, ts AS peak_at FROM running WHERE day IN (SELECT ts FROM days)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, ts) = 1
"""

ARTIST_PAYOUTS_SQL = _facts(CLEANER_CTES["payments"], PAY_FACT_CTE) + """,
due AS (SELECT payment_id, currency, user_id, CAST(amount AS DOUBLE) AS amount, paid_at, duration_days FROM paid WHERE amount > 0),
heard AS (SELECT row_number() OVER () AS play, user_id, artist_id, played_at FROM fact_plays WHERE duration_played > 20),
pairs AS (SELECT d.*, h.play, h.artist_id, coalesce(h.played_at, d.paid_at) AS ts, count(*) OVER (PARTITION BY payment_id) AS parts
  FROM due d LEFT JOIN heard h ON h.user_id = d.user_id AND h.played_at >= d.paid_at
    AND h.played_at < d.paid_at + to_days(CAST(d.duration_days AS INTEGER)))
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, currency, artist_id, count(DISTINCT play) AS plays,
  count(DISTINCT user_id) AS payers, round(sum(amount / parts), 4) AS payout
FROM pairs GROUP BY 1, 2, 3
"""

_EARLIER = (FACT_PLAYS_CTE.replace("fact_plays AS", "all_plays AS", 1), """
fact_plays AS (SELECT * FROM all_plays WHERE day <= (SELECT max(day) FROM all_plays) - 30),
later AS (SELECT DISTINCT user_id, song_id FROM all_plays WHERE day > (SELECT max(day) FROM all_plays) - 30)
""")

RECOMMENDATION_BACKTEST_SQL = with_ctes(*_BASE[:-1], *_EARLIER, HOT_SONGS_CTE, TOP_GENRES_CTE) + f""",
everything AS (
  SELECT 'genre' AS method, user_id, song_id, hot_rank FROM candidates
  UNION ALL SELECT 'popular', user_id, song_id, rank FROM hot_songs JOIN (SELECT DISTINCT user_id FROM later) ON true),
lists AS (
  SELECT method, user_id, song_id, row_number() OVER (PARTITION BY method, user_id ORDER BY hot_rank) AS rank
  FROM everything c WHERE user_id IN (SELECT user_id FROM later)
    AND NOT EXISTS (SELECT 1 FROM fact_plays f WHERE f.user_id = c.user_id AND f.song_id = c.song_id)
  QUALIFY rank <= 10),
counts AS (SELECT method, rank, count(*) AS users, count(l.song_id) AS hits
  FROM lists LEFT JOIN later l USING (user_id, song_id) GROUP BY 1, 2)
SELECT method, CAST(rank AS INTEGER) AS rank, users, hits, {half_even_sql('hits', 'users', 4)} AS hit_rate FROM counts
"""
