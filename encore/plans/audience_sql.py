"""Reference SQL (DuckDB dialect) for the audience reports."""

from encore.plans.cleaners_sql import CLEANER_CTES, with_ctes
from encore.plans.marts_sql import LIKE_FACT_CTE, PAY_FACT_CTE, _facts
from encore.plans.plays_sql import half_even_sql

RETENTION_COHORTS_SQL = _facts() + f""",
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', day) AS DATE) AS m FROM fact_plays),
first AS (SELECT user_id, min(m) AS cohort_month FROM um GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM first GROUP BY 1),
grid AS (SELECT cohort_month, cohort_users, unnest(range(datediff('month', cohort_month, (SELECT max(m) FROM um)) + 1)) AS k
  FROM sizes),
active AS (SELECT cohort_month, datediff('month', cohort_month, m) AS k, count(*) AS n FROM um JOIN first USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(g.k AS INTEGER) AS month_number, cohort_users, coalesce(n, 0) AS active_users,
  {half_even_sql('coalesce(n, 0)', 'cohort_users', 4)} AS retention
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.k = g.k
"""

SUBSCRIBER_MOVEMENT_SQL = with_ctes(CLEANER_CTES["users"], CLEANER_CTES["payments"], PAY_FACT_CTE) + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(paid_at)), date_trunc('month', max(paid_at)), INTERVAL 1 MONTH)) AS DATE)
  AS month FROM paid),
subs AS (SELECT DISTINCT month, user_id FROM months JOIN paid
  ON paid_at < month + INTERVAL 1 MONTH AND paid_at + to_days(CAST(duration_days AS INTEGER)) >= month + INTERVAL 1 MONTH),
seen AS (SELECT month, user_id, lag(month) OVER w AS before, lead(month) OVER w AS after FROM subs
  WINDOW w AS (PARTITION BY user_id ORDER BY month))
SELECT m.month, count(s.user_id) AS subscribers, count(*) FILTER (s.user_id IS NOT NULL AND before IS NULL) AS new_subscribers,
  count(*) FILTER (before < m.month - INTERVAL 1 MONTH) AS returned,
  (SELECT count(*) FROM seen c WHERE c.month = m.month - INTERVAL 1 MONTH AND (c.after IS NULL OR c.after > m.month)) AS churned
FROM months m LEFT JOIN seen s ON s.month = m.month GROUP BY m.month
"""

AD_CAMPAIGN_REPORT_SQL = with_ctes(CLEANER_CTES["users"], CLEANER_CTES["ads"], CLEANER_CTES["ad_impressions"]) + f""",
once AS (SELECT * FROM clean_ad_impressions QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY batch_date) = 1),
shown AS (SELECT * FROM once WHERE user_id IN (SELECT user_id FROM clean_users)),
t AS (SELECT a.ad_id, a.title, a.sponsor, count(i.ad_id) AS impressions, count(DISTINCT i.user_id) AS users_reached,
  count(*) FILTER (i.is_clicked) AS clicks,
  count(*) FILTER (CAST(i.shown_at AS DATE) < a.start_date OR CAST(i.shown_at AS DATE) > a.end_date) AS off_schedule
  FROM clean_ads a LEFT JOIN shown i ON i.ad_id = a.ad_id GROUP BY a.ad_id, a.title, a.sponsor)
SELECT ad_id, title, sponsor, impressions, users_reached, clicks, {half_even_sql('clicks', 'impressions', 2, 100)} AS ctr,
  {half_even_sql('impressions', 'users_reached', 2)} AS frequency, off_schedule
FROM t
"""

SIMILAR_SONGS_SQL = _facts(CLEANER_CTES["likes"], LIKE_FACT_CTE) + """,
fans AS (SELECT DISTINCT song_id, user_id FROM fact_likes),
sizes AS (SELECT song_id, count(*) AS n FROM fans GROUP BY 1),
shared AS (SELECT x.song_id, y.song_id AS similar_song_id, count(*) AS shared_fans
  FROM fans x JOIN fans y ON x.user_id = y.user_id AND x.song_id <> y.song_id GROUP BY 1, 2 HAVING count(*) >= 2),
scored AS (SELECT s.song_id, similar_song_id, shared_fans, shared_fans / (a.n + b.n - shared_fans) AS similarity
  FROM shared s JOIN sizes a ON a.song_id = s.song_id JOIN sizes b ON b.song_id = similar_song_id)
SELECT song_id, CAST(rank AS INTEGER) AS rank, similar_song_id, shared_fans, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, similar_song_id) AS rank FROM scored)
WHERE rank <= 10
"""
