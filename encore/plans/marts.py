"""Reporting marts over the warehouse facts.

The service names 22 marts; their definitions here are this library's own.
Plays are fact rows (each play once, short plays included) and a play's day
is the date of its start.  Users are counted by user_id.  Rankings break ties
by the ascending id; limits and thresholds are arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.numeric import exact_mean_4, half_even_div, rate_units
from encore.functions.time import month_start, week_start
from encore.operators.rolling import calendar, trailing_distinct
from encore.operators.topn import ranked
from encore.plans.plays import play_sessions

PERIODS = {
    "day": lambda c: F.to_date(c),
    "week": week_start,
    "month": month_start,
}


def _period(fact: DataFrame, grain: str, ts: str = "played_at") -> DataFrame:
    return fact.withColumn("period_start", PERIODS[grain](F.col(ts)))


def _mean_rate(rate: str = "completion_rate") -> Column:
    return exact_mean_4(F.sum(rate_units(rate)), F.count(F.col(rate)))


def top_songs(fact_plays: DataFrame, grain: str, n: int = 50) -> DataFrame:
    """Per period (day, Monday week or month): the ``n`` most played songs
    with plays, distinct listeners and rank.  Counted from plays, never by
    adding smaller periods."""
    counts = _period(fact_plays, grain).groupBy("period_start", "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    return ranked(counts, ["period_start"], [F.col("plays").desc(), F.col("song_id").asc()], n).select(
        "period_start", F.col("rank").cast("int"), "song_id", "plays", "listeners"
    )


def genre_stats(fact_plays: DataFrame, grain: str) -> DataFrame:
    """Per period and known genre: plays, listeners, seconds, mean completion
    and share of all the period's plays (plays of no known genre count in the
    total only, as a group of their own)."""
    p = _period(fact_plays, grain).withColumn("_known", F.col("genre_key").isNotNull())
    genre = F.when(F.col("_known"), F.col("genre_id")).alias("genre_id")
    rows = p.groupBy("period_start", "_known", genre).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("duration_played").cast("long").alias("seconds"),
        _mean_rate().alias("avg_completion"),
    )
    total = F.sum("plays").over(Window.partitionBy("period_start"))
    return rows.withColumn("_total", total).where("_known").select(
        "period_start", "genre_id", "plays", "listeners", "seconds", "avg_completion",
        half_even_div("plays", "_total", 4).alias("share"),
    )


def hourly_heatmap(fact_plays: DataFrame) -> DataFrame:
    """Plays and listeners for each weekday (Monday 0) and hour over all
    history; all 168 cells, empty ones 0."""
    cells = fact_plays.groupBy("day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    grid = fact_plays.sparkSession.range(168).select(
        (F.col("id") / 24).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour_of_day")
    )
    return grid.join(F.broadcast(cells), ["day_of_week", "hour_of_day"], "left").select(
        "day_of_week", "hour_of_day",
        F.coalesce(F.col("plays"), F.lit(0)).cast("long").alias("plays"),
        F.coalesce(F.col("listeners"), F.lit(0)).cast("long").alias("listeners"),
    )


def artist_stats_monthly(fact_plays: DataFrame) -> DataFrame:
    """Per month and artist: plays, listeners, distinct songs, seconds and the
    artist's rank in the month by plays."""
    rows = _period(fact_plays, "month").groupBy("period_start", "artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
        F.sum("duration_played").cast("long").alias("seconds"),
    )
    return ranked(rows, ["period_start"], [F.col("plays").desc(), F.col("artist_id").asc()]).select(
        "period_start", "artist_id", "plays", "listeners", "songs", "seconds", F.col("rank").cast("int")
    )


def yoy_comparison(fact_plays: DataFrame) -> DataFrame:
    """Per month: plays and listeners against the same month a year earlier,
    with growth in percent (2 places, NULL without a prior month)."""
    months = _period(fact_plays, "month").groupBy("period_start").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    prev = months.select(
        F.add_months("period_start", 12).alias("period_start"),
        F.col("plays").alias("prev_plays"),
        F.col("listeners").alias("prev_listeners"),
    )
    j = months.join(prev, "period_start", "left")
    return j.select(
        "period_start", "plays", "listeners", "prev_plays", "prev_listeners",
        half_even_div(F.col("plays") - F.col("prev_plays"), "prev_plays", 2, scale=100).alias("plays_growth_pct"),
        half_even_div(F.col("listeners") - F.col("prev_listeners"), "prev_listeners", 2, scale=100).alias(
            "listeners_growth_pct"
        ),
    )


def completion_stats(fact_plays: DataFrame) -> DataFrame:
    """Per song: plays, mean completion and the shares completed, skipped and
    in between (4 places each)."""
    rows = fact_plays.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        _mean_rate().alias("avg_completion"),
        F.count_if(F.col("is_completed")).alias("_c"),
        F.count_if(F.col("is_skipped")).alias("_s"),
        F.count_if(~F.coalesce(F.col("is_completed"), F.lit(False)) & ~F.coalesce(F.col("is_skipped"), F.lit(False))).alias("_p"),
    )
    return rows.select(
        "song_id", "plays", "avg_completion",
        half_even_div("_c", "plays", 4).alias("completed_share"),
        half_even_div("_s", "plays", 4).alias("skipped_share"),
        half_even_div("_p", "plays", 4).alias("partial_share"),
    )


def _play_days(fact_plays: DataFrame) -> DataFrame:
    return fact_plays.select("user_id", F.to_date("played_at").alias("day"))


def _play_calendar(days: DataFrame) -> DataFrame:
    bounds = days.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    return calendar(bounds, "_lo", "_hi", "day")


def dau_wau_mau(fact_plays: DataFrame) -> DataFrame:
    """Per day from the first to the last play day: distinct users that day,
    over the trailing 7 and 30 days, and dau / mau."""
    days = _play_days(fact_plays)
    counts = trailing_distinct(days, "user_id", "day", {"dau": 1, "wau": 7, "mau": 30}, _play_calendar(days))
    return counts.withColumn("stickiness", half_even_div("dau", "mau", 4))


def dau_trend(fact_plays: DataFrame) -> DataFrame:
    """Daily active users on a gap-free calendar, with the mean over the day
    and up to 6 days before (2 places) and the change from the day before."""
    days = _play_days(fact_plays)
    d = trailing_distinct(days, "user_id", "day", {"dau": 1}, _play_calendar(days))
    # The calendar has one row per day, so an unpartitioned window is small.
    w = Window.orderBy("day")
    trail = w.rowsBetween(-6, 0)
    return d.select(
        "day", "dau",
        half_even_div(F.sum("dau").over(trail), F.count(F.lit(1)).over(trail), 2).alias("dau_7d_avg"),
        (F.col("dau") - F.lag("dau").over(w)).alias("dod_change"),
    )


def user_plan_distribution(dim_user: DataFrame) -> DataFrame:
    """Current users per plan and the plan's share of all current users."""
    cur = dim_user.where("is_current")
    per = cur.groupBy("plan").agg(F.count(F.lit(1)).alias("users"))
    total = cur.agg(F.count(F.lit(1)).alias("_t"))
    return per.select("plan", "users", half_even_div(F.col("users"), total.scalar(), 4).alias("share"))


def user_plan_monthly(dim_user: DataFrame) -> DataFrame:
    """Users per plan at each month end from the month of the earliest to that
    of the latest effective date.  Each version is expanded into the month
    ends it covers, which are few per version."""
    bounds = dim_user.agg(F.last_day(F.max("effective_date")).alias("_hi"))
    last_end = bounds.scalar()
    first_end = F.last_day("effective_date")
    exp = F.col("expiry_date")
    until = F.when(exp.isNull(), last_end).otherwise(
        F.when(F.last_day(exp) == exp, exp).otherwise(F.last_day(F.add_months(exp, -1)))
    )
    until = F.least(until, last_end)
    starts = F.sequence(F.trunc(first_end, "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    covered = dim_user.where(first_end <= until).select(
        "user_id", "plan", F.explode(starts).alias("_m")
    ).select("user_id", "plan", F.last_day("_m").alias("month_end"))
    return covered.groupBy("month_end", "plan").agg(F.count_distinct("user_id").alias("users"))


def user_segmentation(fact_plays: DataFrame, dim_user: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Every current user in one activity segment by days since the last play
    on or before ``as_of`` (default: the latest play day) and plays in the 30
    days ending on it."""
    days = fact_plays.select("user_id", F.to_date("played_at").alias("day"))
    ref = F.lit(as_of).cast("date") if as_of is not None else days.agg(F.max("day")).scalar()
    seen = days.where(F.col("day") <= ref).groupBy("user_id").agg(
        F.max("day").alias("last_play_day"),
        F.count_if(F.col("day") >= F.date_sub(ref, 29)).alias("plays_30d"),
    )
    users = dim_user.where("is_current").select("user_id", "plan")
    j = users.join(seen, "user_id", "left")
    since = F.datediff(ref, F.col("last_play_day"))
    plays = F.coalesce(F.col("plays_30d"), F.lit(0)).cast("long")
    segment = (
        F.when(F.col("last_play_day").isNull() | (since > 30), F.lit("churned"))
        .when(since >= 15, F.lit("at_risk"))
        .when(since >= 5, F.lit("occasional"))
        .when(plays >= 200, F.lit("heavy"))
        .when(plays >= 100, F.lit("regular"))
        .otherwise(F.lit("casual"))
    )
    return j.select(
        "user_id", "plan", "last_play_day", since.cast("int").alias("days_since"), plays.alias("plays_30d"),
        segment.alias("segment"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: users, share of all users, mean recent plays and the share
    on the premium plan."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("plays_30d").alias("_plays"),
        F.count_if(F.col("plan") == "premium").alias("_prem"),
    )
    total = segments.agg(F.count(F.lit(1))).scalar()
    return per.select(
        "segment", "users",
        half_even_div(F.col("users"), total, 4).alias("share"),
        half_even_div("_plays", "users", 2).alias("avg_plays_30d"),
        half_even_div("_prem", "users", 4).alias("premium_share"),
    )


def avg_session_length(fact_plays: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Per day on which sessions start: sessions, mean seconds and mean plays
    per session (2 places)."""
    s = play_sessions(fact_plays, gap_minutes)
    per = s.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("seconds_listened").alias("_secs"),
        F.sum("plays").alias("_plays"),
    )
    return per.select(
        "day", "sessions",
        half_even_div("_secs", "sessions", 2).alias("avg_seconds"),
        half_even_div("_plays", "sessions", 2).alias("avg_plays"),
    )


def user_personal_stats(fact_plays: DataFrame, fact_likes: DataFrame) -> DataFrame:
    """Per user with plays: plays, seconds, distinct songs, artists and days,
    likes, and first and last play."""
    stats = fact_plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("duration_played").cast("long").alias("seconds"),
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct(F.to_date("played_at")).alias("active_days"),
        F.min("played_at").alias("first_play"),
        F.max("played_at").alias("last_play"),
    )
    likes = fact_likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("_likes"))
    j = stats.join(likes, "user_id", "left")
    return j.select(
        "user_id", "plays", "seconds", "songs", "artists", "active_days",
        F.coalesce(F.col("_likes"), F.lit(0)).cast("long").alias("likes"), "first_play", "last_play",
    )


def user_preferences(fact_plays: DataFrame, dim_song: DataFrame) -> DataFrame:
    """Per user with plays: the most played genre, artist, mood (of the song in
    the song dimension) and hour of day.  Plays without a value do not count for
    it; ties go to the lowest value.  All four are counted in one pass, which
    sums per user and value before it shuffles."""
    moods = dim_song.select("song_key", "mood")
    plays = fact_plays.select("user_id", "genre_id", "artist_id", "hour_of_day", "song_key").join(moods, "song_key", "left")
    numbers = {"top_genre_id": "genre_id", "top_artist_id": "artist_id", "top_hour": "hour_of_day"}
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("long")
    values = [F.struct(F.lit(name).alias("of"), F.col(c).cast("long").alias("number"), no_text.alias("text")) for name, c in numbers.items()]
    values.append(F.struct(F.lit("top_mood").alias("of"), no_number.alias("number"), F.col("mood").alias("text")))
    counts = plays.select("user_id", F.inline(F.array(*values))).groupBy("user_id", "of", "number", "text").agg(F.count(F.lit(1)).alias("n"))

    def top(name: str, value: str) -> Column:
        counted = (F.col("of") == name) & F.col(value).isNotNull()
        return F.min(F.when(counted, F.struct(-F.col("n"), F.col(value).alias("value"))))["value"].alias(name)

    best = counts.groupBy("user_id").agg(*[top(name, "number") for name in numbers], top("top_mood", "text"))
    return best.select("user_id", "top_genre_id", "top_artist_id", "top_mood", F.col("top_hour").cast("int"))


def _success(fact_payments: DataFrame) -> DataFrame:
    return fact_payments.where(F.col("status") == "success")


def revenue_daily(fact_payments: DataFrame) -> DataFrame:
    """Successful revenue per payment day and currency (never converted)."""
    return _success(fact_payments).groupBy(F.to_date("paid_at").alias("day"), "currency").agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("payers"),
    )


def _cents(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c * F.lit(100)).cast("long")


def revenue_monthly(fact_payments: DataFrame) -> DataFrame:
    """Successful revenue per month and currency, with the previous calendar
    month's revenue and growth in percent."""
    m = _success(fact_payments).groupBy(month_start("paid_at").alias("period_start"), "currency").agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("payers"),
    )
    prev = m.select(
        F.add_months("period_start", 1).alias("period_start"), "currency", F.col("revenue").alias("prev_revenue")
    )
    j = m.join(prev, ["period_start", "currency"], "left")
    growth = half_even_div(_cents("revenue") - _cents("prev_revenue"), _cents("prev_revenue"), 2, scale=100)
    return j.select("period_start", "currency", "revenue", "payments", "payers", "prev_revenue", growth.alias("growth_pct"))


def _half_up_money(cents: Column, n: Column) -> Column:
    """cents / n rounded half-up to a cent, as decimal(18,2), exact at any size; both non-negative."""
    whole = "decimal(38,0)"
    double, twice = (cents.cast(whole) * 2 + n.cast(whole)).cast(whole), (n.cast(whole) * 2).cast(whole)
    quotient = ((double - double % twice) / twice).cast("decimal(20,0)")
    return (quotient / F.lit(100)).cast("decimal(18,2)")


def revenue_by_plan(fact_payments: DataFrame) -> DataFrame:
    """Successful revenue per plan and currency: revenue, payers, revenue per
    payer (half-up to a cent) and share of the currency's revenue."""
    per = _success(fact_payments).groupBy("plan", "currency").agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.count_distinct("user_id").alias("payers"),
    )
    w = Window.partitionBy("currency")
    j = per.withColumn("_cur_cents", F.sum(_cents("revenue")).over(w))
    return j.select(
        "plan", "currency", "revenue", "payers",
        _half_up_money(_cents("revenue"), F.col("payers")).alias("revenue_per_payer"),
        half_even_div(_cents("revenue"), "_cur_cents", 4).alias("share"),
    )


def approx_daily_listeners(fact_plays: DataFrame, lg_size: int = 14) -> DataFrame:
    """Per play day: estimated distinct listeners and the exact plays.  The
    sketch has 2**lg_size registers (14: a standard error of about 0.8%)."""
    return fact_plays.groupBy(F.to_date("played_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).cast("double").alias("listeners_approx"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_song_listeners(fact_plays: DataFrame, lg_size: int = 14) -> DataFrame:
    """Per song: estimated distinct listeners and exact plays.  The sketch is
    merged from partial sketches, so a hot song costs no more than others."""
    return fact_plays.groupBy("song_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).cast("double").alias("listeners_approx"),
        F.count(F.lit(1)).alias("plays"),
    )


MARTS = (
    "top_songs_daily", "top_songs_weekly", "top_songs_monthly", "genre_stats_daily", "genre_stats_monthly",
    "hourly_heatmap", "artist_stats_monthly", "yoy_comparison", "completion_stats", "dau_wau_mau",
    "user_plan_distribution", "user_plan_monthly", "user_segmentation", "segment_summary",
    "avg_session_length", "dau_trend", "user_personal_stats", "user_preferences", "revenue_daily",
    "revenue_monthly", "revenue_by_plan", "song_recommendations",
)
