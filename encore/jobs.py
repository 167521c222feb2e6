"""Runnable jobs: one function per report or table, each taking a Spark
session and the folder of raw tables and returning the result DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
:mod:`encore.plans`.  Jobs that write (landing, silver, gold, warehouse,
marts, streams) write under a fresh folder inside the session's checkpoint
directory unless a ``work_dir`` is given.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.inputs import Inputs, Warehouse
from encore.plans import accounting, affinity, audience, churn, gold, history, marts, plays, stages, updates, usage, warehouse
from encore.sources import lake
from encore.sources.scratch import fresh_dir, stored
from encore.streaming import incremental
from encore.streaming import plays as streams


# Cleaners -------------------------------------------------------------------

def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """Users per snapshot day: valid, normalised, newest per user, one per email."""
    return Inputs(spark, root).clean("users")


def clean_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles per snapshot day: newest per profile, lowest profile per user."""
    return Inputs(spark, root).clean("user_profiles")


def clean_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist catalog: valid, normalised, newest row per artist."""
    return Inputs(spark, root).clean("artists")


def clean_albums(spark: SparkSession, root: str) -> DataFrame:
    """Album catalog: valid, normalised, newest row per album."""
    return Inputs(spark, root).clean("albums")


def clean_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genres: key renamed to genre_id, names title-cased, one per id and name."""
    return Inputs(spark, root).clean("genres")


def clean_songs(spark: SparkSession, root: str) -> DataFrame:
    """Song catalog with defaults, newest row per song."""
    return Inputs(spark, root).clean("songs")


def clean_ads(spark: SparkSession, root: str) -> DataFrame:
    """Ad catalog, newest row per ad."""
    return Inputs(spark, root).clean("ads")


def clean_play_history(spark: SparkSession, root: str) -> DataFrame:
    """Plays per processing date: valid, enriched, with completion and sessions."""
    return Inputs(spark, root).clean_plays


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment attempts per processing date, earliest row per payment id."""
    return Inputs(spark, root).clean("payments")


def clean_likes(spark: SparkSession, root: str) -> DataFrame:
    """Likes per processing date: one per like id, then per user and song."""
    return Inputs(spark, root).clean("likes")


def clean_follows(spark: SparkSession, root: str) -> DataFrame:
    """Follows per processing date: one per follow id, then per user and artist."""
    return Inputs(spark, root).clean("follows")


def clean_ad_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Ad impressions per processing date, earliest row per impression id."""
    return Inputs(spark, root).clean("ad_impressions")


# Plays and gold ---------------------------------------------------------------

def qualified_plays(spark: SparkSession, root: str) -> DataFrame:
    """Clean plays heard for more than twenty seconds."""
    return Inputs(spark, root).qualified_plays


def daily_play_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold: per processing date and song."""
    return gold.daily_play_stats(Inputs(spark, root).qualified_plays)


def daily_user_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold: per processing date and user."""
    return gold.daily_user_stats(Inputs(spark, root).qualified_plays)


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold: per processing date, hour and weekday."""
    return gold.hourly_stats(Inputs(spark, root).qualified_plays)


def daily_genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold: per processing date and genre."""
    return gold.daily_genre_stats(Inputs(spark, root).qualified_plays)


def daily_ad_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold: per processing date and ad, with click-through rate."""
    return gold.daily_ad_stats(Inputs(spark, root).clean("ad_impressions"))


def play_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes since each user's previous play on the same processing date."""
    return plays.play_gaps(Inputs(spark, root).clean_plays_no_sessions)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per processing date, plays that landed more than a day after their day."""
    return plays.late_arrivals(Inputs(spark, root).raw("play_history"))


# Warehouse ----------------------------------------------------------------------

def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    """Genre dimension."""
    return Warehouse(spark, root).dim_genre


def dim_artist(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension."""
    return Warehouse(spark, root).dim_artist


def dim_ad(spark: SparkSession, root: str) -> DataFrame:
    """Ad dimension."""
    return Warehouse(spark, root).dim_ad


def dim_song(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension with artist, album and genre names."""
    return Warehouse(spark, root).dim_song


def dim_user_scd2(spark: SparkSession, root: str) -> DataFrame:
    """User dimension with type-2 history of plan, role, country and gender."""
    return Warehouse(spark, root).dim_user


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar covering every clean event day."""
    return Warehouse(spark, root).dim_date


def fact_plays(spark: SparkSession, root: str) -> DataFrame:
    """Play fact, each clean play once."""
    return Warehouse(spark, root).fact_plays


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact, each clean payment once."""
    return Warehouse(spark, root).fact_payments


def fact_likes(spark: SparkSession, root: str) -> DataFrame:
    """Like fact, each clean like once."""
    return Warehouse(spark, root).fact_likes


def fact_ad_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Ad impression fact, each clean impression once."""
    return Warehouse(spark, root).fact_ad_impressions


def unmatched_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean events left out of the facts, by fact and first missing key."""
    parts = [
        rows.groupBy(F.lit(name).alias("fact_name"), "missing_key").agg(F.count(F.lit(1)).alias("rows"))
        for name, rows in Warehouse(spark, root).unmatched().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def user_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per user snapshot: new users and users that changed a tracked column."""
    w = Warehouse(spark, root)
    opened = warehouse.user_versions(warehouse.user_snapshots(w.clean("users"), w.clean("user_profiles")))
    return opened.select("user_id", "batch_date", "change_kind", "changed_columns")


def merge_user_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Silver users after upserting every snapshot in date order."""
    return history.merge_user_snapshots(Inputs(spark, root).clean("users"))


def accumulate_likes(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative likes: each (user, song) pair from its earliest date."""
    return history.accumulate_likes(Inputs(spark, root).clean("likes"))


# Affinity -------------------------------------------------------------------------

def song_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Song catalog play counters recomputed from the play fact."""
    w = Warehouse(spark, root)
    return affinity.song_play_counts(w.clean("songs"), w.fact_plays).select("song_id", "play_count")


def song_like_counts(spark: SparkSession, root: str) -> DataFrame:
    """Song catalog like counters recomputed from the like fact."""
    w = Warehouse(spark, root)
    return affinity.song_like_counts(w.clean("songs"), w.fact_likes).select("song_id", "like_count")


def first_play(spark: SparkSession, root: str) -> DataFrame:
    """First play of each (user, song)."""
    return affinity.first_play(Warehouse(spark, root).fact_plays)


def user_top_songs(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 50 most played songs."""
    return affinity.user_top_songs(Warehouse(spark, root).fact_plays)


def user_top_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 3 most played genres."""
    return affinity.user_top_genres(Warehouse(spark, root).fact_plays)


def user_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 20 most played artists."""
    return affinity.user_top_artists(Warehouse(spark, root).fact_plays)


def _hot_songs(w: Warehouse) -> DataFrame:
    return affinity.hot_songs(w.fact_plays, w.clean("songs"), w.clean("genres"))


def hot_songs(spark: SparkSession, root: str) -> DataFrame:
    """The 500 most played songs with a known genre."""
    return _hot_songs(Warehouse(spark, root))


def hot_artists(spark: SparkSession, root: str) -> DataFrame:
    """The 30 artists with the most followers."""
    w = Warehouse(spark, root)
    return affinity.hot_artists(w.clean("follows"), w.clean("artists"))


def user_candidate_songs(spark: SparkSession, root: str) -> DataFrame:
    """Hot songs in each user's top genres, or all hot songs."""
    w = Warehouse(spark, root)
    users = w.dim_user.where("is_current").select("user_id")
    return affinity.user_candidate_songs(users, affinity.user_top_genres(w.fact_plays), _hot_songs(w))


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten unplayed hot songs per user."""
    w = Warehouse(spark, root)
    return affinity.song_recommendations(w.dim_user.where("is_current"), affinity.user_top_genres(w.fact_plays), _hot_songs(w), w.fact_plays)


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often songs recommended thirty days earlier were then played."""
    w = Warehouse(spark, root)
    listened = stored(w.fact_plays.select("user_id", "song_id", "genre_id", "genre_key", "played_at"), "listened")
    return affinity.recommendation_backtest(listened, w.dim_user.where("is_current"), w.clean("songs"), w.clean("genres"))


# Marts --------------------------------------------------------------------------------

def top_songs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 songs per day."""
    return marts.top_songs(Warehouse(spark, root).fact_plays, "day")


def top_songs_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 songs per Monday week."""
    return marts.top_songs(Warehouse(spark, root).fact_plays, "week")


def top_songs_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 songs per month."""
    return marts.top_songs(Warehouse(spark, root).fact_plays, "month")


def genre_stats_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and genre, with the genre's share of the day."""
    return marts.genre_stats(Warehouse(spark, root).fact_plays, "day")


def genre_stats_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month and genre, with the genre's share of the month."""
    return marts.genre_stats(Warehouse(spark, root).fact_plays, "month")


def hourly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners in all 168 weekday-hour cells."""
    return marts.hourly_heatmap(Warehouse(spark, root).fact_plays)


def artist_stats_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month and artist, with rank."""
    return marts.artist_stats_monthly(Warehouse(spark, root).fact_plays)


def yoy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per month against the same month a year earlier."""
    return marts.yoy_comparison(Warehouse(spark, root).fact_plays)


def completion_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per song completion shares."""
    return marts.completion_stats(Warehouse(spark, root).fact_plays)


def dau_wau_mau(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users per day."""
    return marts.dau_wau_mau(Warehouse(spark, root).fact_plays)


def user_plan_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current users per plan."""
    return marts.user_plan_distribution(Warehouse(spark, root).dim_user)


def user_plan_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Users per plan at each month end."""
    return marts.user_plan_monthly(Warehouse(spark, root).dim_user)


def user_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Activity segment of every current user."""
    w = Warehouse(spark, root)
    return marts.user_segmentation(w.fact_plays, w.dim_user)


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Users, share, recent plays and premium share per segment."""
    w = Warehouse(spark, root)
    return marts.segment_summary(marts.user_segmentation(w.fact_plays, w.dim_user))


def avg_session_length(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and their mean length per start day."""
    return marts.avg_session_length(Warehouse(spark, root).fact_plays)


def play_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions over each user's whole history."""
    return plays.play_sessions(Warehouse(spark, root).fact_plays)


def dau_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users with a 7-day mean and day-on-day change."""
    return marts.dau_trend(Warehouse(spark, root).fact_plays)


def user_personal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user listening summary with likes."""
    w = Warehouse(spark, root)
    return marts.user_personal_stats(w.fact_plays, w.fact_likes)


def user_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Per user favourite genre, artist, mood and hour."""
    w = Warehouse(spark, root)
    return marts.user_preferences(w.fact_plays, w.dim_song)


def revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Successful revenue per day and currency."""
    return marts.revenue_daily(Warehouse(spark, root).fact_payments)


def revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Successful revenue per month and currency with growth."""
    return marts.revenue_monthly(Warehouse(spark, root).fact_payments)


def revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Successful revenue per plan and currency."""
    return marts.revenue_by_plan(Warehouse(spark, root).fact_payments)


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per play day."""
    return marts.approx_daily_listeners(Warehouse(spark, root).fact_plays)


def approx_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per song."""
    return marts.approx_song_listeners(Warehouse(spark, root).fact_plays)


# Audience --------------------------------------------------------------------------

def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who come back, by month of first listening and months since."""
    return audience.retention_cohorts(Warehouse(spark, root).fact_plays)


def subscriber_movement(spark: SparkSession, root: str) -> DataFrame:
    """Paying subscribers at each month end: new, returned and lost."""
    return audience.subscriber_movement(Warehouse(spark, root).fact_payments)


def ad_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Reach, clicks and off-schedule impressions per ad."""
    w = Warehouse(spark, root)
    return audience.ad_campaign_report(w.clean("ads"), w.fact_ad_impressions)


def similar_songs(spark: SparkSession, root: str) -> DataFrame:
    """Per liked song, the ten songs with the most fans in common."""
    return audience.similar_songs(Warehouse(spark, root).fact_likes)


# Usage and churn -------------------------------------------------------------------

def peak_streams(spark: SparkSession, root: str) -> DataFrame:
    """The most plays at one moment of each day."""
    return usage.peak_streams(Warehouse(spark, root).fact_plays)


def artist_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers' payments shared among the artists they heard."""
    w = Warehouse(spark, root)
    return usage.artist_payouts(w.fact_payments, w.fact_plays)


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The risk of every active listener to stay away for thirty days."""
    return churn.churn_scores(_histories(spark, root))


def churn_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well churn scores rank the listeners, against ranking them by fewest active days."""
    histories = _histories(spark, root)
    plain = histories.where("cutoff = 0").withColumn("few", -F.col("days_90"))
    scored = churn.ranking_quality(churn.churn_scores(histories)).withColumn("ranked_by", F.lit("churn_score"))
    return scored.unionByName(churn.ranking_quality(plain, "few").withColumn("ranked_by", F.lit("fewest active days")))


def _histories(spark: SparkSession, root: str) -> DataFrame:
    """Listeners' histories as a table: training and scoring read them, and plays are read once."""
    return stored(churn.cutoff_histories(Warehouse(spark, root).fact_plays), "histories")


# Playlists -------------------------------------------------------------------------

def clean_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlists with defaults, newest row per playlist."""
    return Inputs(spark, root).clean("playlists")


def clean_playlist_songs(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries: one per id, then the earliest per playlist and song."""
    return Inputs(spark, root).clean("playlist_songs")


def playlist_totals(spark: SparkSession, root: str) -> DataFrame:
    """Playlists with their entries and seconds counted from the entries."""
    i = Inputs(spark, root)
    return affinity.playlist_totals(i.clean("playlists"), i.clean("playlist_songs"), i.clean("songs"))


# Accounting ------------------------------------------------------------------------

def rejected_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of the event cleaners by table, date and reason."""
    i = Inputs(spark, root)
    return accounting.rejected_row_counts({t: i.rejected(t) for t in accounting.EVENT_TABLES})


def table_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per event table and date: rows in, kept, rejected and duplicate."""
    i = Inputs(spark, root)
    tables = accounting.EVENT_TABLES
    clean = {t: (i.clean_plays_no_sessions if t == "play_history" else i.clean(t)) for t in tables}
    return accounting.row_audit({t: i.raw(t) for t in tables}, clean, {t: i.rejected(t) for t in tables})


def daily_play_stats_by_event_day(spark: SparkSession, root: str) -> DataFrame:
    """Per play day and song, each play counted once across processing dates."""
    once = Inputs(spark, root).plays_once
    rows = once.where(F.col("duration_played") > 20).withColumn("day", F.to_date("played_at"))
    return gold.daily_play_stats(rows, day="day")


# Lake: landing, stages and the full run ------------------------------------------

# The first run's extraction window starts here.
FIRST_RUN_FROM = dt.datetime(2000, 1, 1)
FIRST_RUN_TO = dt.datetime(2027, 1, 1)


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    i = Inputs(spark, root)
    return {t: i.raw(t) for t in (*lake.EVENT_TABLES, *lake.CATALOG_TABLES)}


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land one first run (2000-01-01, 2027-01-01] and return its manifest."""
    return lake.land_bronze(spark, _sources(spark, root), fresh_dir(spark, "land"), 1, FIRST_RUN_FROM, FIRST_RUN_TO)


def next_extract_window(spark: SparkSession, root: str) -> DataFrame:
    """Land two consecutive runs, then derive each event table's next lower
    bound and run id from the committed marks."""
    target = fresh_dir(spark, "window")
    sources = _sources(spark, root)
    cut = dt.datetime(2025, 1, 1)
    lake.land_bronze(spark, sources, target, 1, FIRST_RUN_FROM, cut)
    lake.land_bronze(spark, sources, target, 2, cut, dt.datetime.now().replace(microsecond=0))
    return lake.next_extract_window(spark, target)


def extract_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Plays of the first extraction window (2000-01-01, 2026-01-01]."""
    plays_raw = Inputs(spark, root).raw("play_history")
    return lake.extract_window(plays_raw, "played_at", FIRST_RUN_FROM, dt.datetime(2026, 1, 1)).orderBy("played_at")


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest user snapshot, without the password hash."""
    return lake.latest_snapshot(Inputs(spark, root).raw("users")).drop("password_hash")


def _silver(spark: SparkSession, root: str, name: str) -> str:
    """Clean the raw tables, taken as one landed batch, into a fresh lake."""
    target = fresh_dir(spark, name)
    stages.bronze_to_silver(spark, target, landed=_sources(spark, root))
    return target


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw tables (as landed) into silver and report row counts."""
    return stages.bronze_to_silver(spark, fresh_dir(spark, "silver"), landed=_sources(spark, root))


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Clean into silver, then aggregate into gold; report per date and aggregate."""
    return stages.silver_to_gold(spark, _silver(spark, root, "gold"))


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Clean into silver, then load the star schema; report rows per table."""
    return stages.load_warehouse(spark, _silver(spark, root, "warehouse"))


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Clean, load and refresh all marts; report rows per mart."""
    target = _silver(spark, root, "marts")
    stages.load_warehouse(spark, target)
    return stages.refresh_marts(spark, target)


def run_etl(spark: SparkSession, root: str) -> DataFrame:
    """One full run into a fresh lake; per-stage row totals."""
    return stages.run_etl(spark, _sources(spark, root), fresh_dir(spark, "run"))


def incremental_etl(spark: SparkSession, root: str, cut: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """Load everything up to ``cut``, then run the next incremental load on top;
    what that second run read and wrote."""
    lake_root, sources = fresh_dir(spark, "incremental"), _sources(spark, root)
    updates.incremental_run(spark, sources, lake_root, 1, FIRST_RUN_FROM, cut)
    return updates.incremental_run(spark, sources, lake_root, 2, cut, FIRST_RUN_TO)


def update_marts(spark: SparkSession, root: str, cut: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """Load a first run and its marts, then a second run, and bring the marts up to date; the
    periods and rows rewritten."""
    lake_root, sources = fresh_dir(spark, "update-marts"), _sources(spark, root)
    updates.incremental_run(spark, sources, lake_root, 1, FIRST_RUN_FROM, cut)
    stages.refresh_marts(spark, lake_root)
    updates.incremental_run(spark, sources, lake_root, 2, cut, FIRST_RUN_TO)
    return stages.update_marts(spark, lake_root, 2)


def undo_run(spark: SparkSession, root: str, cut: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """Load two runs, then take the second one back; rows of the event, gold and fact tables
    before and after."""
    lake_root, sources = fresh_dir(spark, "undo"), _sources(spark, root)
    updates.incremental_run(spark, sources, lake_root, 1, FIRST_RUN_FROM, cut)
    updates.incremental_run(spark, sources, lake_root, 2, cut, FIRST_RUN_TO)
    shown = (*lake.EVENT_TABLES, *updates.LAYERS["gold"], *stages.FACTS)
    return updates.undo_run(spark, lake_root, 2).where(F.col("table_name").isin(*shown) & (F.col("layer") != "silver/_rejected"))


def reprocess_dates(
    spark: SparkSession, root: str, first: dt.date = dt.date(2025, 11, 1), last: dt.date = dt.date(2025, 11, 30)
) -> DataFrame:
    """Load all plays, land a song catalog without its withdrawn songs, and judge the
    plays of ``first`` to ``last`` again by it; what the lake then holds per date."""
    i, lake_root = Inputs(spark, root), fresh_dir(spark, "reprocess")
    songs = i.raw("songs")
    lake.land_batch(i.raw("play_history"), lake_root, "play_history", 1)
    lake.land_batch(songs, lake_root, "songs", 1)
    days = lake.landed_days(spark, lake_root, "play_history", [1])
    updates.reprocess_plays(spark, lake_root, [1], days, "first-load")
    withdrawn = i.clean("songs").where("not is_active").select("song_id")
    lake.land_batch(songs.join(withdrawn, "song_id", "left_anti"), lake_root, "songs", 2)
    chosen = [day for day in days if first <= day <= last]
    updates.reprocess_plays(spark, lake_root, [1, 2], chosen, "corrected-songs")
    return updates.play_dates_report(spark, lake_root, [1, 2], first, last)


# Streams ---------------------------------------------------------------------------

# Landed event files handed to each stream; several micro-batches result.
STREAM_FILES = 8


def _stream_source(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    work = fresh_dir(spark, f"stream-{table}")
    source = os.path.join(work, "landed")
    incremental.land_event_files(Inputs(spark, root).raw(table), source, STREAM_FILES)
    return work, source


def stream_ingest_plays(spark: SparkSession, root: str) -> DataFrame:
    """Silver plays after streaming every landed play file."""
    work, source = _stream_source(spark, root, "play_history")
    silver, _ = streams.stream_ingest_plays(spark, source, Inputs(spark, root).raw("songs"), work)
    return spark.read.parquet(silver).select(*plays.CLEAN_PLAY_COLUMNS)


def stream_dedup_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions de-duplicated across the whole stream of landed runs."""
    work, source = _stream_source(spark, root, "ad_impressions")
    return streams.read_dedup_impressions(spark, streams.stream_dedup_impressions(spark, source, work))


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions maintained over the play stream."""
    work, source = _stream_source(spark, root, "play_history")
    out = streams.stream_play_rollups(spark, source, Inputs(spark, root).raw("songs"), work)
    return streams.read_sessions(spark, out["sessions"])


def stream_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Qualified plays and listeners per clock hour over the play stream."""
    work, source = _stream_source(spark, root, "play_history")
    out = streams.stream_play_rollups(spark, source, Inputs(spark, root).raw("songs"), work)
    return streams.read_hourly(spark, out["hourly"])
