"""Stage runners: landing, bronze to silver, silver to gold, the warehouse
load and the mart refresh, and one run of all of them in order.

Each stage reads what the previous one wrote under the lake root, writes its
own tables, and returns a small DataFrame of row counts.  Failures raise.  A
run's window is fixed before anything is read, its completed stages are recorded so a
restarted run resumes after the last one, and its mark is committed last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import cleaners, gold, marts, plays, warehouse
from encore.plans.affinity import hot_songs, song_recommendations, user_top_genres
from encore.schemas import CATALOG_TABLES, EVENT_TABLES
from encore.sources import lake, snapshots
from encore.sources.scratch import fresh_dir, stored

AUDIT_DDL = "table_name string, rows_in bigint, rows_out bigint, rows_error bigint, rows_duplicate bigint"
STAGES_DDL = "run_id bigint, stage string, rows_in bigint, rows_out bigint, rows_error bigint, finished_at timestamp_ntz"


def bronze_to_silver(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | None = None,
    landed: dict[str, DataFrame] | None = None,
    runs: list[int] | None = None,
) -> DataFrame:
    """Clean every landed table into silver with a quarantine.  Event tables
    are cleaned per processing date, catalogs from their newest landed batch;
    every table is replaced whole, so no date keeps rows that are no longer valid.  ``landed``
    gives the landed tables directly (for example a source folder that is
    already a landing area); by default they are read from ``root``'s bronze
    with their declared schemas, from the given ``runs`` or all committed ones.  Returns (table_name, rows_in, rows_out,
    rows_error, rows_duplicate)."""

    def bronze(table: str) -> DataFrame:
        if landed is not None:
            return landed[table]
        rows = lake.read_bronze(spark, root, table, runs)
        if table in CATALOG_TABLES:  # a catalog lands whole with every run
            rows = lake.latest_snapshot(rows, "extract_run")
        return rows.drop("extract_run")

    songs_raw = bronze("songs")

    def write(table: str) -> tuple:
        raw = bronze(table)
        if table == "play_history":
            clean, rejected = plays.clean_play_history(raw, songs_raw, by_date=True, store=lambda rows: stored(rows, "plays"))
        else:
            clean, rejected = cleaners.clean(raw, table, as_of)
        per_day = "batch_date" if "batch_date" in clean.columns else None
        rows_in = raw.count()
        rows_out = snapshots.replace(clean, lake.path(root, "silver", table), per_day, dealt=table == "play_history")
        rows_error = snapshots.replace(
            rejected, lake.path(root, "silver", "_rejected", table), "batch_date" if "batch_date" in rejected.columns else None
        )
        return table, rows_in, rows_out, rows_error, rows_in - rows_out - rows_error

    audit = spark.createDataFrame(lake.side_by_side(write, (*EVENT_TABLES, *CATALOG_TABLES)), AUDIT_DDL)
    audit.write.mode("append").parquet(lake.path(root, "silver", "_audit"))
    return audit


def read_silver(spark: SparkSession, root: str, table: str, days: list[dt.date] | None = None) -> DataFrame:
    """A silver table, or only the given processing dates of it."""
    return snapshots.read(spark, lake.path(root, "silver", table), days)


GOLD_COUNTS_DDL = "batch_date date, gold_table string, rows_in bigint, rows_dropped bigint, rows_out bigint"


def play_aggregates(clean: DataFrame, min_seconds: int = plays.QUALIFYING_SECONDS) -> dict[str, DataFrame]:
    """The four gold aggregates of clean plays."""
    qualified = plays.qualified_plays(clean, min_seconds)
    return {
        "daily_play_stats": gold.daily_play_stats(qualified),
        "daily_user_stats": gold.daily_user_stats(qualified),
        "hourly_stats": gold.hourly_stats(qualified),
        "daily_genre_stats": gold.daily_genre_stats(qualified),
    }


def silver_to_gold(spark: SparkSession, root: str, min_seconds: int = plays.QUALIFYING_SECONDS) -> DataFrame:
    """Build the five gold aggregates per processing date from silver and
    replace their tables, stored by month of batch_date.
    Returns per date and aggregate: rows received, plays dropped by the
    20-second rule, and rows written."""
    clean = read_silver(spark, root, "play_history")
    impressions = read_silver(spark, root, "ad_impressions")
    outputs = play_aggregates(clean, min_seconds) | {"daily_ad_stats": gold.daily_ad_stats(impressions)}
    lake.side_by_side(lambda name: snapshots.replace(outputs[name], lake.path(root, "gold", name), "batch_date"), outputs)
    plays_in = clean.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~(F.coalesce(F.col("duration_played"), F.lit(0)) > min_seconds)).alias("rows_dropped"),
    )
    imps_in = impressions.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows_in"), F.lit(0).cast("long").alias("rows_dropped")
    )
    parts = []
    for name in outputs:
        written = snapshots.read(spark, lake.path(root, "gold", name)).groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("rows_out")
        )
        source = imps_in if name == "daily_ad_stats" else plays_in
        parts.append(
            source.join(written, "batch_date", "left").select(
                "batch_date", F.lit(name).alias("gold_table"), "rows_in", "rows_dropped",
                F.coalesce(F.col("rows_out"), F.lit(0)).cast("long").alias("rows_out"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DIMENSIONS = ("dim_genre", "dim_artist", "dim_ad", "dim_song", "dim_user", "dim_date")
#: The facts and the silver tables that hold their events.
FACTS = {
    "fact_plays": "play_history", "fact_payments": "payments", "fact_likes": "likes", "fact_ad_impressions": "ad_impressions",
}
WINDOWS_DDL = "run_id bigint, extract_from timestamp_ntz, extract_to timestamp_ntz"
LOAD_DDL = "table_name string, rows_total bigint, rows_unmatched bigint"


def _existing(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    path = lake.path(root, "warehouse", table)
    return snapshots.read(spark, path) if snapshots.latest(spark, path) else None


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the star schema from silver: dimensions first, then the facts of
    events not yet loaded.  Returns per table the rows after the load and the
    events left out for a missing key."""
    stored = load_dimensions(spark, root)
    counts = [(name, df.count(), 0) for name, df in stored.items()]
    loaded = append_facts(spark, root, stored)
    for name, (_, unmatched) in loaded.items():
        counts.append((name, _existing(spark, root, name).count(), unmatched.count()))
    return spark.createDataFrame(counts, LOAD_DDL)


def load_dimensions(spark: SparkSession, root: str, commit: str | None = None) -> dict[str, DataFrame]:
    """Bring the dimensions up to date with silver (insert-only, user history
    applied snapshot by snapshot)."""
    s = {t: read_silver(spark, root, t) for t in (*CATALOG_TABLES, *EVENT_TABLES)}
    dims = {
        "dim_genre": warehouse.dim_genre(s["genres"], _existing(spark, root, "dim_genre")),
        "dim_artist": warehouse.dim_artist(s["artists"], _existing(spark, root, "dim_artist")),
        "dim_ad": warehouse.dim_ad(s["ads"], _existing(spark, root, "dim_ad")),
        "dim_song": warehouse.dim_song(
            s["songs"], s["artists"], s["albums"], s["genres"], _existing(spark, root, "dim_song")
        ),
    }
    current_user = _existing(spark, root, "dim_user")
    user_days = warehouse.user_snapshots(s["users"], s["user_profiles"])
    if current_user is None:
        dims["dim_user"] = warehouse.dim_user_scd2(s["users"], s["user_profiles"])
    else:
        applied = current_user.agg(F.max("effective_date")).scalar()
        dims["dim_user"] = current_user
        pending = user_days.where(F.col("batch_date") > applied)
        # One pass per pending snapshot day: snapshots are few (quarterly).
        for row in pending.select("batch_date").distinct().orderBy("batch_date").collect():
            day = row["batch_date"]
            dims["dim_user"] = warehouse.apply_user_snapshot(
                dims["dim_user"], pending.where(F.col("batch_date") == day), day
            )
    dims["dim_date"] = warehouse.dim_date({t: s[t] for t in EVENT_TABLES})
    stored = {}
    for name, df in dims.items():
        snapshots.replace(df, lake.path(root, "warehouse", name), commit=commit)
        stored[name] = _existing(spark, root, name)
    lake.side_by_side(lambda name: warehouse.assert_unique_keys(stored[name], f"{name.removeprefix('dim_')}_key"), stored)
    return stored


def append_facts(
    spark: SparkSession, root: str, stored: dict[str, DataFrame], days: dict[str, list[dt.date]] | None = None,
    commit: str | None = None,
) -> dict[str, tuple[int, DataFrame]]:
    """Append the events not yet loaded from silver, or only from the given processing
    dates of each table; per fact the rows appended, and the events without a key."""
    s = {t: read_silver(spark, root, t, days and days[t]) for t in FACTS.values()}
    dates = stored["dim_date"]
    built = {
        "fact_plays": warehouse.fact_plays(
            s["play_history"], stored["dim_user"], stored["dim_song"], stored["dim_artist"], stored["dim_genre"], dates
        ),
        "fact_payments": warehouse.fact_payments(s["payments"], stored["dim_user"], dates),
        "fact_likes": warehouse.fact_likes(s["likes"], stored["dim_user"], stored["dim_song"], dates),
        "fact_ad_impressions": warehouse.fact_ad_impressions(
            s["ad_impressions"], stored["dim_ad"], stored["dim_user"], dates
        ),
    }

    def append(name: str) -> tuple[str, tuple[int, DataFrame]]:
        facts, unmatched = built[name]
        existing = _existing(spark, root, name)
        if existing is not None:
            # Written first, so that Spark knows how few they are and sends them to the history.
            pending = fresh_dir(spark, name)
            facts.write.parquet(pending)
            facts = warehouse.new_fact_rows(existing, spark.read.schema(facts.schema).parquet(pending), name)
        rows = snapshots.append(facts, lake.path(root, "warehouse", name), warehouse.EVENT_TIMES[FACTS[name]], commit)
        return name, (rows, unmatched)

    return dict(lake.side_by_side(append, built))


def mart_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The 22 marts as plans over the stored warehouse tables."""
    fp = _existing(spark, root, "fact_plays")
    fpay = _existing(spark, root, "fact_payments")
    fl = _existing(spark, root, "fact_likes")
    dim_user = _existing(spark, root, "dim_user")
    dim_song = _existing(spark, root, "dim_song")
    songs = read_silver(spark, root, "songs")
    genres = read_silver(spark, root, "genres")
    segments = marts.user_segmentation(fp, dim_user)
    hot = hot_songs(fp, songs, genres)
    whole = {"fact_plays": fp, "fact_payments": fpay}
    return {name: build(whole[PERIOD_MARTS[name][2]]) for name, build in MART_OF_PERIOD.items()} | {
        "hourly_heatmap": marts.hourly_heatmap(fp),
        "yoy_comparison": marts.yoy_comparison(fp),
        "completion_stats": marts.completion_stats(fp),
        "dau_wau_mau": marts.dau_wau_mau(fp),
        "user_plan_distribution": marts.user_plan_distribution(dim_user),
        "user_plan_monthly": marts.user_plan_monthly(dim_user),
        "user_segmentation": segments,
        "segment_summary": None,
        "avg_session_length": marts.avg_session_length(fp),
        "dau_trend": marts.dau_trend(fp),
        "user_personal_stats": marts.user_personal_stats(fp, fl),
        "user_preferences": marts.user_preferences(fp, dim_song),
        "revenue_monthly": marts.revenue_monthly(fpay),
        "revenue_by_plan": marts.revenue_by_plan(fpay),
        "song_recommendations": song_recommendations(dim_user.where("is_current"), user_top_genres(fp), hot, fp),
    }


#: The marts by period, from facts of any set of whole periods.
MART_OF_PERIOD = {
    "top_songs_daily": lambda plays: marts.top_songs(plays, "day"),
    "top_songs_weekly": lambda plays: marts.top_songs(plays, "week"),
    "top_songs_monthly": lambda plays: marts.top_songs(plays, "month"),
    "genre_stats_daily": lambda plays: marts.genre_stats(plays, "day"),
    "genre_stats_monthly": lambda plays: marts.genre_stats(plays, "month"),
    "artist_stats_monthly": marts.artist_stats_monthly,
    "revenue_daily": marts.revenue_daily,
}
#: Marts whose rows depend on one period only: its length, its column, and the fact it comes from.
PERIOD_MARTS = {
    "top_songs_daily": ("day", "period_start", "fact_plays"),
    "top_songs_weekly": ("week", "period_start", "fact_plays"),
    "top_songs_monthly": ("month", "period_start", "fact_plays"),
    "genre_stats_daily": ("day", "period_start", "fact_plays"),
    "genre_stats_monthly": ("month", "period_start", "fact_plays"),
    "artist_stats_monthly": ("month", "period_start", "fact_plays"),
    "revenue_daily": ("day", "day", "fact_payments"),
}
SUMMARY = "segment_summary"


def _write_marts(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Replace these marts and segment_summary, which reads the stored user_segmentation."""

    def write(name: str) -> tuple[str, int]:
        by = PERIOD_MARTS[name][1] if name in PERIOD_MARTS else None
        return name, snapshots.replace(frames[name], lake.path(root, "marts", name), by)

    counts = lake.side_by_side(write, [name for name in frames if name != SUMMARY])
    frames[SUMMARY] = marts.segment_summary(snapshots.read(spark, lake.path(root, "marts", "user_segmentation")))
    return [*counts, write(SUMMARY)]


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every mart in full from the warehouse.  Returns (mart_name, row_count)."""
    return spark.createDataFrame(_write_marts(spark, root, mart_frames(spark, root)), "mart_name string, row_count bigint")


def _period_start(length: str, column: str) -> Column:
    return F.to_date(column) if length == "day" else F.trunc(column, length)


def update_marts(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Bring the marts up to date after an incremental run.  Marts by period rewrite only the days,
    weeks and months in which the run appended facts, from the facts of those alone; the others
    can depend on any fact and are rewritten whole.

    Returns per mart the touched periods (null for whole ones), the rows written for them, and
    all rows."""
    commit = lake.run_commit(run_id)
    periods, new = {}, {}
    for name in ("fact_plays", "fact_payments"):
        column = warehouse.EVENT_TIMES[FACTS[name]]
        days = snapshots.added(spark, lake.path(root, "warehouse", name), commit).select(F.to_date(column).alias("day")).distinct()
        lengths = sorted({length for length, _, fact in PERIOD_MARTS.values() if fact == name})
        starts = days.select(*[_period_start(length, "day").alias(length) for length in lengths]).collect()  # one row per day
        for length in lengths:
            periods[name, length] = sorted({r[length] for r in starts})
    for name, (length, _, fact) in PERIOD_MARTS.items():
        path, touched = lake.path(root, "warehouse", fact), periods[fact, length]
        column = warehouse.EVENT_TIMES[FACTS[fact]]
        ends = [start + dt.timedelta(days=6) for start in touched] if length == "week" else []
        facts = snapshots.read_version(spark, path, snapshots.latest(spark, path), snapshots.months_of([*touched, *ends]))
        new[name] = MART_OF_PERIOD[name](facts.where(_period_start(length, column).isin(touched)))
    frames = {name: df for name, df in mart_frames(spark, root).items() if name not in PERIOD_MARTS}

    def update(name: str) -> tuple:
        length, by, fact = PERIOD_MARTS[name]
        path, touched = lake.path(root, "marts", name), periods[fact, length]
        written = snapshots.replace_days(new[name], path, touched, by=by)
        return name, len(touched), written, snapshots.latest(spark, path).rows

    rows = lake.side_by_side(update, PERIOD_MARTS)
    rows += [(name, None, count, count) for name, count in _write_marts(spark, root, frames)]
    return spark.createDataFrame(rows, "mart_name string, periods bigint, rows_written bigint, row_count bigint")


STAGE_ORDER = ("extract", "silver", "gold", "warehouse", "mart")


def _record_stage(spark: SparkSession, root: str, row: tuple) -> None:
    done = spark.createDataFrame([(*row, dt.datetime.now().replace(microsecond=0))], STAGES_DDL)
    done.write.mode("append").parquet(lake.path(root, "_stages"))


def run_etl(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    started_at: dt.datetime | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """One run of the whole pipeline: land (from the last committed mark to
    ``started_at``), then silver, gold, warehouse and marts over everything landed.  The
    window is recorded before anything is read, and the run's mark is committed last.  A run
    without a mark is taken up where it stopped, with its own window, so it finishes
    without loading twice.  Returns per stage rows in, out and in error."""
    marks = lake.read_marks(spark, root)
    windows = lake.read_or_empty(spark, lake.path(root, "_windows"), WINDOWS_DDL)
    stopped = windows.where(F.col("run_id") == run_id) if run_id else windows.join(marks, "run_id", "left_anti")
    window = stopped.orderBy(F.desc("run_id")).first()
    if window is None:
        new = lake.next_extract_window(spark, root).first()
        row = (run_id or new["next_run_id"], new["next_extract_from"], started_at or dt.datetime.now().replace(microsecond=0))
        spark.createDataFrame([row], WINDOWS_DDL).write.mode("append").parquet(lake.path(root, "_windows"))
        window = row
    run_id, lo, hi = window
    runs = sorted({r["run_id"] for r in marks.select("run_id").collect()} | {run_id})
    done = lake.read_or_empty(spark, lake.path(root, "_stages"), STAGES_DDL)
    finished = {r["stage"] for r in done.where(F.col("run_id") == run_id).select("stage").collect()}

    def record(stage: str, rows_in: int, rows_out: int, rows_error: int) -> None:
        _record_stage(spark, root, (run_id, stage, int(rows_in), int(rows_out), int(rows_error)))

    if "extract" not in finished:
        manifest = lake.land_bronze(spark, sources, root, run_id, lo, hi, commit=False)
        landed = manifest.agg(F.coalesce(F.sum("row_count"), F.lit(0))).collect()[0][0]
        record("extract", landed, landed, 0)
    if "silver" not in finished:
        audit = bronze_to_silver(spark, root, runs=runs).agg(*[F.sum(c) for c in ("rows_in", "rows_out", "rows_error")]).collect()[0]
        record("silver", *audit)
    if "gold" not in finished:
        g = silver_to_gold(spark, root)
        sources_in = g.select("batch_date", "gold_table", "rows_in", "rows_dropped").where(
            F.col("gold_table").isin("daily_play_stats", "daily_ad_stats")
        ).agg(F.sum("rows_in"), F.sum(F.when(F.col("gold_table") == "daily_play_stats", F.col("rows_dropped")))).collect()[0]
        out = g.agg(F.sum("rows_out")).collect()[0][0] or 0
        record("gold", sources_in[0] or 0, out, sources_in[1] or 0)
    if "warehouse" not in finished:
        loaded = load_warehouse(spark, root)
        events_in = sum(read_silver(spark, root, t).count() for t in FACTS.values())
        facts = loaded.where(F.col("table_name").isin(*FACTS)).agg(F.sum("rows_total"), F.sum("rows_unmatched")).collect()[0]
        record("warehouse", events_in, facts[0] or 0, facts[1] or 0)
    if "mart" not in finished:
        m = refresh_marts(spark, root)
        record("mart", len(marts.MARTS), m.agg(F.sum("row_count")).collect()[0][0] or 0, 0)
    lake.commit_mark(spark, root, run_id, lo, hi)
    stages = lake.read_or_empty(spark, lake.path(root, "_stages"), STAGES_DDL).where(F.col("run_id") == run_id)
    return stages.groupBy("stage").agg(
        F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out"), F.max("rows_error").alias("rows_error")
    )
