"""The play pipeline: cleaning plays, qualified plays, gaps and sessions,
lateness and row accounting.

Plays are cleaned per processing date (``batch_date``, every run of that
day).  A play is valid when its user and song ids are positive, it has a
start time and a non-negative duration, and its song is known with a
positive length.  The song is looked up in the raw song catalog (its newest
row), so a play is judged by the catalog as landed with it.  Completion,
the clock columns and session labels are derived; sessions are counted
before plays are de-duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.numeric import capped_ratio
from encore.functions.text import fold_lower, strip
from encore.functions.time import minutes_between, weekday
from encore.operators.dedup import keep_first
from encore.operators.quality import split_valid, valid_id
from encore.operators.sessions import gaps_and_sessions, session_numbers, session_rollup

INVALID = "invalid"
UNKNOWN_SONG = "unknown_song"

COMPLETED_AT = 0.8
SKIPPED_AT = 0.3
SESSION_GAP_MINUTES = 30.0
QUALIFYING_SECONDS = 20

CLEAN_PLAY_COLUMNS = (
    "batch_date", "play_id", "user_id", "song_id", "played_at", "duration_played", "is_completed",
    "is_skipped", "source", "device_type", "artist_id", "genre_id", "duration", "completion_rate",
    "hour_of_day", "day_of_week", "session_id",
)

RAW_PLAY_COLUMNS = (
    "play_id", "user_id", "song_id", "played_at", "duration_played", "is_completed", "is_skipped", "source",
    "device_type", "run_id", "batch_date",
)


def song_lookup(songs_raw: DataFrame) -> DataFrame:
    """(song_id, duration, artist_id, genre_id) of each song's newest raw row:
    latest updated_at (NULLs last), then the least duration."""
    latest = keep_first(
        songs_raw.select("song_id", "updated_at", "duration", "artist_id", "genre_id"),
        ["song_id"],
        ("-updated_at", "duration"),
    )
    return latest.select("song_id", "duration", "artist_id", "genre_id")


def _added(lookup: DataFrame) -> list[str]:
    return [c for c in lookup.columns if c not in ("song_id", "duration", "artist_id", "genre_id")]


def play_identity() -> list[str | Column]:
    """The identity of a play: its play_id, or (user_id, song_id, played_at)
    for a play without one.  Falling back row by row keeps id-less plays
    apart instead of merging them all into one."""
    fallback = F.when(F.col("play_id").isNull(), F.struct("user_id", "song_id", "played_at"))
    return ["play_id", fallback]


#: What tells the copies of a play apart.  All other columns of a clean play follow from these.
PLAY_COLUMNS = ("batch_date", "play_id", "user_id", "song_id", "played_at", "duration_played", "source", "device_type")


def valid_plays(
    plays_raw: DataFrame, lookup: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Valid plays (``PLAY_COLUMNS`` and the song's columns) before sessions and
    de-duplication, and the rejected input rows.  ``lookup`` is a
    :func:`song_lookup`; columns added to it are carried along.  Rejects have
    ``reject_reason``: 'invalid' for a failed field rule, 'unknown_song' when
    the fields pass but the song is missing or has no positive duration.
    ``store`` may put the plays with their songs into a table, so that each reader
    of the results does not join them again."""
    plays = plays_raw.select(*RAW_PLAY_COLUMNS)
    songs = lookup.withColumnRenamed("song_id", "_song_id")
    joined = plays.join(songs, plays["song_id"] == songs["_song_id"], "left").drop("_song_id")
    if store:
        joined = store(joined)
    kept, rejected = split_valid(
        joined,
        [
            (valid_id("user_id"), INVALID),
            (valid_id("song_id"), INVALID),
            (F.col("duration_played").isNotNull() & (F.col("duration_played") >= 0), INVALID),
            (F.col("played_at").isNotNull(), INVALID),
            (F.col("duration").isNotNull() & (F.col("duration") > 0), UNKNOWN_SONG),
        ],
    )
    rejected = rejected.select(*RAW_PLAY_COLUMNS, "reject_reason")
    valid = kept.withColumn("source", F.lower(strip("source"))).withColumn("device_type", fold_lower("device_type", "web"))
    return valid.select(*PLAY_COLUMNS, "artist_id", "genre_id", "duration", *_added(lookup)), rejected


def with_derived(valid: DataFrame, completed_at: float = COMPLETED_AT, skipped_at: float = SKIPPED_AT) -> DataFrame:
    """Valid plays with their completion and clock columns."""
    return valid.withColumn("completion_rate", capped_ratio("duration_played", "duration")).withColumns({
        "is_completed": F.col("completion_rate") >= F.lit(completed_at),
        "is_skipped": F.col("completion_rate") <= F.lit(skipped_at),
        "hour_of_day": F.hour("played_at"),
        "day_of_week": weekday("played_at"),
    })


# Within one identity, the surviving copy: the least by these, then by all
# output columns in order.
SURVIVOR_ORDER = ("user_id", "played_at", "duration_played", "source", "device_type")


def clean_play_history(
    plays_raw: DataFrame,
    songs_raw: DataFrame,
    gap_minutes: float = SESSION_GAP_MINUTES,
    completed_at: float = COMPLETED_AT,
    skipped_at: float = SKIPPED_AT,
    sessions: bool = True,
    by_date: bool = False,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Clean plays per processing date: returns (silver plays, rejected rows).

    With ``sessions=False`` ``session_id`` is NULL and the session scan is
    skipped (loads that do not need it).  With ``by_date`` each task holds the
    plays of a range of processing dates, ready to be stored by date.  ``store`` is as in
    :func:`valid_plays`."""
    valid, rejected = valid_plays(plays_raw, song_lookup(songs_raw), store)
    rows = valid
    if sessions:
        rows = session_numbers(valid, ["batch_date", "user_id"], "played_at", gap_minutes)
    # Only what tells copies apart is shuffled; the other columns are derived for the copies kept.
    kept = keep_first(rows, ["batch_date", *play_identity()], SURVIVOR_ORDER, in_ranges=by_date)
    silver = with_derived(kept, completed_at, skipped_at)
    if sessions:
        # The label's date is that of the lowest user's earliest play of the
        # batch: one row per processing date, so it is broadcast.
        lowest = valid.groupBy("batch_date").agg(F.min("user_id").alias("user_id"))
        starts = valid.join(F.broadcast(lowest), ["batch_date", "user_id"], "left_semi")
        label_day = starts.groupBy("batch_date").agg(F.date_format(F.min("played_at"), "yyyyMMdd").alias("_label_day"))
        session_id = F.concat(
            F.lit("u"), F.col("user_id").cast("string"), F.lit("_"), F.col("_label_day"),
            F.lit("_s"), F.col("session_no").cast("string"),
        )
        silver = silver.join(F.broadcast(label_day), "batch_date", "left").withColumn("session_id", session_id)
    else:
        silver = silver.withColumn("session_id", F.lit(None).cast("string"))
    return silver.select(*CLEAN_PLAY_COLUMNS), rejected


def clean_plays_once(plays_raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each valid play once over all processing dates, as cleaning per date
    and then keeping the earliest date's row would give, in one aggregate:
    per play identity the least row by (batch_date, then the per-date
    survivor order).  Columns added to the song lookup follow the others;
    there is no ``session_id``."""
    valid, _ = valid_plays(plays_raw, lookup)
    once = keep_first(valid, play_identity(), ("batch_date", *SURVIVOR_ORDER))
    return with_derived(once).select(*CLEAN_PLAY_COLUMNS[:-1], *_added(lookup))


def qualified_plays(clean: DataFrame, min_seconds: int = QUALIFYING_SECONDS) -> DataFrame:
    """Plays counted by gold: NULL song duration or rate become 0, and only
    plays heard for more than ``min_seconds`` (strictly) are kept."""
    filled = clean.fillna(0, subset=["duration", "completion_rate"])
    return filled.where(F.coalesce(F.col("duration_played"), F.lit(0)) > F.lit(min_seconds)).select(
        "batch_date", "play_id", "user_id", "song_id", "played_at", "duration_played", "completion_rate",
        "is_completed", "is_skipped", "artist_id", "genre_id", "duration", "hour_of_day", "day_of_week",
    )


def plays_once(clean: DataFrame) -> DataFrame:
    """Each play once over all processing dates: the row of its earliest
    batch_date (re-extracted rows land again on later dates)."""
    return keep_first(clean, play_identity(), ("batch_date",))


def play_gaps(clean: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Per clean play: minutes since the same user's latest earlier-or-equal
    start among the other plays of its processing date (0 when another play
    shares its start, NULL for the first), and whether it opens a session."""
    keys = ["batch_date", "play_id", "user_id", "song_id", "played_at"]
    g = gaps_and_sessions(clean.select(*keys), ["batch_date", "user_id"], "played_at", gap_minutes)
    gap = F.when(F.col("tied"), F.lit(0.0)).otherwise(minutes_between("prev_ts", "played_at"))
    return g.select(
        *keys,
        gap.alias("gap_minutes"),
        (gap.isNull() | (gap > F.lit(float(gap_minutes)))).alias("opens_session"),
    )


def play_sessions(plays: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions over a user's whole history (plays taken once each): one row
    per session with its first and last start, plays and seconds listened."""
    return session_rollup(plays, ["user_id"], "played_at", "duration_played", gap_minutes).select(
        "user_id", "session_start", "session_end", "plays", "seconds_listened"
    )


def late_arrivals(plays_raw: DataFrame, min_days: int = 1) -> DataFrame:
    """Per processing date, the raw rows (repeats included) whose play day is
    more than ``min_days`` before it: count, largest lateness, earliest day."""
    lateness = F.datediff(F.col("batch_date"), F.to_date("played_at"))
    late = plays_raw.where(F.col("played_at").isNotNull()).select(
        "batch_date", lateness.alias("lateness_days"), F.to_date("played_at").alias("event_day")
    ).where(F.col("lateness_days") > F.lit(min_days))
    return late.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("lateness_days").cast("int").alias("max_lateness_days"),
        F.min("event_day").alias("earliest_event_day"),
    )
