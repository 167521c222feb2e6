"""Listening affinity: counters written back to the catalog, first plays,
per-user favourites, hot songs and artists, and recommendation candidates.

Ties in every ranking go to the ascending id, so rankings are total orders
and results never depend on partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.numeric import half_even_div
from encore.operators.tables import update_from
from encore.operators.topn import ranked, top_n_per_group


def song_play_counts(clean_songs: DataFrame, fact_plays: DataFrame) -> DataFrame:
    """The song catalog with play_count replaced by the number of plays where
    the song has any; other songs keep their value.  Returns every catalog
    column."""
    counts = fact_plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("play_count"))
    return update_from(clean_songs, counts, ["song_id"], "play_count")


def song_like_counts(clean_songs: DataFrame, fact_likes: DataFrame) -> DataFrame:
    """The song catalog with like_count replaced by the number of likes where
    the song has any."""
    counts = fact_likes.groupBy("song_id").agg(F.count(F.lit(1)).alias("like_count"))
    return update_from(clean_songs, counts, ["song_id"], "like_count")


def playlist_totals(playlists: DataFrame, playlist_songs: DataFrame, songs: DataFrame) -> DataFrame:
    """Playlists with total_songs (all entries) and total_duration (seconds of
    entries whose song is known) written back; 0 for an empty playlist."""
    entries = playlist_songs.join(
        songs.select("song_id", F.col("duration").alias("_dur")), "song_id", "left"
    )
    totals = entries.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_dur").cast("long").alias("_secs")
    )
    joined = playlists.join(totals, "playlist_id", "left")
    return joined.select(
        *[
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(c)
            if c == "total_songs"
            else F.coalesce(F.col("_secs"), F.lit(0)).cast("long").alias(c)
            if c == "total_duration"
            else F.col(c)
            for c in playlists.columns
        ]
    )


def first_play(fact_plays: DataFrame) -> DataFrame:
    """Per (user, song) ever played: the first play's start and the plays."""
    return fact_plays.groupBy("user_id", "song_id").agg(
        F.min("played_at").alias("first_played_at"), F.count(F.lit(1)).alias("plays")
    )


def user_top_songs(fact_plays: DataFrame, n: int = 50) -> DataFrame:
    """Each user's ``n`` most played songs."""
    return top_n_per_group(fact_plays, ["user_id"], "song_id", n).select(
        "user_id", "song_id", "plays", F.col("rank").cast("int")
    )


def user_top_artists(fact_plays: DataFrame, n: int = 20) -> DataFrame:
    """Each user's ``n`` most played artists."""
    return top_n_per_group(fact_plays, ["user_id"], "artist_id", n).select(
        "user_id", "artist_id", "plays", F.col("rank").cast("int")
    )


def user_top_genres(fact_plays: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` most played genres, counting only plays of a known
    genre (one in the genre dimension)."""
    known = fact_plays.where(F.col("genre_key").isNotNull() & F.col("genre_id").isNotNull())
    return top_n_per_group(known, ["user_id"], "genre_id", n).select(
        "user_id", "genre_id", "plays", F.col("rank").cast("int")
    )


def hot_songs(fact_plays: DataFrame, clean_songs: DataFrame, clean_genres: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` most played songs whose catalog genre is a known genre,
    ranked over all users.  The top ``n`` are taken per partition and merged
    (no global sort); only those ``n`` rows are numbered."""
    genres = F.broadcast(clean_genres.select("genre_id"))
    songs = clean_songs.where(F.col("genre_id").isNotNull()).select("song_id", "genre_id").join(
        genres, "genre_id", "left_semi"
    )
    counts = fact_plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = counts.join(songs, "song_id").orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(n)
    return ranked(top, [], [F.col("plays").desc(), F.col("song_id").asc()]).select(
        F.col("rank").cast("int"), "song_id", "genre_id", "plays"
    )


def hot_artists(clean_follows: DataFrame, clean_artists: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` clean artists with the most distinct followers (any
    processing date); artists without followers count 0."""
    followers = clean_follows.groupBy("artist_id").agg(F.count_distinct("user_id").alias("followers"))
    artists = clean_artists.select("artist_id").join(followers, "artist_id", "left").select(
        "artist_id", F.coalesce(F.col("followers"), F.lit(0)).cast("long").alias("followers")
    )
    top = artists.orderBy(F.col("followers").desc(), F.col("artist_id").asc()).limit(n)
    return ranked(top, [], [F.col("followers").desc(), F.col("artist_id").asc()]).select(
        F.col("rank").cast("int"), "artist_id", "followers"
    )


def user_candidate_songs(users: DataFrame, top_genres: DataFrame, hot: DataFrame) -> DataFrame:
    """Per user: the hot songs in the user's top genres, or every hot song when
    the user has none.  ``users`` has one ``user_id`` per row.

    The hot list is bounded by its ``n`` (500 by default), whatever the data
    size, so it is broadcast to the genre join and, for users without top
    genres, attached to each user as one bounded array and exploded."""
    hot_small = F.broadcast(hot.select("genre_id", "song_id", F.col("rank").alias("hot_rank")))
    by_genre = top_genres.select("user_id", "genre_id").join(hot_small, "genre_id").select(
        "user_id", "song_id", "hot_rank"
    )
    no_genre = users.select("user_id").distinct().join(top_genres.select("user_id"), "user_id", "left_anti")
    hot_list = hot.agg(F.collect_list(F.struct("song_id", F.col("rank").alias("hot_rank"))).alias("_l"))
    everyone = no_genre.select("user_id", F.explode(hot_list.scalar()).alias("_c")).select(
        "user_id", "_c.song_id", "_c.hot_rank"
    )
    return by_genre.unionByName(everyone)


def unplayed_hot_songs(
    users: DataFrame, hot: DataFrame, fact_plays: DataFrame, top_genres: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Per user (one ``user_id`` per row), up to ``n`` hot songs that the user never played, best first.
    With ``top_genres``, only songs of the user's top genres, or of any for users without one.

    The hot list is bounded, so each user's played hot songs and genres are two short
    lists, and the hot list is walked against them; no user is joined to all hot songs."""
    ids = F.broadcast(hot.select("song_id"))
    heard = fact_plays.select("user_id", "song_id").join(ids, "song_id", "left_semi").groupBy("user_id").agg(F.collect_set("song_id").alias("_heard"))
    lists = users.select("user_id").join(heard, "user_id", "left")
    if top_genres is not None:
        lists = lists.join(top_genres.groupBy("user_id").agg(F.collect_set("genre_id").alias("_genres")), "user_id", "left")
    ranking = hot.agg(F.sort_array(F.collect_list(F.struct("rank", "song_id", "genre_id", "plays")))).scalar()

    def wanted(song):
        new = ~F.coalesce(F.array_contains("_heard", song["song_id"]), F.lit(False))
        return new if top_genres is None else new & F.coalesce(F.array_contains("_genres", song["genre_id"]), F.lit(True))

    best = F.slice(F.filter("_hot", wanted), 1, n)
    return lists.withColumn("_hot", ranking).select("user_id", F.posexplode(best).alias("_at", "_s")).select(
        "user_id", (F.col("_at") + 1).cast("int").alias("rank"), "_s.song_id", "_s.plays"
    )


def song_recommendations(users: DataFrame, top_genres: DataFrame, hot: DataFrame, fact_plays: DataFrame, n: int = 10) -> DataFrame:
    """Per user, up to ``n`` hot songs of the user's top genres that the user has never played, by
    their plays (ties to the ascending song id)."""
    return unplayed_hot_songs(users, hot, fact_plays, top_genres, n)


def recommendation_backtest(
    fact_plays: DataFrame, current_users: DataFrame, clean_songs: DataFrame, clean_genres: DataFrame, days: int = 30
) -> DataFrame:
    """How often songs recommended ``days`` before the latest play day were then played, per
    place in the list: users with such a place, hits and their rate (4 places).  Method 'genre' is
    :func:`song_recommendations`, 'popular' the hottest unplayed songs of any genre; both see
    only the plays up to that day, and go to current users who played after it."""
    day = F.to_date("played_at")
    cut = F.date_sub(fact_plays.agg(F.max(day)).scalar(), days)
    before, after = fact_plays.where(day <= cut), fact_plays.where(day > cut).select("user_id", "song_id").distinct()
    users = current_users.select("user_id").join(after, "user_id", "left_semi")
    hot = hot_songs(before, clean_songs, clean_genres)
    lists = {"genre": song_recommendations(users, user_top_genres(before), hot, before), "popular": unplayed_hot_songs(users, hot, before)}
    listed = reduce(DataFrame.unionByName, [rows.withColumn("method", F.lit(name)) for name, rows in lists.items()])
    tried = listed.join(after.withColumn("_hit", F.lit(True)), ["user_id", "song_id"], "left")
    return tried.groupBy("method", "rank").agg(F.count(F.lit(1)).alias("users"), F.count("_hit").alias("hits")).withColumn(
        "hit_rate", half_even_div("hits", "users", 4)
    )
