"""Audience reports over the warehouse facts: how long listeners stay, how the
paying subscribers change, what an ad campaign reached, and which songs share fans.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.numeric import half_even_div
from encore.functions.time import month_start

def _months(first, last):
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def retention_cohorts(fact_plays: DataFrame) -> DataFrame:
    """Per month of first listening and month since then: the cohort's users, those
    who played in that month, and their share (4 places).  Every month up to the
    latest one with a play is present, also when nobody came back.

    A user's active months are one short array, so plays are shuffled once."""
    users = fact_plays.groupBy("user_id").agg(F.collect_set(month_start("played_at")).alias("_months"))
    active = users.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    counts = active.groupBy("cohort_month", "_month").agg(F.count(F.lit(1)).alias("_active"))
    # From here on there is at most one row per pair of calendar months.
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("_month", "_active"))).alias("_by_month"), F.max("_month").alias("_last")
    )
    last = F.max("_last").over(Window.partitionBy())
    rows = cohorts.withColumn("_all", _months(F.col("cohort_month"), last)).select(
        "cohort_month", "_by_month", F.posexplode("_all").alias("month_number", "_month")
    )
    found = rows.select(
        "cohort_month", "month_number",
        F.try_element_at("_by_month", F.col("cohort_month")).alias("cohort_users"),
        F.coalesce(F.try_element_at("_by_month", F.col("_month")), F.lit(0)).cast("long").alias("active_users"),
    )
    return found.withColumn("retention", half_even_div("active_users", "cohort_users", 4))


def subscriber_movement(fact_payments: DataFrame) -> DataFrame:
    """Per month from the first to the last successful payment: users whose payment
    covers the month's end, and how many of them are new, came back, or left since
    the month before.  A payment covers its user from ``paid_at`` for
    ``duration_days``; overlapping payments do not extend each other.

    A user's covered months are one short array, from which the changes are read."""
    paid = fact_payments.where("status = 'success'").select(
        "user_id", "duration_days", F.to_date("paid_at").alias("_day"), month_start("paid_at").alias("_month")
    )
    bounds = paid.agg(F.min("_month").alias("first"), F.max("_month").alias("last"))
    last = bounds.select("last").scalar()
    # The end of a month is the midnight after it, so whole days decide.
    days = F.least(F.col("duration_days"), F.datediff(F.add_months(last, 1), F.col("_day"))).cast("int")
    until = F.add_months(F.trunc(F.date_add("_day", days), "month"), -1)
    covered = paid.where(F.col("_month") <= until).select("user_id", F.explode(_months(F.col("_month"), until)).alias("_month"))
    users = covered.groupBy("user_id").agg(F.collect_set("_month").alias("_m"))

    def changes(month):
        before = F.array_contains("_m", F.add_months(month, -1))
        first = month == F.array_min("_m")
        return F.array(
            F.struct(
                month.alias("month"), F.lit(1).alias("subscribers"), first.cast("int").alias("new_subscribers"),
                (~first & ~before).cast("int").alias("returned"), F.lit(0).alias("churned"),
            ),
            F.struct(
                F.add_months(month, 1).alias("month"), F.lit(0).alias("subscribers"), F.lit(0).alias("new_subscribers"),
                F.lit(0).alias("returned"), (~F.array_contains("_m", F.add_months(month, 1))).cast("int").alias("churned"),
            ),
        )

    moved = users.select(F.explode(F.flatten(F.transform("_m", changes))).alias("_c")).select("_c.*")
    measures = ("subscribers", "new_subscribers", "returned", "churned")
    totals = moved.groupBy("month").agg(*[F.sum(c).alias(c) for c in measures])
    calendar = bounds.where("first is not null").select(F.explode(_months(F.col("first"), F.col("last"))).alias("month"))
    return calendar.join(totals, "month", "left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in measures]
    )


def ad_campaign_report(clean_ads: DataFrame, fact_ad_impressions: DataFrame) -> DataFrame:
    """Per ad, shown or not: impressions, people reached, clicks, click-through rate
    in percent, impressions per person, and impressions outside the booked days."""
    booked = clean_ads.select("ad_id", "start_date", "end_date")
    shown_on = F.to_date("shown_at")
    outside = F.coalesce(shown_on < F.col("start_date"), F.lit(False)) | F.coalesce(shown_on > F.col("end_date"), F.lit(False))
    totals = fact_ad_impressions.select("ad_id", "user_id", "is_clicked", "shown_at").join(booked, "ad_id").groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("user_id").alias("users_reached"),
        F.count_if("is_clicked").alias("clicks"),
        F.count_if(outside).alias("off_schedule"),
    )
    counts = ["impressions", "users_reached", "clicks", "off_schedule"]
    ads = clean_ads.select("ad_id", "title", "sponsor").join(totals, "ad_id", "left").fillna(0, counts)
    return ads.select(
        "ad_id", "title", "sponsor", "impressions", "users_reached", "clicks",
        half_even_div("clicks", "impressions", 2, scale=100).alias("ctr"),
        half_even_div("impressions", "users_reached", 2).alias("frequency"),
        "off_schedule",
    )


def _most_similar(n: int, min_shared: int):
    """Ranks the songs of one share against every song that their fans like."""

    def rank(likes: pd.DataFrame) -> pd.DataFrame:
        songs, first, at = np.unique(np.concatenate(likes["songs"].to_numpy()), return_index=True, return_inverse=True)
        fans = np.concatenate(likes["fans"].to_numpy())[first]
        lengths = likes["songs"].map(len).to_numpy()
        liked, user = np.split(at, np.cumsum(lengths)[:-1]), np.repeat(np.arange(len(likes)), lengths)
        own = np.flatnonzero(np.concatenate(likes["shares"].to_numpy()) == likes["share"].iloc[0])
        own = own[np.argsort(at[own], kind="stable")]
        found = []
        for of_song in np.split(own, np.flatnonzero(np.diff(at[own])) + 1):
            song = at[of_song[0]]
            other, shared = np.unique(np.concatenate([liked[u] for u in user[of_song]]), return_counts=True)
            enough = (shared >= min_shared) & (other != song)
            other, shared = other[enough], shared[enough]
            similarity = shared / (fans[song] + fans[other] - shared)
            best = np.argsort(-similarity, kind="stable")[:n]  # songs ascend, so ties go to the lower id
            found.append(pd.DataFrame({
                "song_id": songs[song], "rank": np.arange(1, len(best) + 1), "similar_song_id": songs[other[best]],
                "shared_fans": shared[best], "similarity": similarity[best],
            }))
        return pd.concat(found)

    return rank


def similar_songs(fact_likes: DataFrame, n: int = 10, min_shared: int = 2) -> DataFrame:
    """Per liked song: the ``n`` songs with the greatest share of common fans
    (fans of both over fans of either), from pairs with ``min_shared`` common fans.

    Songs with fewer fans than that cannot be in a pair and leave first.  Pairs grow with the
    square of a user's likes, so they are neither shuffled nor kept: songs are dealt into as
    many shares as there are shuffle partitions, each share gets the likes of its songs' fans,
    one list per fan, and counts common fans song by song."""
    shares = int(fact_likes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fans = fact_likes.select("song_id", "user_id").distinct()
    totals = fans.groupBy("song_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= min_shared)
    liked = fans.join(totals, "song_id").withColumn("share", F.pmod(F.xxhash64("song_id"), F.lit(shares)).cast("int"))
    # The three lists of a user are filled row by row, so their places match.
    users = liked.groupBy("user_id").agg(
        F.collect_list("song_id").alias("songs"), F.collect_list("fans").alias("fans"),
        F.collect_list("share").alias("shares"), F.collect_set("share").alias("_to"),
    )
    dealt = users.select("songs", "fans", "shares", F.explode("_to").alias("share"))
    return dealt.groupBy("share").applyInPandas(
        _most_similar(n, min_shared), "song_id bigint, rank int, similar_song_id bigint, shared_fans bigint, similarity double"
    )
