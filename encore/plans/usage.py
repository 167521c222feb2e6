"""What plays cost and earn: the load on the streaming servers, and the artists' shares
of what their listeners paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_streams(fact_plays: DataFrame) -> DataFrame:
    """Per day, without gaps: the most plays that ran at one moment, and the earliest such
    moment.  A play runs from its start for the seconds heard, at most the song's length; its
    end is excluded.

    Starts and ends are summed per moment first.  The running total is then carried from day
    to day and minute to minute, so no task holds more than one minute's moments."""
    seconds = F.least("duration_played", "song_duration")
    running = fact_plays.where(seconds > 0).select(
        F.col("played_at").alias("start"), (F.col("played_at") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).alias("end")
    )
    changes = running.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
    )).alias("_c")).select("_c.*")
    # An end at midnight is the last running moment of the day before.
    span = running.agg(F.to_date(F.min("start")).alias("first"), F.to_date(F.max("end") - F.expr("INTERVAL 1 MICROSECOND")).alias("last"))
    midnights = span.where("first is not null").select(F.explode(F.expr("sequence(first, last)")).alias("at"), F.lit(0).alias("change"))
    moments = changes.unionByName(midnights.withColumn("at", F.col("at").cast("timestamp_ntz"))).groupBy("at").agg(F.sum("change").alias("change")).select(
        F.to_date("at").alias("day"), (F.hour("at") * 60 + F.minute("at")).alias("minute"), "at", "change"
    )

    before = (Window.unboundedPreceding, -1)
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    # One row per calendar day, so the window without a key is small.
    opening = days.select("day", F.sum("change").over(Window.orderBy("day").rowsBetween(*before)).alias("_day"))
    carried = minutes.select("day", "minute", F.sum("change").over(Window.partitionBy("day").orderBy("minute").rowsBetween(*before)).alias("_minute"))
    within = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    total = within + F.coalesce("_minute", F.lit(0)) + F.coalesce("_day", F.lit(0))
    streams = moments.join(carried, ["day", "minute"]).join(opening, "day").select("day", "at", total.alias("streams"))
    peaks = streams.groupBy("day").agg(F.min(F.struct((-F.col("streams")).alias("_n"), "at")).alias("_p"))
    return peaks.join(span, F.col("day") <= F.col("last"), "left_semi").select(
        "day", (-F.col("_p._n")).cast("bigint").alias("peak_streams"), F.col("_p.at").alias("peak_at")
    )


def artist_payouts(fact_payments: DataFrame, fact_plays: DataFrame, min_seconds: int = 20) -> DataFrame:
    """Per month, currency and artist: the plays that brought money, the payers, and the payout.
    A successful payment is split equally over the plays of its user, longer than
    ``min_seconds``, while it ran; without such plays it goes to no artist, in its own month.

    Payments meet plays by user and month, as one short list per pair, so a busy
    listener's plays are spread over months and none is copied."""
    paid = fact_payments.where("status = 'success' and amount > 0").select(
        "payment_id", "user_id", "currency", F.col("amount").cast("double").alias("amount"), F.col("paid_at").alias("start"),
        (F.col("paid_at") + F.make_dt_interval(days=F.col("duration_days").cast("int"))).alias("end"),
    )
    months = F.expr("explode(sequence(trunc(start, 'month'), trunc(end, 'month'), interval 1 month))")
    covering = paid.select("*", months.alias("month")).groupBy("user_id", "month").agg(
        F.collect_list(F.struct("payment_id", "currency", "amount", "start", "end")).alias("paid")
    )
    plays = fact_plays.where(F.col("duration_played") > min_seconds).select(
        "user_id", "artist_id", "played_at", F.trunc("played_at", "month").alias("month")
    )
    due = plays.join(covering, ["user_id", "month"]).withColumn(
        "paid", F.filter("paid", lambda p: (p["start"] <= F.col("played_at")) & (F.col("played_at") < p["end"]))
    )
    # A play that several payments cover counts once per currency.
    first = F.array_position(F.transform("paid", lambda p: F.coalesce(p["currency"], F.lit(""))), F.coalesce("p.currency", F.lit(""))) == F.col("at") + 1
    parts = due.select("user_id", "artist_id", "month", "paid", F.posexplode("paid").alias("at", "p")).groupBy(
        "p.payment_id", "p.currency", "p.amount", "user_id", "month", "artist_id"
    ).agg(F.count(F.lit(1)).alias("parts"), F.count_if(first).alias("plays"))
    share = F.col("amount") * F.col("parts") / F.sum("parts").over(Window.partitionBy("payment_id"))
    heard = parts.select("payment_id", "currency", "user_id", "month", "artist_id", "plays", share.alias("payout"))
    unheard = paid.join(parts.select("payment_id").distinct(), "payment_id", "left_anti").select(
        "payment_id", "currency", "user_id", F.trunc("start", "month").alias("month"),
        F.lit(None).cast("bigint").alias("artist_id"), F.lit(0).cast("bigint").alias("plays"), F.col("amount").alias("payout"),
    )
    return heard.unionByName(unheard).groupBy("month", "currency", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("payers"), F.sum("payout").alias("payout")
    )
