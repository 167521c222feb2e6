"""Which active listeners are about to leave, learned from who left before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days of silence that count as leaving, and between one cutoff and the next.
OUTCOME = 30
#: Days before a cutoff whose active days are counted: a listener's habit and its recent change.
SPANS = (90, 365)
#: Earlier cutoffs that the model learns from.
CUTOFFS = 12


def _active(first: Column | int, last: Column | int) -> Column:
    """Active days from ``first`` to ``last`` days before the cutoff of the row."""
    shift = F.col("cutoff") * OUTCOME
    return F.size(F.filter("ages", lambda age: age.between(shift + first, shift + last)))


def cutoff_histories(fact_plays: DataFrame, cutoffs: int = CUTOFFS) -> DataFrame:
    """Per user and cutoff with a play in the 30 days up to it: active days by span, and whether
    the user then stayed away for 30 days.  Cutoff 0 lies 30 days before the latest play day, each
    further one 30 days earlier, so the outcomes of all but cutoff 0 end by cutoff 0.

    The latest day is joined as a one-row table, not read by a subquery: tasks that collect the
    days would carry a subquery's whole plan, which cannot always be sent to them."""
    active = fact_plays.select("user_id", F.to_date("played_at").alias("day")).distinct()
    latest = active.agg(F.max("day").alias("latest"))
    age = F.datediff("latest", "day") - OUTCOME
    days = active.crossJoin(F.broadcast(latest)).select("user_id", age.alias("age")).where(F.col("age") < cutoffs * OUTCOME + max(SPANS))
    users = days.groupBy("user_id").agg(F.collect_set("age").alias("ages"))
    rows = users.select("user_id", "ages", F.explode(F.sequence(F.lit(0), F.lit(cutoffs))).alias("cutoff"))
    return rows.where(_active(0, OUTCOME - 1) > 0).select(
        "user_id", "cutoff", *[_active(0, n - 1).alias(f"days_{n}") for n in SPANS], (_active(-OUTCOME, -1) == 0).alias("churned")
    )


def churn_scores(histories: DataFrame) -> DataFrame:
    """user_id, churned and churn_score (0 to 1) of every user at cutoff 0.

    A logistic regression on the logarithms of active days learns from the earlier cutoffs.
    It reads them as counts of users by day counts and outcome: at most as many rows as
    there are pairs of day counts, whatever the number of users, in a fixed order, so equal
    histories give equal scores.  Without earlier cutoffs, fewer active days score higher."""
    names = [f"days_{n}" for n in SPANS]
    vector = VectorAssembler(inputCols=[f"log_{n}" for n in names], outputCol="features")

    def features(df: DataFrame) -> DataFrame:
        return vector.transform(df.select("*", *[F.log1p(n).alias(f"log_{n}") for n in names]))

    known = histories.where("cutoff > 0").groupBy(*names, "churned").agg(F.count(F.lit(1)).cast("double").alias("users"))
    known = known.coalesce(1).sortWithinPartitions(*names, "churned").withColumn("label", F.col("churned").cast("double"))
    now = histories.where("cutoff = 0")
    if known.isEmpty():
        return now.select("user_id", "churned", (1 / (1 + F.col(names[0]))).alias("churn_score"))
    model = LogisticRegression(weightCol="users", regParam=1e-4).fit(features(known))
    return model.transform(features(now)).select("user_id", "churned", vector_to_array("probability")[1].alias("churn_score"))


def ranking_quality(scores: DataFrame, score: str = "churn_score") -> DataFrame:
    """One row: users, churned users, and the chance that a churned user scores above another
    (ties count half); null if all users are of one kind."""
    counts = scores.groupBy(F.col(score).alias("score")).agg(F.count_if("churned").alias("left"), F.count_if(~F.col("churned")).alias("stayed"))
    # Scores stem from day counts, so there are few different ones.
    below = F.sum("stayed").over(Window.orderBy("score")) - F.col("stayed") / 2
    total = counts.select("*", (F.col("left") * below).alias("won")).agg(F.sum("left").alias("churned"), F.sum("stayed").alias("stayed"), F.sum("won").alias("won"))
    return total.select(
        (F.col("churned") + F.col("stayed")).alias("users"), "churned",
        F.try_divide("won", F.col("churned") * F.col("stayed")).alias("chance"),
    )
