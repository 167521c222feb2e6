"""Churn scores: they rank better than play counts, and later plays do not change them.
The plays built here are made up."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

from encore import jobs
from encore.plans import churn

FIRST = dt.datetime(2024, 1, 1, 12)


def _plays(spark, later=True):
    """600 listeners with steady habits, some of whom play many songs on few days."""
    draw, rows = random.Random(4), []
    for user in range(600):
        habit, songs = draw.uniform(0.005, 0.2), draw.choice((1, 2, 30))
        for day in range(600):
            if draw.random() < habit:
                rows += [(user, FIRST + dt.timedelta(days=day))] * draw.randint(1, songs)
    rows = [r for r in rows if later or r[1] < FIRST + dt.timedelta(days=570)]
    rows.append((-1, FIRST + dt.timedelta(days=599)))
    return spark.createDataFrame(rows, "user_id bigint, played_at timestamp_ntz")


def test_scores_beat_play_counts_and_ignore_later_plays(spark):
    plays = _plays(spark)
    scores = churn.churn_scores(churn.cutoff_histories(plays)).cache()
    cut = FIRST + dt.timedelta(days=569)
    counts = plays.where(f"played_at <= timestamp_ntz'{cut}' and played_at > timestamp_ntz'{cut - dt.timedelta(days=90)}'").groupBy("user_id").count()
    quality = churn.ranking_quality(scores).first()
    plain = churn.ranking_quality(scores.join(counts, "user_id").selectExpr("churned", "-count as churn_score")).first()
    assert quality["users"] > quality["churned"] > 40 and quality["chance"] > max(plain["chance"], 0.6)
    other = churn.churn_scores(churn.cutoff_histories(_plays(spark, later=False)))
    assert dict(scores.select("user_id", "churn_score").collect()) == dict(other.select("user_id", "churn_score").collect())


def test_scores_of_short_and_empty_histories(spark):
    rows = [(u, FIRST + dt.timedelta(days=d)) for u, d in ((1, 0), (1, 1), (2, 0), (3, 30), (2, 30))]
    plays = spark.createDataFrame(rows, "user_id bigint, played_at timestamp_ntz")
    scores = {r["user_id"]: (r["churned"], r["churn_score"]) for r in churn.churn_scores(churn.cutoff_histories(plays)).collect()}
    assert set(scores) == {1, 2} or scores[2][1] > 0
    assert churn.churn_scores(churn.cutoff_histories(plays.limit(0))).count() == 0


def test_histories_read_the_latest_day_without_a_subquery(spark):
    """Tasks that collect days would have to carry a subquery's plan."""
    histories = churn.cutoff_histories(_plays(spark).repartition(3))
    assert "subquery" not in histories._jdf.queryExecution().executedPlan().toString().lower()
    assert histories.where("cutoff = 0").count() > 100


def test_quality_report_compares_both_rankings_of_the_same_listeners(spark, monkeypatch):
    monkeypatch.setattr(jobs, "Warehouse", lambda *folder: SimpleNamespace(fact_plays=_plays(spark)))
    found = {r["ranked_by"]: r for r in jobs.churn_quality(spark, "made up").collect()}
    assert set(found) == {"churn_score", "fewest active days"}
    assert len({(r["users"], r["churned"]) for r in found.values()}) == 1
