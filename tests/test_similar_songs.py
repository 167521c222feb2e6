"""Songs with common fans, against a plain count over made-up likes."""

from __future__ import annotations

import random
from itertools import permutations

from encore.plans.audience import similar_songs


def _likes(spark):
    """Users with few likes, some likes twice, and one user who likes every song."""
    draw = random.Random(7)
    rows = [(draw.randint(1, 60), song) for song in range(1, 41) for _ in range(draw.randint(1, 12))]
    rows += [(99, song) for song in range(1, 41)]
    return rows, spark.createDataFrame(rows, "user_id bigint, song_id bigint")


def test_every_common_fan_counts(spark):
    rows, likes = _likes(spark)
    fans = {song: {u for u, s in rows if s == song} for _, song in rows}
    wanted = []
    for song in fans:
        shared = {b: len(fans[a] & fans[b]) for a, b in permutations(fans, 2) if a == song}
        near = sorted((-n / len(fans[song] | fans[b]), b, n) for b, n in shared.items() if n >= 2)[:10]
        wanted += [(song, rank, b, n, -similarity) for rank, (similarity, b, n) in enumerate(near, 1)]
    assert sorted(map(tuple, similar_songs(likes).collect())) == sorted(wanted)
    assert similar_songs(likes.limit(0)).count() == 0


def test_likes_of_a_user_are_not_joined_to_each_other(spark):
    """Such a join has as many rows as the square of the user's likes."""
    plan = similar_songs(_likes(spark)[1])._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "user_id" in line]
