"""Lazy access to the raw tables of a data folder and the silver tables
derived from them, so that a job builds one plan from the raw files.

Nothing is computed when a method is called: each returns a DataFrame plan.
Within one :class:`Inputs` the same plan object is returned each time it is
asked for, so a job that needs clean plays twice references one subtree.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from encore.plans import cleaners, plays, warehouse
from encore.sources.tables import read_optional, read_raw


class Inputs:
    """Raw and cleaned tables of one folder of raw Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, tuple[DataFrame, DataFrame]] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            if table in ("song_genres", "playlists", "playlist_songs", "subscriptions"):
                self._raw[table] = read_optional(self.spark, self.root, table)
            else:
                self._raw[table] = read_raw(self.spark, self.root, table)
        return self._raw[table]

    def cleaned(self, table: str) -> tuple[DataFrame, DataFrame]:
        """(clean, rejected) of a table other than plays."""
        if table not in self._clean:
            self._clean[table] = cleaners.clean(self.raw(table), table, self.as_of)
        return self._clean[table]

    def clean(self, table: str) -> DataFrame:
        if table == "play_history":
            return self.clean_plays
        return self.cleaned(table)[0]

    def rejected(self, table: str) -> DataFrame:
        if table == "play_history":
            return self._plays[1]
        return self.cleaned(table)[1]

    @cached_property
    def _plays(self) -> tuple[DataFrame, DataFrame]:
        return plays.clean_play_history(self.raw("play_history"), self.raw("songs"))

    @cached_property
    def clean_plays(self) -> DataFrame:
        return self._plays[0]

    @cached_property
    def clean_plays_no_sessions(self) -> DataFrame:
        """Clean plays without session labels, for loads that do not use them."""
        return plays.clean_play_history(self.raw("play_history"), self.raw("songs"), sessions=False)[0]

    @cached_property
    def plays_once(self) -> DataFrame:
        """Each clean play once over all processing dates."""
        return plays.clean_plays_once(self.raw("play_history"), plays.song_lookup(self.raw("songs")))

    @cached_property
    def qualified_plays(self) -> DataFrame:
        return plays.qualified_plays(self.clean_plays_no_sessions)


class Warehouse(Inputs):
    """:class:`Inputs` plus the star schema built from its silver tables.

    Dimensions and facts are plans over the raw files.  The fact loads do
    not re-check the calendar: the calendar spans every clean event day, so
    every clean event's day is in it by construction."""

    @cached_property
    def dim_genre(self) -> DataFrame:
        return warehouse.dim_genre(self.clean("genres"))

    @cached_property
    def dim_artist(self) -> DataFrame:
        return warehouse.dim_artist(self.clean("artists"))

    @cached_property
    def dim_ad(self) -> DataFrame:
        return warehouse.dim_ad(self.clean("ads"))

    @cached_property
    def dim_song(self) -> DataFrame:
        return warehouse.dim_song(
            self.clean("songs"), self.clean("artists"), self.clean("albums"), self.clean("genres")
        )

    @cached_property
    def dim_user(self) -> DataFrame:
        return warehouse.dim_user_scd2(self.clean("users"), self.clean("user_profiles"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date({t: self.clean(t) for t in warehouse.EVENT_TIMES})

    def _keys(self, table: str, member: str) -> DataFrame:
        """Ids and surrogate keys of a dimension, without its other columns."""
        ids = cleaners.clean_columns(self.raw(table), table, [f"{member}_id"])
        return ids.withColumn(f"{member}_key", warehouse.surrogate_key(f"{member}_id"))

    @cached_property
    def user_keys(self) -> DataFrame:
        return warehouse.current_user_keys(
            cleaners.clean_columns(self.raw("users"), "users", ["batch_date", "user_id", "role", "plan"]),
            cleaners.clean_columns(
                self.raw("user_profiles"), "user_profiles", ["batch_date", "user_id", "country", "gender"]
            ),
        )

    @cached_property
    def _fact_plays(self) -> tuple[DataFrame, DataFrame]:
        # Artist and genre belong to the song, so their keys are put on the
        # song lookup and plays are joined to songs once.
        songs = warehouse.with_song_keys(
            plays.song_lookup(self.raw("songs")),
            self._keys("songs", "song"), self._keys("artists", "artist"), self._keys("genres", "genre"),
        )
        return warehouse.keyed_fact_plays(plays.clean_plays_once(self.raw("play_history"), songs), self.user_keys)

    @cached_property
    def fact_plays(self) -> DataFrame:
        return self._fact_plays[0]

    @cached_property
    def _fact_payments(self) -> tuple[DataFrame, DataFrame]:
        return warehouse.fact_payments(self.clean("payments"), self.user_keys)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self._fact_payments[0]

    @cached_property
    def _fact_likes(self) -> tuple[DataFrame, DataFrame]:
        return warehouse.fact_likes(self.clean("likes"), self.user_keys, self._keys("songs", "song"))

    @cached_property
    def fact_likes(self) -> DataFrame:
        return self._fact_likes[0]

    @cached_property
    def _fact_ad_impressions(self) -> tuple[DataFrame, DataFrame]:
        return warehouse.fact_ad_impressions(
            self.clean("ad_impressions"), self._keys("ads", "ad"), self.user_keys
        )

    @cached_property
    def fact_ad_impressions(self) -> DataFrame:
        return self._fact_ad_impressions[0]

    def unmatched(self) -> dict[str, DataFrame]:
        return {
            "fact_plays": self._fact_plays[1],
            "fact_payments": self._fact_payments[1],
            "fact_likes": self._fact_likes[1],
            "fact_ad_impressions": self._fact_ad_impressions[1],
        }
