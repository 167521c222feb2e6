"""encore: batch and streaming analytics for a music streaming service, on Spark.

The package turns raw event and catalog tables (plays, payments, likes, follows,
ad impressions; users, profiles, songs, artists, albums, genres, ads) into
cleaned silver tables with a quarantine, daily gold aggregates, a star schema
with user history, and reporting marts.  Every function takes and returns
DataFrames; I/O lives in :mod:`encore.sources` and the stage runners in
:mod:`encore.plans.stages`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
