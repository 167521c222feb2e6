"""Results that later steps read more than once, kept as tables in the shared
checkpoint folder, where they survive the loss of an executor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from encore.sources.scratch import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table and return that table."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, in buckets by ``key``: joins on it move only the other side."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    table = os.path.basename(path).replace("-", "_")
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", path).saveAsTable(table)
    return spark.table(table)
