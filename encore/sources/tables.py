"""Reading the raw tables of one data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from encore.schemas import RAW_DDL, raw_schema


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema.  Columns absent from the
    files come back as NULLs; extra columns in the files are ignored."""
    if table not in RAW_DDL:
        raise KeyError(f"unknown table {table!r}")
    return spark.read.schema(raw_schema(table)).parquet(table_path(root, table))


def read_optional(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Like :func:`read_raw`, but a missing table is an empty typed DataFrame."""
    try:
        return read_raw(spark, root, table)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], raw_schema(table))
