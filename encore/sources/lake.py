"""The lake on shared storage: landed (bronze) batches with a manifest and
run marks, silver and gold tables partitioned by processing date, versioned
warehouse tables, and marts.

Layout under one root folder::

    bronze/<table>/extract_run=<run>[/batch_month=<yyyyMM>]   landed rows, unchanged
    bronze/_manifest                                     one row per landed batch
    bronze/_marks                                        one row per committed run
    silver/<table>                                       clean rows
    silver/_rejected/<table>                             quarantine
    gold/<aggregate>, warehouse/<table>, marts/<mart>

Everything is Parquet and written by Spark.  Marks, silver, gold, the warehouse and
marts change by commits (:mod:`encore.sources.snapshots`), so a stopped run leaves
every table as it was or as it should be.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from encore.schemas import CATALOG_TABLES, EVENT_TABLES, EVENT_TIME, raw_schema
from encore.sources import snapshots
from encore.sources.snapshots import MONTH, month_of, months_of

FIRST_LOWER_BOUND = dt.datetime(2000, 1, 1)
#: Tables that a stage writes at the same time.
WRITERS = 4
T = TypeVar("T")

MANIFEST_DDL = (
    "created_at timestamp_ntz, source_table string, row_count bigint, run_id bigint, "
    "extract_from timestamp_ntz, extract_to timestamp_ntz, file string"
)
MARKS_DDL = "run_id bigint, extract_from timestamp_ntz, extract_to timestamp_ntz, committed_at timestamp_ntz"


def path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


def dataset_exists(spark: SparkSession, p: str) -> bool:
    """Whether a Parquet dataset can be read at ``p``."""
    try:
        _ = spark.read.parquet(p).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def read_or_empty(spark: SparkSession, p: str, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if dataset_exists(spark, p):
        return spark.read.schema(schema).parquet(p)
    return spark.createDataFrame([], schema)


def side_by_side(write: Callable[[str], T], names: Iterable[str]) -> list[T]:
    """``write(name)`` for each name, a few at a time: independent tables need
    not wait for each other's last tasks.  The first failure is raised once the
    writes under way have ended."""
    in_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(WRITERS) as pool:
        return list(pool.map(in_session(write), names))


# Extraction -------------------------------------------------------------------------

def extract_window(df: DataFrame, ts: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows whose ``ts`` lies in the half-open window (lo, hi]; a NULL time never
    qualifies.  The bounds are literals, so the filter reaches the Parquet scan
    (and a JDBC source as a WHERE clause)."""
    lo_c, hi_c = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    return df.where((F.col(ts) > lo_c) & (F.col(ts) <= hi_c))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 1) -> DataFrame:
    """Read a source table over JDBC; connection properties come from the
    caller.  With a numeric ``partition_column`` the read is split into
    ``partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions)
        )
    return reader.load()


def batch_path(root: str, table: str, run_id: int) -> str:
    return path(root, "bronze", table, f"extract_run={run_id}")


def land_batch(batch: DataFrame, root: str, table: str, run_id: int) -> int:
    """Land rows unchanged as a run's batch of a table, events by month of their
    processing date; the rows landed."""
    return write_partitioned(batch, batch_path(root, table, run_id), "batch_date" if table in EVENT_TIME else None)


def land_bronze(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
    run_id: int,
    lo: dt.datetime,
    hi: dt.datetime,
    commit: bool = True,
) -> DataFrame:
    """Land one extraction run: event rows with lo < time <= hi and whole
    catalog snapshots, unchanged, under ``bronze/<table>/extract_run=<run>``.  Appends one
    manifest row per non-empty batch, then commits the run mark last; an
    exception leaves the mark where it was.  A caller that commits the mark itself,
    after later steps, passes ``commit=False``.  Returns the run's manifest rows.
    """
    created = dt.datetime.now().replace(microsecond=0)

    def land(table: str) -> tuple | None:
        df = sources[table]
        batch = extract_window(df, EVENT_TIME[table], lo, hi) if table in EVENT_TIME else df
        if batch.isEmpty():
            return None
        return created, table, land_batch(batch, root, table, run_id), int(run_id), lo, hi, batch_path(root, table, run_id)

    manifest_rows = [row for row in side_by_side(land, sources) if row]
    manifest = spark.createDataFrame(manifest_rows, MANIFEST_DDL)
    manifest.write.mode("append").parquet(path(root, "bronze", "_manifest"))
    if commit:
        commit_mark(spark, root, run_id, lo, hi)
    return manifest.drop("created_at", "file")


def commit_mark(spark: SparkSession, root: str, run_id: int, lo: dt.datetime, hi: dt.datetime) -> None:
    """Record that a run is complete: the next one starts at ``hi``."""
    mark = spark.createDataFrame([(int(run_id), lo, hi, dt.datetime.now().replace(microsecond=0))], MARKS_DDL)
    snapshots.append(mark, path(root, "bronze", "_marks"), commit=run_commit(run_id))


def run_commit(run_id: int) -> str:
    """The name under which a run's changes are committed."""
    return f"run-{run_id}"


def read_marks(spark: SparkSession, root: str) -> DataFrame:
    """Run and window of every committed run."""
    marks = path(root, "bronze", "_marks")
    return snapshots.read(spark, marks) if snapshots.latest(spark, marks) else spark.createDataFrame([], MARKS_DDL)


def next_extract_window(spark: SparkSession, root: str, tables=EVENT_TABLES) -> DataFrame:
    """Per event table: the next run's lower bound (the upper bound of the last
    committed run, or 2000-01-01 before any), the next run id, and the rows
    landed so far.  Runs without a mark (stopped or failed) are ignored, so a
    new run re-extracts their window."""
    marks = read_marks(spark, root)
    manifest = read_or_empty(spark, path(root, "bronze", "_manifest"), MANIFEST_DDL)
    # A run that stopped between its manifest and its mark lists its batches twice.
    committed = manifest.dropDuplicates(["run_id", "source_table"]).join(marks.select("run_id"), "run_id", "left_semi")
    last = marks.agg(
        F.coalesce(F.max("extract_to"), F.lit(FIRST_LOWER_BOUND).cast("timestamp_ntz")).alias("next_extract_from"),
        (F.coalesce(F.max("run_id"), F.lit(0)) + 1).alias("next_run_id"),
    )
    names = spark.createDataFrame([(t,) for t in tables], "source_table string")
    landed = committed.groupBy("source_table").agg(F.sum("row_count").alias("rows_landed"))
    return names.join(landed, "source_table", "left").select(
        "source_table",
        last.select("next_extract_from").scalar().alias("next_extract_from"),
        last.select("next_run_id").scalar().alias("next_run_id"),
        F.coalesce(F.col("rows_landed"), F.lit(0)).cast("long").alias("rows_landed"),
    )


def read_bronze(spark: SparkSession, root: str, table: str, runs: list[int] | None = None,
                days: list[dt.date] | None = None) -> DataFrame:
    """Landed rows of a table with its declared schema, from the given runs
    (all committed runs by default), and of the given processing dates of an event
    table (all by default).  Columns missing from a batch are NULL."""
    schema = raw_schema(table)
    base = path(root, "bronze", table)
    if not dataset_exists(spark, base):
        return spark.createDataFrame([], schema).withColumn("extract_run", F.lit(None).cast("long"))
    read_schema = StructType([*schema.fields]).add("extract_run", LongType())
    df = spark.read.schema(read_schema).option("basePath", base).parquet(base)
    if runs is None:
        marks = read_marks(spark, root)
        df = df.join(F.broadcast(marks.select(F.col("run_id").alias("extract_run"))), "extract_run", "left_semi")
    else:
        df = df.where(F.col("extract_run").isin([int(r) for r in runs]))
    if days is not None:
        df = df.where(F.col(MONTH).isin(months_of(days)) & F.col("batch_date").isin(days))
    return df.drop(MONTH)


def landed_days(spark: SparkSession, root: str, table: str, runs: list[int]) -> list[dt.date]:
    """The processing dates for which the runs landed rows: at most one per calendar day."""
    rows = read_bronze(spark, root, table, runs).select("batch_date").distinct()
    return sorted(r["batch_date"] for r in rows.collect())


def latest_snapshot(df: DataFrame, day: str = "batch_date") -> DataFrame:
    """Rows of the newest snapshot: those whose ``day`` equals the greatest."""
    newest = df.agg(F.max(day)).scalar()
    return df.where(F.col(day) == newest)


# Landed files ---------------------------------------------------------------------------

def write_partitioned(df: DataFrame, target: str, by: str | None = "batch_date") -> int:
    """Replace the table at ``target`` and return the rows written, counted while
    they are written.  With ``by``, rows are stored by month of that date: few
    folders, and a reader of one date skips the other months.  A date that lost
    its last row is gone too, and an empty result leaves an empty table."""
    written = Observation()
    writer = df
    if by:
        # Rebalance lets adaptive execution merge small months and split big
        # ones into files of the advisory size before the partitioned write.
        writer = writer.withColumn(MONTH, month_of(by)).hint("rebalance", MONTH)
    writer = writer.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(MONTH)
    writer.parquet(target)
    return int(written.get.get("rows") or 0)


# Other landed shapes and CSV side tables ------------------------------------------------

def read_landed_json(spark: SparkSession, p: str, table: str, shape: str = "lines") -> DataFrame:
    """Read a landed JSON batch with every column as text, then cast each to
    the table's declared type; a value that does not parse becomes NULL.
    ``shape`` is 'lines' (JSON Lines, splittable) or 'array' (one JSON array
    or a single object per file, read whole)."""
    schema = raw_schema(table)
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    reader = spark.read.schema(text)
    if shape == "array":
        reader = reader.option("multiLine", "true")
    elif shape != "lines":
        raise ValueError("shape must be 'lines' or 'array'")
    df = reader.json(p)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, LongType):
            # "12.0" is 12; a fraction or junk is NULL.
            d = c.try_cast("decimal(38,6)")
            cols.append(F.when(d == F.floor(d), d.try_cast("long")).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c)
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_landed_json(df: DataFrame, p: str) -> None:
    """Write a batch as JSON Lines (dates and times as ISO text)."""
    df.write.mode("errorifexists").json(p)


def read_csv_table(spark: SparkSession, p: str, schema: StructType | str) -> DataFrame:
    """A headed CSV side table with a declared schema."""
    return spark.read.schema(schema).option("header", "true").csv(p)


def write_csv_table(df: DataFrame, p: str) -> None:
    """Write a headed CSV side table."""
    df.write.mode("overwrite").option("header", "true").csv(p)
