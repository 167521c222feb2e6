"""Tables that change by commits.

A write puts its files into a new folder beside the old ones, and one small record then
names the folders that make up the table.  A stop at any point leaves the table as it was
or as it should be, readers under way keep the files they began with, and every earlier
version can be brought back.  Layout under the table's folder::

    <folder>/[batch_month=<yyyyMM>/]part-*.parquet    rows, never changed once written
    _versions/                                        one row per part of each version

A commit has a name, for example of the run that made it.  A table takes each name once,
so a run that is repeated after a stop writes only what is missing.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONTH = "batch_month"
VERSIONS_DDL = "version bigint, commits array<string>, schema string, folder string, month int, rows bigint"


@dataclass(frozen=True)
class Part:
    """Rows of one month (or of all, in a table without dates) that one commit wrote."""

    folder: str
    month: int | None
    rows: int


@dataclass(frozen=True)
class Version:
    number: int
    #: Names of the commits that led here, oldest first.
    commits: tuple[str, ...]
    schema: StructType
    parts: tuple[Part, ...]

    @property
    def rows(self) -> int:
        return sum(p.rows for p in self.parts)


def versions(spark: SparkSession, table: str) -> list[Version]:
    """All versions of a table, oldest first; none if it was never written.  There is one
    record per month and version, whatever the table's size."""
    try:
        records = spark.read.schema(VERSIONS_DDL).parquet(os.path.join(table, "_versions")).collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    found: dict[int, list] = {}
    for r in records:
        found.setdefault(r["version"], []).append(r)
    return [
        Version(
            number, tuple(rows[0]["commits"]), StructType.fromDDL(rows[0]["schema"]),
            tuple(Part(r["folder"], r["month"], r["rows"]) for r in rows if r["folder"]),
        )
        for number, rows in sorted(found.items())
    ]


def latest(spark: SparkSession, table: str) -> Version | None:
    known = versions(spark, table)
    return known[-1] if known else None


def _record(spark: SparkSession, table: str, old: Version | None, commits: Iterable[str], schema: StructType, parts: Iterable[Part]) -> Version:
    """Make ``parts`` the table: one file, which appears whole or not at all."""
    new = Version(old.number + 1 if old else 1, tuple(commits), schema, tuple(parts))
    rows = [(p.folder, p.month, p.rows) for p in new.parts] or [(None, None, 0)]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    records = spark.createDataFrame([(new.number, list(new.commits), ddl, *r) for r in rows], VERSIONS_DDL)
    records.coalesce(1).write.mode("append").parquet(os.path.join(table, "_versions"))
    return new


def month_of(day) -> Column:
    return F.date_format(day, "yyyyMM").cast("int")


def months_of(days: Iterable[dt.date]) -> set[int]:
    return {d.year * 100 + d.month for d in days}


def _write(df: DataFrame, table: str, by: str | None, dealt: bool = False) -> list[Part]:
    """Write rows into a new folder, by month of the date ``by`` if given.  ``dealt`` rows
    already lie in tasks by ranges of that date and are not shuffled again."""
    spark, folder = df.sparkSession, uuid.uuid4().hex
    path = os.path.join(table, folder)
    if by is None:
        df.write.parquet(path)
        return [Part(folder, None, spark.read.schema(df.schema).parquet(path).count())]
    # Rebalance lets adaptive execution merge small months and split big ones.
    monthly = df.withColumn(MONTH, F.coalesce(month_of(by), F.lit(0)))
    if not dealt:
        monthly = monthly.hint("rebalance", MONTH)
    monthly.write.partitionBy(MONTH).parquet(path)
    counts = spark.read.schema(monthly.schema).parquet(path).groupBy(MONTH).count().collect()
    return [Part(folder, r[MONTH], r["count"]) for r in counts]


def _path(table: str, part: Part) -> str:
    folder = os.path.join(table, part.folder)
    return folder if part.month is None else os.path.join(folder, f"{MONTH}={part.month}")


def read_version(spark: SparkSession, table: str, version: Version, months: set[int] | None = None) -> DataFrame:
    paths = [_path(table, p) for p in version.parts if months is None or p.month in months]
    return spark.read.schema(version.schema).parquet(*paths) if paths else spark.createDataFrame([], version.schema)


def read(spark: SparkSession, table: str, days: list[dt.date] | None = None, by: str = "batch_date") -> DataFrame:
    """The table as it is now, or only the given days of its date ``by``."""
    version = latest(spark, table)
    if version is None:
        raise FileNotFoundError(table)
    if days is None:
        return read_version(spark, table, version)
    return read_version(spark, table, version, months_of(days)).where(F.col(by).isin(days))


def replace(df: DataFrame, table: str, by: str | None = None, commit: str | None = None, dealt: bool = False) -> int:
    """Make ``df`` the whole table; its rows.  ``df`` may read the table itself, and is
    ``dealt`` if each of its tasks holds a range of the date ``by``."""
    spark, commit = df.sparkSession, commit or uuid.uuid4().hex
    old = latest(spark, table)
    if old and commit in old.commits:
        return old.rows
    return _record(spark, table, old, (*(old.commits if old else ()), commit), df.schema, _write(df, table, by, dealt)).rows


def append(df: DataFrame, table: str, by: str | None = None, commit: str | None = None) -> int:
    """Add rows to the table; how many were added."""
    spark, commit = df.sparkSession, commit or uuid.uuid4().hex
    old = latest(spark, table)
    if old and commit in old.commits:
        return 0
    parts = _write(df, table, by)
    _record(spark, table, old, (*(old.commits if old else ()), commit), df.schema, (*(old.parts if old else ()), *parts))
    return sum(p.rows for p in parts)


def replace_days(
    df: DataFrame, table: str, days: list[dt.date], commit: str | None = None, by: str = "batch_date", dealt: bool = False
) -> int:
    """Replace the rows of ``days`` with ``df``, which holds rows of those days of its date ``by``
    only; the rows that the table then has for them.  Of other days, only those in the
    same months are copied.  ``dealt`` is as in :func:`replace`."""
    spark, commit = df.sparkSession, commit or uuid.uuid4().hex
    old = latest(spark, table)
    if old is None:
        return replace(df, table, by, commit, dealt)
    if commit not in old.commits:
        months = months_of(days)
        kept = read_version(spark, table, old, months).where(~F.col(by).isin(days)) if days else df.limit(0)
        parts = _write(df.unionByName(kept), table, by, dealt) if days else []
        others = [p for p in old.parts if p.month not in months]
        _record(spark, table, old, (*old.commits, commit), df.schema, (*others, *parts))
    return read(spark, table, days, by).count() if days else 0


def added(spark: SparkSession, table: str, commit: str) -> DataFrame:
    """The rows that ``commit`` appended; none if the table does not have it."""
    known = versions(spark, table)
    before: tuple[Part, ...] = ()
    for version in known:
        if version.commits and version.commits[-1] == commit and commit in known[-1].commits:
            own = tuple(p for p in version.parts if p not in before)
            return read_version(spark, table, dataclasses.replace(version, parts=own))
        before = version.parts
    return read_version(spark, table, dataclasses.replace(known[-1], parts=()))


def take_back(spark: SparkSession, table: str, commit: str) -> tuple[int, int]:
    """Return the table to what it held before ``commit``, which has to be its last one; its rows
    before and after.  A table that does not have the commit stays as it is."""
    known = versions(spark, table)
    if not known or commit not in known[-1].commits:
        rows = known[-1].rows if known else 0
        return rows, rows
    now = known[-1]
    if now.commits[-1] != commit:
        raise ValueError(f"{table}: {now.commits[-1]} came after {commit}; take it back first")
    earlier = [v for v in known if v.commits == now.commits[:-1]]
    if earlier:
        then = earlier[-1]
        _record(spark, table, now, then.commits, then.schema, then.parts)
        return now.rows, then.rows
    _record(spark, table, now, (), now.schema, ())
    return now.rows, 0
