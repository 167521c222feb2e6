"""Token totals kept up to date by signed changes.

Every batch of inserts, deletes and revised counts is reduced to signed sums per
source, language and tokenizer version.  A batch counts once its name stands in
the table of commits, so a batch that was stopped or sent again changes nothing
twice, and totals are the sum of all committed batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, flat
from encore.sources.lake import read_or_empty

GROUP = ("source", "lang", "tokenizer")
COMMITS = "batch string, attempt string"
DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, attempt string"


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """All columns but the text, and ``tokens``: its number of ids.  Null texts have none."""
    others = [c for c in docs.columns if c not in (text, "tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, len(others)):
            counts = [len(i) for i in bpe.load(tokenizer).encode(batch.column(len(others)).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*others, "tokens"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(others).schema)
    return docs.select(*others, text).mapInArrow(run, f"{schema}tokens bigint")


def apply_batch(spark: SparkSession, store: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the rollup in folder ``store``; False if it was there.

    ``changes`` has source, lang, tokenizer, and the number of tokens before
    (``old_tokens``, null for an insert) and after (``new_tokens``, null for a
    delete).  Null groups are groups of their own."""
    if read_or_empty(spark, f"{store}/commits", COMMITS).where(F.col("batch") == batch).head():
        return False
    present = F.col("new_tokens").isNotNull().cast("int") - F.col("old_tokens").isNotNull().cast("int")
    more = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*GROUP).agg(F.sum(present).cast("bigint").alias("documents"), F.sum(more).cast("bigint").alias("tokens"))
    sums.write.parquet(f"{store}/deltas/attempt={attempt}")
    spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """source, lang, tokenizer, documents and tokens over all committed batches.
    If two writers committed the same batch, one attempt counts."""
    commits = read_or_empty(spark, f"{store}/commits", COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    deltas = read_or_empty(spark, f"{store}/deltas", DELTAS).join(commits, "attempt", "left_semi")
    sums = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
