"""A training corpus from raw documents: language identification, near-duplicate
removal, removal of repeated passages, and packing into token sequences.

Each stage takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import jobs, language, packing, passages, simhash
from encore.llm.store import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be told; the others
    get the predicted language where they had none.  If there is no language to learn
    from, they stay as they are."""
    model = language.fit(docs)
    if not model.languages:
        return language.with_letters(docs)
    # Numbered columns cannot clash with those that the model adds.
    numbered = docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])
    text, lang = (f"column_{docs.columns.index(c)}" for c in ("text", "lang"))
    found = language.identify(numbered, model, text).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn(lang, F.coalesce(lang, "lang_pred")).select(numbered.columns).toDF(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and
    of rows that share this doc_id the least one.  Documents without a doc_id come after
    all others and go by the hash of their text."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.xxhash64("text")).alias("id"))
    keyed = docs.withColumn("_key", key)
    groups = simhash.near_duplicates(keyed, shingle=4, radius=4, key="_key")
    kept = keyed.join(groups.where("_key = component_id").select("_key"), "_key", "left_semi")
    row = F.row_number().over(Window.partitionBy("_key").orderBy(*docs.columns))
    return kept.withColumn("_row", row).where("_row = 1").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    return passages.remove_repeats(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; the packed pieces."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
