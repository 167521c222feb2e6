"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

``documents`` holds doc_id, text, lang, source and n_chars, ``pages`` page_id,
url and html, ``embeddings`` vec_id and embedding.  Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, digests, language, main_text, packing, passages, phrases, simhash, urls, vectors

WORD_BPE = "word_bpe_49k.json"
#: Crawl rules by host and path.
URL_RULES = (
    urls.Rule("org", "/", urls.ALLOW),
    urls.Rule("example.org", "/es/", urls.BLOCK),
    urls.Rule("example.org", "/en/1", urls.BLOCK),
    urls.Rule("com", "/fr/", urls.ALLOW),
    urls.Rule("com", "/de/", urls.BLOCK),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str = WORD_BPE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its ids, reported as digests."""
    coded = bpe.decode(bpe.encode(read(spark, folder, "documents"), tokenizer_path()), tokenizer_path())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_path())


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents, held against edited copies and the next document."""
    return digests.edit_stability(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be crawled, and by which rule or template."""
    return urls.judge(read(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    rows = read(spark, folder, "embeddings")
    return vectors.nearest(rows, rows.where("vec_id % 100 = 0"), k=10)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model fitted on three quarters of them."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one."""
    return passages.count_repeats(read(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, by shards of all documents."""
    return phrases.collocations(read(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = main_text.main_texts(read(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
