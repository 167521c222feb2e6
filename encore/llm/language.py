"""Language identification learned from labelled texts.

Texts become TF-IDF weighted counts of hashed character n-grams.  A sparse
multinomial logistic regression is fitted with the follow-the-regularised-leader
update under an elastic-net penalty, then a temperature, found on rows kept out
of the fit, makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import flat

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
#: Labelled texts per language that a model is fitted on; one in FIT_ASIDE sets the temperature.
SAMPLE_PER_LANGUAGE = 1000
FIT_ASIDE = 5
#: Step size, its damping, and the penalties on the sum of absolute and of squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.001
PASSES, BATCH = 3, 32
#: What a text without letters is called.
UNKNOWN = "und"


def gram_counts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed n-grams (a row per text) and the number of letters.
    Marks, digits and white space count as one kind of gap; an n-gram has a letter."""
    lower, kinds = flat.characters()
    sizes = np.array([len(t) for t in texts], np.int64)
    raw = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    letter = kinds[raw] == flat.LETTER
    symbols = np.where(letter, lower[raw], 32).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), sizes)
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    gram, any_letter = np.zeros(len(raw), np.uint32), np.zeros(len(raw), bool)
    for n in range(1, max(ORDERS) + 1):
        size = max(len(raw) - n + 1, 0)
        gram = gram[:size] * np.uint32(0x01000193) + (symbols[n - 1 :] ^ np.uint32(0x811C9DC5))
        any_letter = any_letter[:size] | letter[n - 1 :]
        if n in ORDERS and size:
            whole = any_letter & (row[:size] == row[n - 1 :])
            bucket = ((gram ^ gram >> np.uint32(15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(18)
            counts += np.bincount(row[:size][whole] * BUCKETS + bucket[whole], minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS), np.bincount(row[letter], minlength=len(texts))


def _counted(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of at most 128 rows with their texts' counts and letters."""
    for batch in flat.text_batches(batches, column):
        for start in range(0, batch.num_rows, 128):
            part = batch.slice(start, 128)
            yield part, *gram_counts([t or "" for t in part.column(column).to_pylist()])


@dataclass
class Model:
    """A fitted classifier; ``languages`` is empty if there was nothing to learn from."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts).astype(np.float32) * self.idf
        return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.features(counts) @ self.weights / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def follow_the_leader(features: Callable[[np.ndarray], np.ndarray], target: np.ndarray, classes: int, learnt: np.ndarray) -> np.ndarray:
    """Weights of a multinomial logistic regression on the rows numbered in ``learnt``;
    ``features`` gives the matrix of some rows, ``target`` holds class numbers."""
    z, n = np.zeros((2, BUCKETS, classes), np.float64)
    weights = np.zeros_like(z)
    for seed in range(PASSES):
        for rows in np.array_split(np.random.default_rng(seed).permutation(learnt), -(-len(learnt) // BATCH)):
            values = features(rows)
            error = softmax(values @ weights)
            error[np.arange(len(rows)), target[rows]] -= 1
            slope = values.T @ error
            step = (np.sqrt(n + slope**2) - np.sqrt(n)) / ALPHA
            z += slope - step * weights
            n += slope**2
            weights = np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0)
    return weights


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each hashed n-gram occurs, over all rows, and how many texts have one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for _, counts, letters in _counted(batches, 0):
            total[:BUCKETS] += (counts > 0).sum(axis=0)
            total[BUCKETS] += (letters > 0).sum()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    total = np.zeros(BUCKETS + 1, np.int64)
    for row in docs.select(text).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total[:BUCKETS], int(total[BUCKETS])


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """Learn from rows with a language; rows without one are ignored.

    N-gram frequencies cover all rows.  The weights come from at most
    SAMPLE_PER_LANGUAGE rows of each language, those whose hashed key is smallest."""
    labelled = labelled.where(F.col(lang).isNotNull()).select(key, text, lang)
    frequency, texts = document_frequencies(labelled, text)
    order = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    chosen = labelled.select(key, lang).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= SAMPLE_PER_LANGUAGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts, letters in _counted(batches, 1):
            sparse = [(np.flatnonzero(c).astype("<u2").tobytes(), c[c > 0].astype("<u4").tobytes()) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([s[0] for s in sparse], pa.binary()), pa.array([s[1] for s in sparse], pa.binary())],
                names=["key", "lang", "buckets", "counts"],
            ).filter(pa.array(letters > 0))

    sample = labelled.join(F.broadcast(chosen.select(key).distinct()), key, "left_semi").select(F.col(key).cast("string"), text, lang)
    rows = sorted(sample.mapInArrow(run, "key string, lang string, buckets binary, counts binary").collect())
    languages = sorted({r["lang"] for r in rows})
    model = Model(languages, np.log((1 + texts) / (1 + frequency)).astype(np.float32) + 1, np.zeros((BUCKETS, max(1, len(languages)))))
    if not languages:
        return model

    def features(chosen: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(chosen), BUCKETS), np.float32)
        for i, r in enumerate(chosen):
            counts[i, np.frombuffer(rows[r]["buckets"], "<u2")] = np.frombuffer(rows[r]["counts"], "<u4")
        return model.features(counts)

    target = np.array([languages.index(r["lang"]) for r in rows])
    number = np.arange(len(rows))
    aside = number % FIT_ASIDE == 0 if len(rows) > FIT_ASIDE else np.zeros(len(rows), bool)
    model.weights = follow_the_leader(features, target, len(languages), number[~aside])
    if aside.any():
        scores = np.concatenate([features(part) @ model.weights for part in np.array_split(number[aside], -(-len(rows) // 256))])
        truth = target[aside]
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def with_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text has a letter."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, letters in _counted(batches, at):
            yield batch.filter(pa.array(letters > 0))

    return docs.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """All columns of ``docs``, lang_pred and its probability ``score``.  A text that
    is null or has no letter, or any text if the model knows no language, is
    ``und`` with score 0.  Columns of these names are replaced."""
    kept = docs.drop("lang_pred", "score")
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts, letters in _counted(batches, at):
            chance = model.probabilities(counts)
            known = (letters > 0) & bool(model.languages)
            names = [model.languages[i] if k else UNKNOWN for i, k in zip(chance.argmax(axis=1), known)]
            found = [pa.array(names, pa.string()), pa.array(np.where(known, chance.max(axis=1), 0.0), pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, lang_pred string, score double")
