"""Phrase collocations: runs of words that occur together more often than apart.

Texts of one language are gathered into shards, and every shard gets an FM-index over
word ids.  Its rows are the shard's words, sorted by what follows them; a phrase is an
interval of rows.  The index holds for each row the row of the next word.  Through it,
an interval widens to the left by each word that stands before the phrase, and the
rows inside it split by each word to the right, for all phrases of a length at once.

Lengths are worked off one by one, from pairs on.  After each, the counts of all shards are
summed, and only phrases frequent in the whole corpus are extended: a longer phrase is
never more frequent than its parts.  (Summing single words first costs what it saves.)  These sums go by 64-bit hash, which can only keep a phrase
too many; the counts in the result are summed by the phrases themselves.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import flat
from encore.llm.store import stored, stored_by

#: Words that one shard holds at most, but for those of its last texts.
SHARD_WORDS = 1_000_000
#: Rows of one batch that leaves a task.
BATCH = 1 << 18
UNKNOWN = "und"
#: What bytes do in a text: belong to a word, part words, or part pieces.
_WORD, _SPACE, _BREAK = range(3)
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
INDEX_DDL = "shard bigint, lang string, n_words bigint, words array<string>, counts binary, following binary"


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and for each whether it starts a new piece."""
    symbols = _LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
    kind = _KIND[symbols]
    apart = np.ones(len(kind) + 2, np.int8)
    apart[1:-1] = kind != _WORD
    edges = np.flatnonzero(np.diff(apart))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(symbols[kind == _WORD])])
    piece = np.cumsum(kind == _BREAK, dtype=np.int32)[starts]
    return words, np.diff(piece, prepend=-1) > 0


def build_index(words: pa.Array, first: np.ndarray, depth: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words; how often each occurs, after the number of gaps between pieces,
    which count as word 0; and for every row the row of the next word.  Rows are sorted by
    ``depth`` words, enough for phrases of one word more."""
    coded = words.dictionary_encode()
    text = np.zeros(len(words) + int(first.sum()) + depth, np.int64)
    text[np.arange(len(words)) + np.cumsum(first)] = coded.indices.to_numpy() + 1
    base = len(coded.dictionary) + 1
    rank = text
    for ahead in range(1, depth):
        if ahead > 1:
            rank = np.unique(rank, return_inverse=True)[1]
        rank = rank * base + np.roll(text, -ahead)
    before = text[np.argsort(rank) - 1]
    return coded.dictionary, np.bincount(text, minlength=base), np.argsort(before, kind="stable").astype(np.int32)


def index(docs: DataFrame, depth: int, shard_words: int) -> DataFrame:
    """One row per shard of the documents (lang, text).  A task closes a shard when it has
    ``shard_words`` words of a language, and the rest at its end."""

    def row(number: int, lang: str, parts: list) -> pa.RecordBatch:
        words = pa.concat_arrays([w for w, _ in parts])
        distinct, counts, following = build_index(words, np.concatenate([f for _, f in parts]), depth)
        names = pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct.cast(pa.string()))
        columns = [pa.array([number]), pa.array([lang]), pa.array([len(words)]), names, pa.array([counts.tobytes()]), pa.array([following.tobytes()])]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "lang", "n_words", "words", "counts", "following"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        numbers = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in flat.text_batches(batches, 1):
            langs = batch.column(0)
            for lang in pc.unique(langs).to_pylist():
                words, first = split_words(batch.column(1).filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist())
                if len(words):
                    held.setdefault(lang, []).append((words, first))
                    if sum(len(w) for w, _ in held[lang]) >= shard_words:
                        yield row(next(numbers), lang, held.pop(lang))
                        pa.default_memory_pool().release_unused()
        for lang, parts in held.items():
            yield row(next(numbers), lang, parts)

    return docs.mapInArrow(run, INDEX_DDL)


class Shard:
    """A shard's index, with the intervals of its phrases of one length."""

    def __init__(self, counts: bytes, following: bytes):
        sizes = np.frombuffer(counts, np.int64)
        self.following = np.frombuffer(following, np.int32)
        self.word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        #: Per row, the first row of its phrase's interval, and whether the phrase can go on.
        self.interval = self._starts(self.word)
        self.alive = self.word > 0

    @staticmethod
    def _starts(*values: np.ndarray) -> np.ndarray:
        new = np.zeros(len(values[0]), bool)
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        return np.maximum.accumulate(np.where(new, np.arange(len(new), dtype=np.int32), np.int32(0)))

    def keep(self, places: np.ndarray) -> None:
        """Go on with the intervals that start at these rows only."""
        kept = np.zeros(len(self.word), bool)
        kept[places] = True
        self.alive &= kept[self.interval]

    def extend(self) -> None:
        """Phrases of one word more, whose first and last parts can both go on."""
        self.alive = self.alive & self.alive[self.following]
        self.interval = self._starts(self.word, self.interval[self.following])

    def lengths(self, frequent: Sequence[np.ndarray]) -> Iterator[int]:
        """Stop at each length of phrases: single words, pairs and longer ones whose frequent
        intervals are known, and one more."""
        yield 1
        self.extend()
        for length, places in enumerate(frequent, 2):
            self.keep(places)
            yield length
            self.extend()
        yield len(frequent) + 2

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The intervals that can go on, their sizes, and their words by place in the phrase."""
        rows = np.arange(len(self.interval), dtype=np.int32)
        starts = rows[self.interval == rows]
        sizes = np.diff(np.append(starts, np.int32(len(rows))))
        alive = self.alive[starts]
        row = starts[alive]
        words = []
        for _ in range(length):
            words.append(self.word[row] - 1)
            row = self.following[row]
        return starts[alive], sizes[alive], words


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, pa.Array, Shard, list[np.ndarray]]]:
    """Shards with their words and frequent intervals; the columns are those of _known."""
    for batch in batches:
        for number, lang, names, counts, following, *frequent in zip(*batch.columns):
            pa.default_memory_pool().release_unused()
            places = [np.zeros(0, np.int32) if f.values is None else f.values.to_numpy() for f in frequent]
            yield number.as_py(), lang.as_py(), names.values, Shard(counts.as_py(), following.as_py()), places


def _known(shards: DataFrame, frequent: Sequence[DataFrame]) -> DataFrame:
    """Shards with their frequent intervals of every length counted so far.  The hint makes the
    short lists of intervals come to the large indexes, which stay where they are."""
    for length, found in enumerate(frequent, 2):
        shards = shards.join(found.withColumnRenamed("places", f"places_{length}").hint("shuffle_hash"), "shard", "left")
    return shards.select("shard", "lang", "words", "counts", "following", *[f"places_{n}" for n in range(2, len(frequent) + 2)])


def _hashes(lang: str, names: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(names.buffers()[1], np.int32)[names.offset : names.offset + len(names) + 1]
    symbols = np.frombuffer(names.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    own = np.frombuffer(lang.encode(), np.uint8)
    return flat.span_hashes(symbols, offsets[:-1] - offsets[0], offsets[1:] - offsets[0]) ^ flat.span_hashes(own, np.array([0]), np.array([len(own)]))


def frequent_places(shards: DataFrame, frequent: Sequence[DataFrame], least: int) -> DataFrame:
    """Per shard, the intervals of pairs, or of phrases one word longer than those known, that
    occur ``least`` times or more in the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, lang, names, shard, places in _opened(batches):
            *_, length = shard.lengths(places)
            starts, sizes, words = shard.phrases(length)
            hashes, total = _hashes(lang, names), np.zeros(len(starts), np.uint64)
            for word in words:
                total = flat.mix(total + hashes[word])
            for at in range(0, len(starts), BATCH):
                part = slice(at, at + BATCH)
                n = len(starts[part])
                columns = [pa.array(total[part].view(np.int64)), pa.array(np.full(n, number)), pa.array(starts[part].astype(np.int32)), pa.array(sizes[part].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["phrase", "shard", "place", "n"])

    counted = _known(shards, frequent).mapInArrow(run, "phrase bigint, shard bigint, place int, n int")
    total = F.sum("n").over(Window.partitionBy("phrase"))
    return counted.withColumn("total", total).where(F.col("total") >= least).groupBy("shard").agg(F.collect_list("place").alias("places"))


def count_phrases(shards: DataFrame, frequent: Sequence[DataFrame], least: int) -> DataFrame:
    """lang, size (in words), phrase and n of every phrase that occurs ``least`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lang, names, shard, places in _opened(batches):
            for length in shard.lengths(places):
                starts, sizes, words = shard.phrases(length)
                for at in range(0, len(starts), BATCH):
                    part = slice(at, at + BATCH)
                    n = len(starts[part])
                    texts = pc.binary_join_element_wise(*[names.take(pa.array(w[part])) for w in words], " ")
                    columns = [pa.array([lang] * n, pa.string()), pa.array(np.full(n, length, np.int32)), texts, pa.array(sizes[part].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "n"])

    counted = _known(shards, frequent).mapInArrow(run, "lang string, size int, phrase string, n bigint")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, contained: int = 80, top: int = 2000, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """The ``top`` collocations of each language in documents (lang, text).

    Text is lower-cased in A-Z, cut into pieces at sentence marks and line ends, and the
    pieces into words at spaces and tabs.  Phrases are 2 to ``longest`` words of one piece
    that occur ``least`` times or more.  A phrase cut in two scores 2,000,000 times its count
    over the sum of its parts' counts, rounded down; its lowest-scoring cut counts, the first
    if cuts tie.  Phrases that mostly (``contained`` percent) occur inside one longer phrase
    are left out.

    Returns lang, rank, phrase, a (its count), l and r (those of the parts), n (all words of
    the language) and score.  Null texts are empty, null languages count as "und", repeated
    documents count again, and without frequent phrases there are no rows."""
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    texts = docs.select(lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = stored_by(index(texts, longest - 1, shard_words), "phrase-index", "shard")
    frequent: list[DataFrame] = []
    for _ in range(2, longest):
        frequent.append(stored(frequent_places(shards, frequent, least), "frequent-places"))
    counts = stored(count_phrases(shards, frequent, least), "phrase-counts")

    phrases = counts.where("size > 1")
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    inside = counts.where("size > 2").select("lang", F.explode(ends).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = phrases.join(inside, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {contained} * n")
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    for side, part in (("l", "substring_index(phrase, ' ', k)"), ("r", "substring_index(phrase, ' ', k - size)")):
        known = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias(side))
        cuts = cuts.withColumn("part", F.expr(part)).join(known, ["lang", "part"]).drop("part")
    # Decimals: the product can pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("cast(2000000 * cast(a as decimal(28, 0)) as decimal(38, 0)) div cast(l + r as decimal(38, 0))"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top)
    words = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
