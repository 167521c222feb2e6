"""Best-fit packing of token pieces into sequences of fixed length.

Only the number of pieces of each length decides the plan, so packing needs no
more memory than one counter per length, whatever the corpus.  For the longest
open length the planner looks up which single lengths, pairs or triples of
lengths fill the gap exactly, and uses such a combination as often as the
counters allow; where none exists it takes the longest piece that fits and
looks again.  Every piece then finds its place by its rank among the pieces of
its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import bpe, flat
from encore.llm.store import stored

#: Pieces that share one counter while ranks are dealt.
RANKED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, limit: int, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's ids and then ``end_id``, cut after every ``limit`` ids: key,
    piece (from 0), start, length, ids (little-endian unsigned 32-bit).

    Null texts count as empty and give one piece of one id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = bpe.load(tokenizer)
        for batch in flat.text_batches(batches, 1):
            rows, pieces, starts, lengths, data = [], [], [], [], []
            for row, ids in enumerate(tokens.encode(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), limit)):
                    part = ids[start : start + limit]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    data.append(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(data, pa.binary())],
                names=[key, "piece", "start", "length", "ids"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


class LengthPool:
    """How many pieces of each length are still unplaced."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    def _pair(self, gap: int) -> tuple[int, ...]:
        """Two lengths that sum to the gap, the most plentiful such pair."""
        low = np.arange(1, gap // 2 + 1)
        both = np.minimum(self.counts[low], self.counts[gap - low])
        if gap % 2 == 0 and len(both):
            both[-1] = self.counts[gap // 2] // 2
        best = int(np.argmax(both)) if len(both) else 0
        return (gap - best - 1, best + 1) if len(both) and both[best] else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One to three lengths that fill the gap exactly, or nothing."""
        if self.counts[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        for third in np.flatnonzero(self.counts[: gap - 1])[::-1].tolist():
            self.counts[third] -= 1
            pair = self._pair(gap - third)
            self.counts[third] += 1
            if pair:
                return (third, *pair)
        return ()

    def fill(self, longest: int, limit: int) -> list[int]:
        """The lengths of one sequence that starts with a piece of the given length."""
        chosen, gap = [longest], limit - longest
        self.counts[longest] -= 1
        while gap:
            more = self.exact(gap)
            if not more:
                fitting = np.flatnonzero(self.counts[: gap + 1])
                if not len(fitting):
                    break
                more = (int(fitting[-1]),)
            for length in more:
                self.counts[length] -= 1
            chosen += more
            gap -= sum(more)
        np.add.at(self.counts, chosen, 1)
        return chosen


def plan(counts: np.ndarray, limit: int) -> list[tuple[int, int, int, int, int]]:
    """Places for counts[n] pieces of each length n up to ``limit``.

    Each row (length, first rank, end rank, first sequence, offset) places the
    pieces of those ranks in consecutive sequences, at that offset."""
    pool, used = LengthPool(counts.astype(np.int64)), np.zeros(limit + 1, np.int64)
    slots, sequence = [], 0
    for longest in range(limit, 0, -1):
        while pool.counts[longest]:
            chosen = pool.fill(longest, limit)
            lengths, times = np.unique(chosen, return_counts=True)
            repeat = int((pool.counts[lengths] // times).min())
            offset = 0
            for length in chosen:
                first = int(used[length])
                slots.append((length, first, first + repeat, sequence, offset))
                used[length] += repeat
                offset += length
            pool.counts[lengths] -= repeat * times
            sequence += repeat
    return slots


def pack(pieces: DataFrame, limit: int, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset to pieces whose ``length`` is 1 to ``limit``.

    ``key`` orders pieces of equal length and should identify them; all columns
    stay.  The pieces are read three times, so pass a stored table.  An empty
    table gives an empty result."""
    spark = pieces.sparkSession
    groups = 1 + pieces.count() // RANKED_TOGETHER
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    counts = np.zeros(limit + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = spark.createDataFrame(plan(counts, limit), "length bigint, _from bigint, _until bigint, _sequence bigint, offset bigint")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*key)) - 1
    ranked = grouped.withColumn("_rank", rank).join(bases, ["length", "_group"])
    place = F.col("_rank") + F.col("_base")
    return (
        ranked.withColumn("_place", place)
        .join(F.broadcast(slots), "length")
        .where("_place >= _from and _place < _until")
        .withColumn("sequence_id", F.col("_sequence") + F.col("_place") - F.col("_from"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(docs, tokenizer, limit)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), limit)
