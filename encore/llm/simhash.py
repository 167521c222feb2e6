"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; each is the majority vote of that bit over the
XXH64 hashes of the text's word shingles.  Distinct fingerprints are dealt to
shards so that any two within the radius meet in at least one: of radius + 2
blocks of bits, two stay equal.  Every shard holds a BK-tree, whose children are
keyed by their Hamming distance to the parent, and a search follows only the
edges that can lead to a fingerprint within the radius.  Shards travel by
shuffle, so no table of fingerprints is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm import flat
from encore.llm.components import components
from encore.llm.store import stored

BITS = 64
SEED = 42
#: Pairs of a fingerprint and a tree node that a search holds at once.
FRONTIER = 1 << 21


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text: A-Z lower-cased, words between white space,
    shingles joined by spaces.  A text of fewer words is one shingle, a text
    without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0] + [e + 1 for e in ends[:-1]]
    spans = zip(starts, ends[shingle - 1 :]) if len(words) > shingle else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(hashes[part : part + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the fingerprint of every text, as a signed 64-bit number.
    Null texts count as empty; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, 1):
            found = [fingerprint(t or b"", shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint bigint")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKForest:
    """One BK-tree per shard, built and searched level by level.

    ``shard`` is ascending; a tree's root is the shard's first value."""

    def __init__(self, shard: np.ndarray, values: np.ndarray):
        self.values = values
        self._begins = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1))
        self._sizes = np.diff(self._begins, append=len(shard))
        self.root = np.repeat(self._begins, self._sizes)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = np.flatnonzero(self.root != np.arange(len(shard)))
        node = self.root[waiting]
        while len(waiting):
            edge = node * (BITS + 1) + distance(values[waiting], values[node])
            edges, first, which = np.unique(edge, return_index=True, return_inverse=True)
            children = waiting[first]
            self._levels.append((edges, children))
            deeper = np.ones(len(waiting), bool)
            deeper[first] = False
            waiting, node = waiting[deeper], children[which[deeper]]

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and an earlier value of its shard within the radius."""
        node = self.root[queries]
        for edges, children in [*self._levels, (np.zeros(0, np.int64),) * 2]:
            away = distance(self.values[queries], self.values[node])
            found = (away <= radius) & (node < queries)
            yield queries[found], node[found]
            low = np.searchsorted(edges, node * (BITS + 1) + np.maximum(away - radius, 0))
            high = np.searchsorted(edges, node * (BITS + 1) + np.minimum(away + radius, BITS), side="right")
            count = high - low
            offsets = np.cumsum(count) - count
            queries = np.repeat(queries, count)
            node = children[np.repeat(low - offsets, count) + np.arange(len(queries))]
            if not len(queries):
                return

    def groups(self, radius: int) -> np.ndarray:
        """For each value the first value of its shard that links of at most the radius reach."""
        label = np.arange(len(self.values))
        work = np.cumsum(np.repeat(self._sizes, self._sizes))
        cuts = np.searchsorted(work, np.arange(FRONTIER, work[-1] + FRONTIER, FRONTIER))
        for queries in np.split(np.arange(len(self.values)), np.unique(cuts)):
            for a, b in self.near(queries, radius):
                while len(a):
                    a, b = label[a], label[b]
                    apart = a != b
                    a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
                    np.minimum.at(label, a, b)
                    while (label[label] != label).any():
                        label = label[label]
        return label


def _shards(value: Column, radius: int) -> Column:
    """The shards of a fingerprint: two of radius + 2 blocks of its bits, and which two."""
    count = radius + 2
    edges = [BITS * i // count for i in range(count + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(count)]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    return F.array(*[F.xxhash64(value.bitwiseAND(F.lit(signed(masks[i] | masks[j])).cast("bigint")), F.lit(n)) for n, (i, j) in enumerate(combinations(range(count), 2))])


def links(values: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, fingerprint)
    that connect all those within the radius; at most one link leaves each
    fingerprint in each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if whole := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(whole)
            shard, ids, value = (table.column(i).to_numpy() for i in range(3))
            order = np.lexsort((ids, shard))
            shard, ids, value = shard[order], ids[order], value[order].view(np.uint64)
            label = BKForest(np.cumsum(np.diff(shard, prepend=shard[0]) != 0), value).groups(radius)
            linked = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])

    shards = values.select(F.explode(_shards(F.col("fingerprint"), radius)).alias("shard"), "id", "fingerprint")
    return shards.repartition("shard").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, fingerprint (signed 64-bit) and component_id for every document: the
    smallest key that it reaches over links of at most ``radius`` differing bits.

    Fingerprints are linked, not keys, so documents whose key is null take part;
    component_id is null only if no document of the group has a key."""
    marks = stored(fingerprints(docs, shingle, key, text), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min(key).alias("id"))
    reached = components(links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), radius))
    grouped = distinct.join(reached, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("group"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("id").alias("component_id")), "group").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(key, "fingerprint", "component_id")
