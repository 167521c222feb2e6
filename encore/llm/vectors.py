"""Nearest neighbours by randomly rotated one-bit codes.

Each vector, relative to a common centre, is rotated at random and keeps one
bit per dimension, its length, and how well the bits match its direction.  From
these an inner product with any query is estimated together with an error bound.
Only vectors that the bound cannot rule out are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.store import stored

#: Standard errors that the bound allows for.
CONFIDENCE = 4.0
#: Vectors whose mean is the centre, queries of one pass, and vectors or pairs compared at once.
CENTRE_SAMPLE, QUERY_BLOCK, AT_ONCE = 10_000, 2048, 1 << 16


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or zero and has only finite components."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def one_each(vectors: DataFrame, size: int, key: str, vector: str) -> DataFrame:
    """Each key once, with its vector of ``size`` dimensions as ``vector``; the least if it has several."""
    return vectors.where(F.size(vector) == size).groupBy(key).agg(F.min(F.col(vector).cast("array<double>")).alias("vector"))


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits, lengths, and the cosine between each direction and its bits."""
    turned = (vectors - centre) @ turn
    length = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, match, 1.0)


def index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Encode the usable vector of every key; the table, the centre and the rotation.

    The dimension is the most common length of usable vectors, the larger of equally
    common ones; vectors of other lengths take no part."""
    vectors = usable(vectors, vector).select(key, F.col(vector).cast("array<double>").alias("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 1
    sample = [r["vector"] for r in vectors.where(F.size("vector") == size).orderBy(F.xxhash64(key)).limit(CENTRE_SAMPLE).collect()]
    centre = np.mean(sample, axis=0) if sample else np.zeros(1)
    turn = rotation(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, length, match = encode(rows_of(batch.column(1)), centre, turn)
                columns = [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(match)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "vector", "code", "length", "match"])

    return stored(one_each(vectors, size, key, "vector").mapInArrow(run, f"`{key}` bigint, vector array<double>, code binary, length double, match double"), "vector-codes"), centre, turn


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Search:
    """The k nearest rows so far of each query; ties go to the smaller key."""

    def __init__(self, keys: np.ndarray, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray, k: int):
        self.keys, self.queries, self.k = keys, queries, k
        turned = (queries - centre) @ turn
        self.length = np.linalg.norm(turned, axis=1)
        self.direction = (turned / np.maximum(self.length, 1e-300)[:, None]).astype(np.float32)
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.reach = np.full(len(keys), np.inf)

    def add(self, keys: np.ndarray, vectors: np.ndarray, codes: np.ndarray, length: np.ndarray, match: np.ndarray) -> None:
        """Compare exactly the rows that may be among the k nearest of a query."""
        size = vectors.shape[1]
        signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
        cosine = self.direction @ signs.T / (np.sqrt(size) * match)
        error = CONFIDENCE * np.sqrt(np.maximum(1 - match**2, 0) / match**2 / max(size - 1, 1)) + 1e-6
        both = 2 * self.length[:, None] * length
        squared = self.length[:, None] ** 2 + length**2 - both * cosine
        low, high = squared - both * error, squared + both * error
        if len(keys) > self.k:  # one more than k, as one row may be the query itself
            self.reach = np.minimum(self.reach, np.partition(high, self.k, axis=1)[:, self.k])
        query, row = np.nonzero(low <= self.reach[:, None] + 1e-9)
        away = np.empty(len(query))
        for start in range(0, len(query), AT_ONCE):
            part = slice(start, start + AT_ONCE)
            away[part] = np.sqrt(((self.queries[query[part]] - vectors[row[part]]) ** 2).sum(axis=1))
        other = self.keys[query] != keys[row]
        query, key, away = (np.concatenate(x) for x in zip(self.best, (query[other], keys[row[other]], away[other])))
        order = np.lexsort((key, away, query))
        query, key, away = query[order], key[order], away[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.best = tuple(x[place < self.k] for x in (query, key, away))
        last = place == self.k - 1
        self.reach[query[last]] = np.minimum(self.reach[query[last]], away[last] ** 2)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), the key and Euclidean distance (score) of the k rows of
    ``vectors`` nearest to each row of ``queries``, never the query's own key.

    Queries go out in blocks of about QUERY_BLOCK vectors, each compared with the
    whole index in one pass.  Unusable vectors take no part, and repeated keys count once."""
    coded, centre, turn = index(vectors, key, vector)
    asked = one_each(usable(queries, vector), len(centre), key, vector)
    blocks = -(-asked.count() // QUERY_BLOCK)
    schema = f"query_id bigint, `{key}` bigint, score double"
    found = None
    for block in range(max(1, blocks)):
        rows = asked.where(F.pmod(F.xxhash64(key), F.lit(max(1, blocks))) == block).collect()
        ids = np.array([r[key] for r in rows], np.int64)
        points = np.array([r["vector"] for r in rows]).reshape(len(rows), len(centre))

        def run(batches: Iterator[pa.RecordBatch], ids=ids, points=points) -> Iterator[pa.RecordBatch]:
            search = Search(ids, points, centre, turn, k)
            step = max(256, 2 * AT_ONCE * 16 // max(1, len(ids)))
            for batch in batches:
                for part in (batch.slice(i, step) for i in range(0, batch.num_rows if len(ids) else 0, step)):
                    code = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(part.num_rows, -1)
                    search.add(part.column(0).to_numpy(), rows_of(part.column(1)), code, part.column(3).to_numpy(), part.column(4).to_numpy())
            query, near, away = search.best
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(near), pa.array(away)], names=["query_id", key, "score"])

        best = stored(top(coded.mapInArrow(run, schema), k, key), "neighbours")
        found = best if found is None else found.union(best)
    return found


def top(found: DataFrame, k: int, key: str) -> DataFrame:
    """The k nearest of each query, ranked."""
    order = Window.partitionBy("query_id").orderBy("score", key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
