"""Fuzzy fingerprints that stay similar when a text is edited.

A digest counts the text's byte triplets in hashed buckets, writes for each
bucket which quartile of all buckets its count falls in, and adds the length on a
logarithmic scale.  Two digests are compared bucket by bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import flat
from encore.llm.store import stored

BUCKETS = 256
#: Offsets of the bytes that form triplets with each byte of the text.
TRIPLETS = ((1, 2), (1, 3), (2, 3))
#: Steps of the length scale for each doubling of the length, and what one step of difference costs.
LENGTH_STEPS, LENGTH_COST = 4, 2


def digests(texts: Sequence[bytes]) -> np.ndarray:
    """One row per text: the length step, then each bucket's quartile (0 to 3).
    Texts of fewer than three bytes have all buckets in quartile 0."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    for kind, (b, c) in enumerate(TRIPLETS):
        if len(data) > c:
            mixed = (data[:-c] * np.uint32(0x9E3779B1) ^ data[b : len(data) - c + b] * np.uint32(0x85EBCA77) ^ data[c:] * np.uint32(0xC2B2AE3D)) + np.uint32(kind)
            bucket = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(24)
            counts += np.bincount((row[:-c] + bucket)[left[:-c] > c], minlength=len(counts))
    counts = counts.reshape(len(texts), BUCKETS)
    ranked = np.sort(counts, axis=1)
    quartile = sum((counts > ranked[:, BUCKETS * q // 4 - 1, None]).astype(np.uint8) for q in (1, 2, 3))
    step = np.round(LENGTH_STEPS * np.log2(sizes + 1)).astype(np.uint8)
    return np.column_stack((step, quartile)) if len(texts) else np.zeros((0, BUCKETS + 1), np.uint8)


def to_text(digest: np.ndarray) -> str:
    """A digest as lower-case hex: length step, then four buckets a byte."""
    quarters = digest[1:].reshape(-1, 4)
    return bytes([digest[0], *(quarters @ np.array([64, 16, 4, 1], np.uint8))]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling with their difference, at least 0; row by row.
    A bucket that moved by three quartiles counts six, as it hardly happens by chance."""
    apart = np.abs(a.astype(np.int16) - b.astype(np.int16))
    buckets = (apart[:, 1:] + 3 * (apart[:, 1:] == 3)).sum(axis=1)
    return np.maximum(0.0, 1 - (buckets + LENGTH_COST * apart[:, 0]) / (2.0 * BUCKETS))


def _edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of another text."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _compared(ids: Sequence[int], texts: Sequence[str]) -> pa.RecordBatch:
    """Results for all texts but the last, each followed by its next one."""
    own = digests([t.encode() for t in texts])
    changed = [_edited(a, b).encode() for a, b in zip(texts, texts[1:])]
    new = digests(changed)
    columns = [
        pa.array(ids[:-1], pa.int64()),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t).hexdigest() for t in changed], pa.string()),
        pa.array([to_text(d) for d in own[:-1]], pa.string()),
        pa.array([to_text(d) for d in new], pa.string()),
        pa.array(likeness(own[:-1], new), pa.float64()),
        pa.array(likeness(own[:-1], own[1:]), pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[column.split()[0] for column in COMPARED.split(", ")])


COMPARED = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edit_stability(docs: DataFrame) -> DataFrame:
    """How well digests recognise edited texts.  Each document is compared with a
    copy whose last third comes from the next document by descending doc_id (after
    the last, the first), and with that next document.

    Null texts count as empty; a single document is followed by itself.  Documents
    are sorted by range; a range's first and last document are kept aside with their
    texts and compared across the borders afterwards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, border = [], [], []
        for batch in flat.text_batches(batches, 1):
            ids += batch.column(0).to_pylist()
            texts += [t or "" for t in batch.column(1).to_pylist()]
            border = border or [(ids[0], texts[0], False)]
            done = _compared(ids, texts)
            yield done.append_column("text", pa.nulls(len(done), pa.string())).append_column("open", pa.nulls(len(done), pa.bool_()))
            ids, texts = ids[-1:], texts[-1:]
        if border:
            border.append((ids[0], texts[0], True))
            nothing = {f.name: pa.nulls(2, f.type) for f in _compared([], []).schema}
            keys, starts, is_open = zip(*border)
            yield pa.RecordBatch.from_pydict(nothing | {"doc_id": pa.array(keys, pa.int64()), "text": pa.array(starts, pa.string()), "open": pa.array(is_open)})

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if whole := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(whole)
            rows = table.to_pydict()
            yield _compared(rows["doc_id"] + rows["doc_id"][:1], rows["text"] + rows["text"][:1]).filter(table.column("open").combine_chunks())

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    newest = F.col("doc_id").desc()
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, newest).sortWithinPartitions(newest)
    found = stored(ordered.mapInArrow(run, f"{COMPARED}, text string, open boolean"), "digests")
    borders = found.where("open is not null").select("doc_id", "text", "open").coalesce(1).sortWithinPartitions(newest, "open")
    return found.where("open is null").drop("text", "open").union(borders.mapInArrow(close, COMPARED))
