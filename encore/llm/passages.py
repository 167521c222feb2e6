"""Removal of passages that an earlier document already holds.

A passage repeats if a window of consecutive words also starts in a document with
a smaller key.  The work narrows down in steps, so only documents that share text
are read again:

1. every window is represented by one phrase, the one with the lowest hash among its
   phrases, so documents that share a window share a phrase;
2. in documents with a shared phrase, windows are counted by hash, which confirms
   the recurring ones and names the first document of each; consecutive ones form
   passages of that document;
3. passages are dealt to shards by phrase, and each phrase has one shard.  A shard compiles
   tiles of its passages, one of which lies in every window, into an Aho-Corasick automaton
   and streams the stretches of all documents that hold one of its phrases.  The windows
   around each hit are compared with its own.

A window goes to one shard only, so a phrase that very many documents hold costs no more per
document than a rare one.  A shard with too many passages is parted by the windows' hashes;
one with many documents is copied, and its documents are dealt to the copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import flat
from encore.llm.store import stored

WINDOW = 50
#: Words of the phrases that represent windows, and of the automata's tiles.
PHRASE, TILE = 20, 25
#: Words of the passages that one automaton takes on average, phrases of passages that it
#: takes at most, and documents that one copy of it reads.
SHARD_WORDS, SHARD_PHRASES, SHARD_DOCUMENTS = 400_000, 50_000, 5_000


def _window_starts(text: np.ndarray) -> np.ndarray:
    """Where windows begin that lie within one text, from the text of each word."""
    count = max(len(text) - WINDOW + 1, 0)
    return np.flatnonzero(text[:count] == text[len(text) - count :])


class Words:
    """The words of many texts: spans, hashes, and the windows within each text."""

    def __init__(self, texts: Sequence[bytes]):
        self.starts, self.ends, self.hashes, self.first, self.joined = flat.words(texts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.window = _window_starts(self.text)

    def phrases(self) -> np.ndarray:
        """The phrase that represents each window."""
        if not len(self.window):
            return np.zeros(0, np.int64)
        lowest = flat.sliding(flat.gram_hashes(self.hashes, PHRASE), WINDOW - PHRASE + 1)
        return lowest[self.window].view(np.int64)

    def edges(self) -> np.ndarray:
        """Where each text's windows begin among all windows, and their number."""
        return np.searchsorted(self.text[self.window], np.arange(len(self.first)))

    def distinct_phrases(self) -> list[np.ndarray]:
        """The distinct phrases of each text."""
        phrases, text = self.phrases(), self.text[self.window]
        new = np.ones(len(phrases), bool)
        new[1:] = (phrases[1:] != phrases[:-1]) | (text[1:] != text[:-1])
        phrases, text = phrases[new], text[new]
        return [np.unique(p) for p in np.split(phrases, np.searchsorted(text, np.arange(1, len(self.first) - 1)))]

    def kept(self, i: int, removed: np.ndarray | None = None) -> str:
        """SHA-256 of text i's remaining words, joined by spaces."""
        span = range(self.first[i], self.first[i + 1])
        words = [self.joined[self.starts[w] : self.ends[w]] for w in (span if removed is None else np.array(span)[~removed])]
        return hashlib.sha256(b" ".join(words)).hexdigest()


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def _lists(values: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def survey(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, the digest of all words, and the distinct phrases of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, 1):
            texts = _texts(batch, 1)
            words = Words(texts)
            whole = [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts]
            columns = [batch.column(0), pa.array(np.diff(words.first)), pa.array(whole, pa.string()), _lists(words.distinct_phrases())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "all_sha256", "phrases"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_words bigint, all_sha256 string, phrases array<bigint>")


def recurring_windows(candidates: DataFrame) -> DataFrame:
    """doc_id and start of the first occurrence of each window that several documents
    hold, from candidates (doc_id, text, phrases: those shared with others)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, 1):
            words = Words(_texts(batch, 1))
            phrases, text = words.phrases(), words.text[words.window]
            shared = batch.column(2).to_pylist()
            edges = np.searchsorted(text, np.arange(len(shared) + 1))
            mask = np.concatenate([np.zeros(0, bool), *[np.isin(phrases[a:b], s) for a, b, s in zip(edges, edges[1:], shared)]])
            found = words.window[mask]
            if len(found):
                windows = flat.gram_hashes(words.hashes, WINDOW)[found].view(np.int64)
                starts = (found - words.first[text[mask]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(windows), batch.column(0).take(pa.array(text[mask])), pa.array(starts)], names=["window", "doc_id", "start"])

    windows = candidates.select("doc_id", "text", "phrases").mapInArrow(run, "window bigint, doc_id bigint, start int")
    found = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("at"), F.max("doc_id").alias("last"))
    return found.where("at.doc_id < last").select("at.*")


def passages(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Runs of consecutive recurring windows (doc_id, start): doc_id, start and n_windows
    of each run, and the phrases that represent its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, 1):
            words = Words(_texts(batch, 1))
            phrases, edges = words.phrases(), words.edges()
            rows = []
            for i, starts in enumerate(batch.column(2).to_pylist()):
                starts = np.sort(starts)
                apart = (np.diff(starts) > 1) | (np.diff(starts // SHARD_WORDS) > 0)
                for part in np.split(starts, np.flatnonzero(apart) + 1):
                    rows.append((i, part[0], len(part), np.unique(phrases[edges[i] + part[0] :][: len(part)])))
            row, start, size, found = zip(*rows) if rows else ((),) * 4
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(size, pa.int64()), _lists(found)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_windows", "phrases"])

    starts = windows.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    rows = candidates.select("doc_id", "text").join(starts, "doc_id")
    return rows.mapInArrow(run, "doc_id bigint, start bigint, n_windows bigint, phrases array<bigint>")


def _letters(hashes: np.ndarray) -> str:
    """One character per word, so automata work on words; hits are checked by hash."""
    return (np.uint32(0x10000) + (hashes & np.uint64(0xFFFFF)).astype(np.uint32)).tobytes().decode("utf-32-le")


class PassageFinder:
    """An automaton over the tiles of passages, given as word hashes with their documents' keys."""

    def __init__(self, keys: Sequence[int], passages: Sequence[np.ndarray]):
        first = np.cumsum([0, *(len(p) for p in passages)])
        hashes = np.concatenate([np.zeros(0, np.uint64), *passages])
        text = np.repeat(np.arange(len(passages)), np.diff(first))
        starts = _window_starts(text)
        windows = flat.gram_hashes(hashes, WINDOW)[starts]
        keys = np.array(keys, np.int64)[text[starts]]
        # Passages may share windows; the smallest key of each comes first, where lookups land.
        order = np.lexsort((keys, windows))
        self._windows, self._keys = windows[order], keys[order]
        self._automaton = ahocorasick.Automaton()
        letters = _letters(hashes)
        for begin, end in zip(first, first[1:]):
            for start in range(begin, end - TILE + 1, TILE):
                self._automaton.add_word(letters[start : start + TILE], True)
        self._automaton.make_automaton()

    def spans(self, key: int, words: np.ndarray) -> np.ndarray:
        """Word spans (start, end, start, end, ...) that passages of smaller keys hold.
        The automaton finds tiles; the windows around them are compared by hash, so
        passages that have a tile in common cost no more than one."""
        count = len(words) - WINDOW + 1
        if count <= 0 or not len(self._windows):
            return np.zeros(0, np.int64)
        ends = np.array([end for end, _ in self._automaton.iter(_letters(words))], np.int64) + 1
        near = np.zeros(len(words) + 1, np.int64)
        np.add.at(near, np.maximum(ends - WINDOW, 0), 1)
        np.add.at(near, ends - TILE + 1, -1)
        starts = np.flatnonzero(np.cumsum(near)[:count])
        windows = flat.gram_hashes(words, WINDOW)[starts]
        at = np.minimum(np.searchsorted(self._windows, windows), len(self._windows) - 1)
        starts = starts[(self._windows[at] == windows) & (self._keys[at] < key)]
        first = np.flatnonzero(np.diff(starts, prepend=-2) > 1)
        last = np.append(first[1:], len(starts)) - 1
        return np.column_stack((starts[first], starts[last] + WINDOW)).ravel() if len(starts) else starts


def _stretches(documents: DataFrame) -> DataFrame:
    """The stretches of documents that shards read.  ``documents`` has doc_id, text, wanted
    (phrases, each with its shard, the shard's parts and copies) and own (start and
    n_windows of the document's own passages).  Returns shard, part, copies, doc_id, own
    (whether it is such a passage), text and start (in words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, 1):
            words = Words(_texts(batch, 1))
            phrases, edges = words.phrases(), words.edges()
            windows = flat.gram_hashes(words.hashes, WINDOW)
            phrase, shard, parts, copies = (batch.column(2).flatten().field(n).to_numpy(zero_copy_only=False) for n in range(4))
            sizes = np.cumsum([0, *(len(w) for w in batch.column(2))])
            rows = []
            for i, passages in enumerate(batch.column(3).to_pylist()):
                order = sizes[i] + np.argsort(phrase[sizes[i] : sizes[i + 1]])
                held = phrases[edges[i] : edges[i + 1]]
                at = order[np.minimum(np.searchsorted(phrase[order], held), len(order) - 1)]
                own = np.zeros(len(held) + 1, np.int8)
                for passage in passages or ():
                    own[min(passage["start"], len(held))] += 1
                    own[min(passage["start"] + passage["n_windows"], len(held))] -= 1
                own = np.cumsum(own)[:-1]
                hit = np.flatnonzero(phrase[at] == held)
                at, own, starts = at[hit], own[hit], words.window[edges[i] : edges[i + 1]][hit]
                part = (windows[starts] % parts[at].astype(np.uint64)).astype(np.int64)
                order = np.lexsort((starts, part, shard[at], own))
                at, own, starts, part = at[order], own[order], starts[order], part[order]
                new = (np.diff(starts) > TILE) | (np.diff(own) != 0) | (np.diff(part) != 0) | (np.diff(shard[at]) != 0)
                first = np.flatnonzero(np.concatenate(([len(starts) > 0], new)))
                for a, b in zip(first, [*first[1:], len(starts)]):
                    cut = words.joined[words.starts[starts[a]] : words.ends[starts[b - 1] + WINDOW - 1]]
                    rows.append((shard[at[a]], part[a], copies[at[a]], i, bool(own[a]), cut, starts[a] - words.first[i]))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((),) * 7, (*[pa.int64()] * 4, pa.bool_(), pa.binary(), pa.int64()))]
            columns[3] = batch.column(0).take(columns[3])
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "part", "copies", "doc_id", "own", "text", "start"])

    schema = "shard bigint, part bigint, copies bigint, doc_id bigint, own boolean, text binary, start bigint"
    return documents.select("doc_id", "text", "wanted", "own").mapInArrow(run, schema)


def _located(rows: DataFrame) -> DataFrame:
    """Run each shard's automaton over its stretches.  ``rows`` (shard, doc_id, own, text,
    start) are sorted so that a shard's passages come before the stretches of documents.
    Of the passages only the words' hashes are kept, not the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, held, finder = None, [], [], None
        for batch in flat.text_batches(batches, 3):
            hashes, first = flat.words(_texts(batch, 3))[2:4]
            found_in, spans = [], []
            for i, (at, key, own, start) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 2, 4)))):
                if at != shard:
                    shard, keys, held, finder = at, [], [], None
                words = hashes[first[i] : first[i + 1]]
                if own:
                    keys.append(key)
                    held.append(words.copy())
                    continue
                finder = finder or PassageFinder(keys, held)
                more = finder.spans(key, words)
                if len(more):
                    found_in.append(key)
                    spans.append(more + start)
            yield pa.RecordBatch.from_arrays([pa.array(found_in, pa.int64()), _lists(spans)], names=["doc_id", "spans"])

    return rows.mapInArrow(run, "doc_id bigint, spans array<bigint>")


def deal(links: DataFrame, found: DataFrame) -> DataFrame:
    """Give each phrase of the passages ``found`` one shard, that of the first passage with
    it, so neighbouring phrases mostly stay together.  Returns one row per document and
    phrase (``links``) that a shard reads: doc_id, phrase, shard, parts, copies."""
    shards = 1 + (found.agg(F.sum("n_windows")).first()[0] or 0) // SHARD_WORDS
    home = F.xxhash64("doc_id", F.floor(F.col("start") / SHARD_WORDS))
    homes = found.select(F.explode("phrases").alias("phrase"), home.alias("home")).groupBy("phrase").agg(F.min("home").alias("home"), F.count("*").alias("held"))
    homes = homes.select("phrase", F.pmod("home", F.lit(shards)).alias("shard"), "held")
    parts = homes.groupBy("shard").agg((1 + F.floor(F.sum("held") / SHARD_PHRASES)).alias("parts"))
    wanted = links.join(homes.select("phrase", "shard"), "phrase")
    readers = wanted.groupBy("shard").agg(F.approx_count_distinct("doc_id").alias("readers"))
    plan = parts.join(readers, "shard").select("shard", "parts", (1 + F.floor(F.col("readers") / F.col("parts") / SHARD_DOCUMENTS)).alias("copies"))
    return wanted.join(plan, "shard").select("doc_id", "phrase", "shard", "parts", "copies")


def repeated_spans(docs: DataFrame, surveyed: DataFrame) -> DataFrame:
    """doc_id and spans (start, end, start, end, ...: words) that earlier documents hold."""
    phrases = surveyed.select("doc_id", F.explode("phrases").alias("phrase"))
    shared = phrases.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("phrase")
    links = stored(phrases.join(shared, "phrase"), "shared-phrases")
    candidates = stored(docs.select("doc_id", "text").join(links.groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases")), "doc_id"), "sharing-documents")
    found = stored(passages(candidates, recurring_windows(candidates)), "passages")
    wanted = deal(links, found).groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "shard", "parts", "copies")).alias("wanted"))
    own = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_windows")).alias("own"))
    stretches = _stretches(candidates.select("doc_id", "text").join(wanted.join(own, "doc_id", "left"), "doc_id"))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)
    copy = F.explode(F.when(F.col("own"), every).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), "copies"))))
    dealt = stretches.withColumn("copy", copy).select(F.xxhash64("shard", "part", "copy").alias("shard"), "doc_id", "own", "text", "start")
    rows = dealt.repartition("shard").sortWithinPartitions("shard", F.col("own").desc())
    return _located(rows).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _removed(n_words: int, spans: Sequence[int]) -> np.ndarray:
    removed = np.zeros(n_words, bool)
    for start, end in zip(spans[::2], spans[1::2]):
        removed[start:end] = True
    return removed


def count_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the digest of the words that stay, for every
    document (doc_id, text).  Null texts have no words.  A repeated row stays, with the
    same counts: rows of equal doc_id remove nothing from one another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, 1):
            words = Words(_texts(batch, 1))
            masks = [_removed(n, s) for n, s in zip(np.diff(words.first), batch.column(2).to_pylist())]
            columns = [batch.column(0), pa.array([int(m.sum()) for m in masks], pa.int64()), pa.array([words.kept(i, m) for i, m in enumerate(masks)], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_removed", "kept_sha256"])

    surveyed = stored(survey(docs), "phrases")
    spans = repeated_spans(docs, surveyed)
    changed = docs.select("doc_id", "text").join(spans, "doc_id").mapInArrow(run, "doc_id bigint, n_removed bigint, kept_sha256 string").dropDuplicates(["doc_id"])
    return surveyed.select("doc_id", "n_words", "all_sha256").join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts.  Texts without
    such passages stay as they are; in others the white space between the remaining
    words stays too.  Documents left without words are dropped."""
    columns = docs.columns
    at = columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.text_batches(batches, at):
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column(len(columns)).to_pylist()):
                if spans:
                    words = Words([texts[i].encode()])
                    gone = np.zeros(len(words.joined) + 1, bool)
                    for start, end in zip(spans[::2], spans[1::2]):
                        last = words.starts[end] if end < len(words.starts) else len(words.joined)
                        gone[words.starts[start] : last] = True
                    texts[i] = np.frombuffer(words.joined, np.uint8)[~gone[:-1]].tobytes().decode()
            kept = list(batch.columns[:-1])
            kept[at] = pa.array(texts, pa.string())
            whole = pa.array([s is None or bool(t.split()) for t, s in zip(texts, batch.column(len(columns)).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(kept, names=columns).filter(whole)

    own = docs.select("doc_id", F.col(text).alias("text"))
    spans = stored(repeated_spans(own, stored(survey(own), "phrases")), "repeated-spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    spans = spans.withColumnRenamed("spans", "_repeated_spans")  # no name that documents may have
    return docs.join(spans, "doc_id", "left").select(*columns, "_repeated_spans").mapInArrow(run, schema)
