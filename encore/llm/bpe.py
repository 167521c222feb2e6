"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The file (the ``tokenizers`` library's JSON format) must describe a lower-casing
byte-level BPE whose words end in a suffix.  Texts are cut into words on flat
code-point arrays, each distinct word is encoded once per worker, and words not
met before are merged together: their symbols lie in one flat array, every
round finds each word's lowest-rank pair by binary search over the sorted pair
keys, and merges it in all words at once.

Null texts count as empty.  Encoding equals the library's
``encode(text, add_special_tokens=False)``, decoding its
``decode(ids, skip_special_tokens=False)``.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm import flat

#: What follows an apostrophe in the contractions that are words of their own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Distinct words that a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000
_NO_PAIR = np.int32(2**31 - 1)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable in Latin-1, else the next free one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class WordBpe:
    """The encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = [""] * (1 + max(*vocabulary.values(), *self.special.values()))
        for token, i in (vocabulary | self.special).items():
            self.tokens[i] = token
        symbols = _byte_symbols()
        self._inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self._last = np.array([vocabulary[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks, self._merged = keys[order], order.astype(np.int32), merged
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._begin, self._count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._ids, self._used = np.zeros(1 << 18, np.uint32), 0

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_PAIR)

    def merge_words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as UTF-8 bytes in one flat array; (ids, ids per word)."""
        ends = np.cumsum(sizes)
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        word = np.repeat(np.arange(len(sizes)), sizes)
        ranks = np.full(len(symbols), _NO_PAIR, np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self._pair_ranks(symbols[inside], symbols[inside + 1])
        done_words, done_symbols = [], []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, first)
            lengths = np.diff(first, append=len(symbols))
            open_ = np.repeat(lowest != _NO_PAIR, lengths)
            if not open_.all():
                done_words.append(word[~open_])
                done_symbols.append(symbols[~open_])
                symbols, word, ranks = symbols[open_], word[open_], ranks[open_]
                lowest, lengths = lowest[lowest != _NO_PAIR], lengths[lowest != _NO_PAIR]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            follows = np.diff(at, prepend=-2) == 1
            if follows.any():  # of overlapping pairs, such as in "aaa", every other one merges
                run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            ranks[at] = _NO_PAIR
            changed = np.concatenate((at, at[at > 0] - 1))
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _learn(self, hashes: np.ndarray, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode and remember new words; their places in the memory."""
        sizes = ends - starts
        offsets = np.cumsum(sizes) - sizes
        own = points[np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())]
        data = np.frombuffer(own.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        width = 1 + (own >= 0x80) + (own >= 0x800) + (own >= 0x10000)
        ids, counts = self.merge_words(data, np.add.reduceat(width, offsets))
        n, m = len(self._known), len(hashes)
        while n + m > len(self._begin):
            self._begin, self._count = np.resize(self._begin, 2 * len(self._begin)), np.resize(self._count, 2 * len(self._count))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * len(self._ids))
        self._count[n : n + m] = counts
        self._begin[n : n + m] = self._used + np.cumsum(counts) - counts
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._known.update(zip(hashes.tolist(), range(n, n + m)))
        return np.arange(n, n + m)

    def _word_spans(self, points: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of letters, single numbers, runs of other marks, and contractions."""
        begins = np.ones(len(points), bool)
        np.not_equal(kind[1:], kind[:-1], out=begins[1:])
        begins |= kind == flat.NUMBER
        quotes = np.flatnonzero(points[:-1] == 0x27)
        quotes = quotes[begins[quotes] & (kind[quotes + 1] == flat.LETTER)]
        if len(quotes):
            padded = np.concatenate((points, np.zeros(2, points.dtype)))
            for tail in CONTRACTIONS:
                found = quotes[np.all([padded[quotes + 1 + i] == ord(c) for i, c in enumerate(tail)], axis=0)]
                begins[found + 1] = False
                after = found + 1 + len(tail)
                begins[after[after < len(points)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(points))
        solid = kind[starts] != flat.SPACE
        return starts[solid], ends[solid]

    def _encode_chunk(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        lower, kinds = flat.characters()
        joined = "\n".join(texts)
        if not unicodedata.is_normalized("NFC", joined) or "İ" in joined:
            texts = [unicodedata.normalize("NFC", t).replace("İ", "i̇") for t in texts]
            joined = "\n".join(texts)
        raw = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        edges = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=edges[1:])
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        points = lower[raw]
        starts, ends = self._word_spans(points, kinds[raw])
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        codes, distinct = pd.factorize(flat.span_hashes(points, starts, ends))
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        known = self._known
        places = np.array([known.get(h, -1) for h in distinct.tolist()], np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            places[new] = self._learn(distinct[new], points, starts[example[new]], ends[example[new]])
        places = places[codes]
        counts = self._count[places]
        offsets = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=offsets[1:])
        ids = self._ids[np.repeat(self._begin[places] - offsets[:-1], counts) + np.arange(offsets[-1])]
        return ids, offsets[np.searchsorted(starts, edges)]

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text, in order."""
        texts = [t or "" for t in texts]
        for part in flat.chunks([len(t) for t in texts]):
            plain = [t if "<|" not in t or not self._special.search(t) else "" for t in texts[part]]
            ids, edges = self._encode_chunk(plain)
            for i, text in enumerate(texts[part]):
                yield ids[edges[i] : edges[i + 1]] if plain[i] is text else self._with_special(text)

    def _with_special(self, text: str) -> np.ndarray:
        """Encode a text that holds special tokens' strings: these become their ids."""
        parts = [np.array([self.special[p]], np.uint32) if p in self.special else self._encode_chunk([p])[0] for p in self._special.split(text)]
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings joined by spaces, as a file without a decoder asks."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The tokenizer of a file, once per worker."""
    return WordBpe(path)


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and each text's ids, as little-endian unsigned 32-bit integers in
    one binary value.  Other columns are ignored; repeated rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in flat.text_batches(batches, 1):
            ids = [i.astype("<u4").tobytes() for i in bpe.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=[key, "ids"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """The key, the ids as encode() returns them, and the text they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in flat.text_batches(batches, 1):
            texts = [bpe.decode(np.frombuffer(i or b"", "<u4")) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[key, "ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids binary, decoded string")
