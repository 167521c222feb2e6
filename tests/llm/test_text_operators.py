"""Encoding, packing, near duplicates, digests, passages and languages against
plain versions of the same rules, on odd texts: null, empty, long and repeated."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm import bpe, digests, language, packing, passages, rollups, simhash

WORDS = "the of and river stone über naïve I'm don't 12 ½ 漢字 aaaa x,y".split()


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


ODD = {0: None, 1: "", 2: " \n\t", 3: "a", 4: "'s''LL İstanbul ΣΑΣ é", 5: "<|endoftext|>x <|startoftext|>", 6: "a" * 5000, 7: prose(9000, 1), 8: prose(60, 2), 9: prose(60, 2)}


def test_encoding_equals_the_library(documents, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = bpe.decode(bpe.encode(documents(ODD), tokenizer), tokenizer).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_complete_and_tight(documents, tokenizer):
    pieces = packing.pack_documents(documents([*ODD.items(), (3, "a")]), tokenizer, 64).toPandas()
    assert sorted(set(pieces.doc_id)) == sorted(ODD)
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()][:-1] and sequence.length.sum() <= 64
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 64)


def test_pieces_hold_the_ids_of_the_library(documents, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    expected = []
    for key, text in ODD.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(key, i // 64, i, len(ids[i : i + 64]), zlib.crc32(ids[i : i + 64].tobytes())) for i in range(0, len(ids), 64)]
    pieces = packing.pack_documents(documents(ODD), tokenizer, 64).select("doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(tuple(r) for r in pieces.collect()) == expected


def test_edited_texts_end_with_the_next_document(documents):
    found = {r["doc_id"]: r for r in digests.edit_stability(documents(ODD)).collect()}
    assert sorted(found) == sorted(ODD)
    for key, text in ODD.items():
        text, following = text or "", ODD[(key - 1) % len(ODD)] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (found[key]["n_chars"], found[key]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_plan_places_every_length_once():
    counts = np.random.default_rng(3).integers(0, 40, 101)
    counts[0] = 0
    slots = packing.plan(counts, 100)
    for length in range(1, 101):
        ranks = sorted((a, b) for n, a, b, _, _ in slots if n == length)
        assert [r[0] for r in ranks] == [0, *(r[1] for r in ranks)][: len(ranks)] and (ranks[-1][1] if ranks else 0) == counts[length]


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, documents):
    found = simhash.near_duplicates(documents(ODD)).toPandas().set_index("doc_id")
    assert {k: v % 2**64 for k, v in found.fingerprint.items()} == {k: _simhash(t) for k, t in ODD.items()}
    rng = np.random.default_rng(5)
    values = {int(v ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, 3))) for v in rng.integers(0, 2**62, 40).repeat(12)}
    values = sorted(values)
    links = simhash.links(spark.createDataFrame(list(enumerate(values)), "id bigint, fingerprint bigint"), 4)
    group = {r["node"]: r["component"] for r in simhash.components(links).collect()}
    plain = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4 and plain[i] != plain[j]:
                old, new = max(plain[i], plain[j]), min(plain[i], plain[j])
                plain = [new if p == old else p for p in plain]
    assert [group.get(i, i) for i in range(len(values))] == plain


def test_digests_tell_edits_from_other_texts(documents):
    texts = {k: " ".join(random.Random(k).choices([*map(str, range(k, k + 300))], k=400)) for k in range(0, 3000, 300)}
    found = digests.edit_stability(documents(texts | {-1: None, -2: ""})).toPandas().set_index("doc_id")
    assert len(found) == len(texts) + 2 and found.fingerprint[-1] == found.fingerprint[-2] and found.near_next[-1] == 1
    assert (found.near_edited[found.index > 0] > found.near_next[found.index > 0]).all()


def _plain_repeats(texts):
    """Per document, its words and those that a window of an earlier document covers."""
    first, expected = {}, {}
    for key, text in sorted(texts.items()):
        words = (text or "").split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        for window in windows:
            first.setdefault(window, key)
        gone = {i + j for i, w in enumerate(windows) if first[w] < key for j in range(50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[key] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return expected


def _found_repeats(rows):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows.itertuples()}


def test_passages_match_a_plain_search(documents):
    shared = prose(80, 11)
    texts = ODD | {20: prose(30, 12) + " " + shared + " " + prose(70, 13), 21: shared, 22: "x " + shared.replace(" ", "\n "), 23: prose(49, 2), 24: prose(9000, 1) + " end"}
    found = passages.count_repeats(documents([*texts.items(), (21, shared)])).toPandas()
    assert len(found) == len(texts) + 1
    assert _found_repeats(found) == _plain_repeats(texts)
    kept = {r["doc_id"]: r["text"] for r in passages.remove_repeats(documents(texts)).collect()}
    assert kept[20] == texts[20] and 21 not in kept and kept[22].split() == ["x"] and kept[0] is None


def test_a_phrase_of_very_many_documents_has_one_shard(documents, monkeypatch):
    """Pairs of documents share a passage around a block of words that all hold.  The shards
    are made small, so that they are parted and copied."""
    monkeypatch.setattr(passages, "SHARD_WORDS", 500)
    monkeypatch.setattr(passages, "SHARD_PHRASES", 20)
    monkeypatch.setattr(passages, "SHARD_DOCUMENTS", 3)
    plans, deal = [], passages.deal
    monkeypatch.setattr(passages, "deal", lambda *tables: plans.append(deal(*tables)) or plans[-1])
    block = prose(30, 99)
    texts = {i: f"{prose(40, i // 2)} {block} {prose(40, 1000 + i // 2)} {prose(i % 3, i)}" for i in range(120)}
    found = passages.count_repeats(documents(texts)).toPandas()
    assert _found_repeats(found) == _plain_repeats(texts)
    dealt = plans[0].toPandas()
    assert dealt.parts.max() > 1 and dealt.copies.max() > 1
    assert not dealt.duplicated(["doc_id", "phrase"]).any()


def test_documents_made_of_the_same_passages_in_other_orders(documents):
    """Windows across the seams of passages have first documents of their own."""
    draw = random.Random(0)
    blocks = [prose(draw.choice((26, 50, 60, 120)), 200 + i).split() for i in range(12)]
    texts = {}
    for key in range(150):
        words = [w for b in draw.choices(blocks, k=draw.randint(0, 8)) for w in b[draw.randint(0, 5) : len(b) - draw.randint(0, 5)]]
        texts[key * 7 % 151] = " ".join(words)
    assert _found_repeats(passages.count_repeats(documents(texts)).toPandas()) == _plain_repeats(texts)


def test_a_passage_finder_needs_little_memory_for_each_word():
    rng = np.random.default_rng(1)
    held = [rng.integers(0, 2**64, 80, np.uint64) for _ in range(2000)]
    tracemalloc.start()
    finder = passages.PassageFinder(range(2000), held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 * 80 * 2000
    assert finder.spans(2000, np.concatenate((held[7][:20], held[9]))).tolist() == [20, 100] and not len(finder.spans(9, held[9]))


def test_languages_are_learned_from_labels(documents):
    samples = {"en": "the river and the stone of this house", "de": "der Fluss und das Haus über die Straße", "fr": "la rivière et les pierres de cette maison"}
    texts = {i: " ".join(random.Random(i).choices(samples[lang].split(), k=30)) for i, lang in enumerate([*samples] * 30)}
    langs = dict(enumerate([*samples] * 30))
    model = language.fit(documents(texts, {k: v for k, v in langs.items() if k < 60}))
    found = {r["doc_id"]: r for r in language.identify(documents(texts | {900: None, 901: "12 !?"}), model).collect()}
    assert all(found[k]["lang_pred"] == v for k, v in langs.items() if k >= 60)
    assert [(found[k]["lang_pred"], found[k]["score"]) for k in (900, 901)] == [("und", 0.0)] * 2
    nothing = language.fit(documents(texts))
    assert language.identify(documents(texts), nothing).select("lang_pred").distinct().first()[0] == "und"


def test_token_totals_follow_changes_and_ignore_repeats(spark, tmp_path, documents, tokenizer):
    counted = {r["doc_id"]: r["tokens"] for r in rollups.count_tokens(documents(ODD), tokenizer).collect()}
    schema = "source string, lang string, tokenizer string, old_tokens bigint, new_tokens bigint"
    change = lambda *rows: spark.createDataFrame([("web", None, "v1", *r) for r in rows], schema)
    store = str(tmp_path / "totals")
    inserts = change(*((None, n) for n in counted.values()))
    assert rollups.apply_batch(spark, store, "1", inserts) and not rollups.apply_batch(spark, store, "1", inserts)
    assert rollups.apply_batch(spark, store, "2", change((counted[7], None), (counted[8], 5)))
    row = rollups.totals(spark, store).first()
    assert (row["documents"], row["tokens"]) == (len(ODD) - 1, sum(counted.values()) - counted[7] - counted[8] + 5)


@pytest.mark.parametrize("operator", ["bpe", "near", "digest", "passages", "pack", "language"])
def test_empty_tables_give_empty_results(documents, tokenizer, operator):
    none = documents({})
    results = {
        "bpe": lambda: bpe.decode(bpe.encode(none, tokenizer), tokenizer),
        "near": lambda: simhash.near_duplicates(none),
        "digest": lambda: digests.edit_stability(none),
        "passages": lambda: passages.count_repeats(none),
        "pack": lambda: packing.pack_documents(none, tokenizer),
        "language": lambda: language.identify(none, language.fit(none)),
    }
    assert results[operator]().count() == 0


def test_documents_stay_if_no_language_is_known(spark, documents):
    kept = corpus_pipeline.keep_known_languages(spark, documents(ODD | {90: "12 !?"}), "").collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {k: t for k, t in ODD.items() if k > 2}


def test_repeated_rows_of_a_document_stay_once(spark, documents):
    rows = [(5, prose(60, 5)), (5, prose(60, 5)), (6, prose(60, 5)), (7, prose(60, 7))]
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_near_duplicate(spark, documents(rows), "").collect()) == [5, 7]


def test_documents_without_id_join_groups(spark, documents):
    rows = [(5, prose(60, 5)), (None, prose(60, 5)), (None, prose(60, 8)), (None, prose(60, 8)), (7, prose(60, 7))]
    found = simhash.near_duplicates(documents(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 0), (0, 5), (5, 5), (7, 7)]
    kept = corpus_pipeline.keep_one_near_duplicate(spark, documents(rows), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, prose(60, 8)), (5, prose(60, 5)), (7, prose(60, 7))]


def test_stages_leave_clashing_columns_alone(spark, documents):
    texts = {1: prose(80, 5), 2: "x " + prose(80, 5) + " more words here", 3: prose(70, 6)}
    docs = documents(texts, dict.fromkeys(texts, "en")).selectExpr("*", "doc_id / 2 as score", "array(doc_id) as spans", "'a' as lang_pred")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        rows = {r["doc_id"]: (r["score"], r["spans"], r["lang_pred"]) for r in kept.collect()}
        assert rows == {k: (k / 2, [k], "a") for k in texts}
