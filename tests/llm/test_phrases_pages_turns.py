"""Collocations, main texts and conversation repair against plain versions of the same
rules.  All texts, pages and turns here are made up for the tests."""

from __future__ import annotations

import functools
import random
import re
from collections import Counter

import pytest

from encore.llm import main_text, phrases, turns


def _lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_collocations(docs, least, contained, top):
    """The rules of phrases.collocations, counted phrase by phrase."""
    found = []
    for lang in {lang or "und" for _, lang in docs}:
        counts = Counter()
        for text, own in docs:
            if (own or "und") == lang:
                for piece in re.split(r"[.,;:!?\x0a-\x0d]", _lowered(text or "")):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    counts.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
        total = sum(n for p, n in counts.items() if len(p) == 1)
        candidates = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        rows = []
        for p, a in candidates.items():
            inside = [q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * candidates[q] >= contained * a for q in inside):
                continue
            cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(found)


@pytest.mark.parametrize("shard_words", [1, 200, phrases.SHARD_WORDS])
def test_collocations_equal_plain_counts(documents, shard_words):
    draw = random.Random(5)
    words = "the of New york\tÉcole a-b e.g, x! the\nof  漢字".split(" ")
    texts = {i: " ".join(draw.choices(words, k=draw.randrange(60))) for i in range(60)} | {97: None, 98: "", 99: " .\t\n"}
    langs = {i: (None, "en", "und", "vi")[i % 4] for i in texts}
    docs = documents(texts, langs).repartition(3)
    got = phrases.collocations(docs, least=4, top=25, shard_words=shard_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_collocations([(t, langs[i]) for i, t in texts.items()], 4, 80, 25)
    assert len(want) > 40 and sorted(map(tuple, got.collect())) == want


def test_collocations_of_nothing(documents):
    assert phrases.collocations(documents({})).count() == 0
    assert phrases.collocations(documents({1: None, 2: "a b c"})).count() == 0


def plain_edits(codes):
    """Cheapest and then alphabetically first edits, by trying all from every state."""
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def rest(at, last, inserts):
        found = [(0, "")] if at == len(codes) and last in ("", "a") else []

        def add(edit, cost, at, last, inserts=0):
            more = rest(at, last, inserts)
            if more:
                found.append((cost + more[0], edit + more[1]))

        options = allowed[last]
        for role in options.replace("s", "") if inserts < 3 else "":
            add("I", 5, at, role, inserts + 1)
        if at < len(codes):
            code, extra = codes[at], 5 if codes[at].isupper() else 0
            add("D", 2, at + 1, last)
            if code != "-":
                for role in options.replace("s", ""):
                    add("R", 1 + extra, at + 1, role)
                if code.lower() in options:
                    add("K", extra, at + 1, code.lower())
        return min(found, default=None)

    return rest(0, "", 0)


def test_repair_finds_the_cheapest_first_edits():
    draw = random.Random(1)
    for n in [*range(12)] * 60 + [40, 70, 75]:
        codes = "".join(draw.choices("uausaxUAS-", k=n))
        assert turns.cheapest_edits(codes) == plain_edits(codes), codes


def test_repair_of_a_very_long_conversation():
    draw = random.Random(2)
    codes = "".join(draw.choices("uauauaUA-", k=20_000))
    cost, edits = turns.Search(codes).edits()
    assert sum(e != "I" for e in edits) == len(codes) and 0 < cost < 2 * len(codes)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."), (1, 3, "assistant", "So."),
        (2, None, None, None), (2, 5, "assistant", "Hello."),
        (3, 1, "user", "Is it"), (3, 2, "assistant", "Yes!"),
        (None, 1, "tool", "x."), (None, 2, "assistant", "y."),
    ]
    made = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").selectExpr("*", "1 as key", "'x' as audit")
    got = {r["conv_id"]: r.asDict(recursive=True) for r in turns.repair(made).collect()}
    assert [got[1][c] for c in ("gaps", "duplicate", "illegal", "cost", "audit")] == [1, 1, 1, 2, "KKKD"]
    assert [got[2][c] for c in ("gaps", "blank", "illegal", "cost", "audit")] == [0, 1, 1, 4, "DD"] and got[2]["repaired"] == []
    assert [got[3][c] for c in ("truncated", "cost", "audit")] == [1, 4, "DD"]
    assert got[None]["audit"] == "RK" and got[None]["repaired"][0] == {"role": "user", "text": "x."}
    assert turns.repair(made.limit(0)).count() == 0


ARTICLE = "<article><header><h1>A &amp; B</h1></header><p>First\n <b>bold</b>&nbsp;text<br>goes on.<p>Ti.<ul><li>one<li>two</ul><footer>tags</footer></article>"
PAGES = {
    "article": (f"<head><title>T</title></head><body class=no-sidebar><header>Site</header><nav><ul><li>Home</ul></nav><div class='ad-box'>Buy this now.</div>{ARTICLE}"
                "<section id=comments><article><p>A reader's long comment about the article.</p></article></section><aside>More</aside><footer>Imprint</footer>",
                "A & B\nFirst bold text goes on.\nTi.\none\ntwo"),
    "cut": ("<article><p>Whole.</p><p>Half a sen</p><a hre", "Whole.\nHalf a sen"),
    "script": ("<script>var t='</p>';</script><style>p{}</style><p>Text</p><!-- no --><form>Name <input></form><div hidden>x</div>", "Text"),
    "one form": (f"<form><div>Log in</div>{ARTICLE}</form>", "A & B\nFirst bold text goes on.\nTi.\none\ntwo"),
    "plain": ("<div><p>" + "A long text without any article element. " * 9 + "</p><p>Short.</p></div><div><a>x</a> <a>y</a> <a>z</a></div>",
              ("A long text without any article element. " * 9).strip() + "\nShort."),
    "text only": ("just text", "just text"),
    "empty": ("", ""),
    "menu only": ("<nav>Home</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text.extract(html) == text


def test_main_texts_keep_every_row(spark):
    rows = spark.createDataFrame([(1, "u", None, "x", 1), (2, None, "<p>" + "word " * 50_000, "x", 1), (2, None, "<p>a", "x", 1)], "page_id bigint, url string, html string, text string, key int")
    got = sorted((r["page_id"], len(r["text"])) for r in main_text.main_texts(rows).collect())
    assert got == [(1, 0), (2, 1), (2, 249_999)]
    assert main_text.main_texts(rows.limit(0)).count() == 0
