"""URL verdicts, archive revisits and vector search on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np

from encore.llm import revisits, urls, vectors


def test_longest_rule_decides_and_templates_judge_the_rest(spark):
    rules = [urls.Rule("org", "/", urls.ALLOW), urls.Rule("example.org", "/es/", urls.BLOCK), urls.Rule("shop.com", "/cart/", urls.BLOCK)]
    rows = [(1, "http://A.example.ORG/es/1?x"), (2, "x://example.org/en#/es/"), (3, None), (4, "no url"), (5, "http://badexample.org/es/2"), (6, "http://b.org?/q")]
    rows += [(100 + i, f"http://shop.com/cart/{i}") for i in range(80)] + [(999, "http://shop.com/about")]
    found = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert len(found) == len(rows)
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in range(1, 7)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("badexample.org", "/es/2", "org/", "allow"), ("b.org", "", None, "allow")]
    assert found[150]["template"] == "/cart/*" and found[150]["purity"] > 0.9 and found[999]["rule"] is None


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda minutes: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)
    url = "http://Site.example:80/a#top"
    rows = [
        (1, url, at(0), 200, {"ETag": '"1"', "Content-Length": "9", "Age": "1"}), (2, "http://site.example/a", at(200), 200, {"ETag": '"2"'}),
        (3, url, at(100), 304, {"etag": 'W/"1"', "Content-Length": "0", "AGE": "7"}), (4, url, at(200), 304, {"ETag": '"1"'}),
        (5, url, at(201), 304, {"ETag": '"1"'}), (6, "http://other.example", at(9), 304, None), (7, None, at(9), 304, {}), (8, url, None, 304, {}),
    ]
    records = spark.createDataFrame(rows, "record_id bigint, url string, fetched_at timestamp, status int, headers map<string,string>")
    found = {r["record_id"]: r for r in revisits.resolve(records).collect()}
    assert {k: (r["outcome"], r["refers_to"]) for k, r in found.items()} == {
        3: (revisits.RESOLVED, 1), 4: (revisits.RESOLVED, 1), 5: (revisits.CHANGED, None),
        6: (revisits.NO_RESPONSE, None), 7: (revisits.NO_RESPONSE, None), 8: (revisits.NO_RESPONSE, None)}
    assert found[3]["headers"] == {"etag": 'W/"1"', "content-length": "9", "age": "7"}


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(600, 24)).astype(np.float32)
    points[50:90] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = vectors.nearest(table, table.where("vec_id % 100 = 0"), 10).toPandas()
    exact = points.astype(float)
    for query in range(0, 600, 100):
        away = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        best = found[found.query_id == query].sort_values("rank")
        assert best.vec_id.tolist() == np.lexsort((np.arange(600), away))[:10].tolist()
        assert np.allclose(best.score, away[best.vec_id], atol=1e-12)
    assert set(found.query_id) == set(range(0, 600, 100))


def test_sections_of_a_busy_host_are_judged_apart(spark):
    rules = [urls.Rule("com", "/fr/", urls.ALLOW), urls.Rule("com", "/de/", urls.BLOCK)]
    paths = [f"/{section}/{i}" for section, n in {"de": 40, "es": 40, "fr": 150, "en": 770}.items() for i in range(n)]
    found = urls.judge(spark.createDataFrame(list(enumerate("http://busy.com" + p for p in paths)), "page_id bigint, url string"), rules)
    assert {tuple(r) for r in found.select("template", "verdict").distinct().collect()} == {("/de/*", "block"), ("/es/*", "allow"), ("/fr/*", "allow"), ("/en/*", "allow")}


def test_templates_follow_paths_to_any_depth(spark):
    rules = [urls.Rule("deep.com", "/a/b/c/d/spam/1", urls.BLOCK), urls.Rule("deep.com", "/a/b/c/d/news/1", urls.ALLOW)]
    paths = [f"/a/b/c/d/{section}/{i}" for section in ("spam", "news") for i in range(100, 220)] + ["", "/a/b/x/y/z"]
    found = urls.judge(spark.createDataFrame(list(enumerate("http://deep.com" + p for p in paths)), "page_id bigint, url string"), rules)
    assert found.count() == len(paths)
    assert {tuple(r) for r in found.select("template", "verdict").distinct().collect()} == {
        ("/a/b/c/d/spam/*", "block"), ("/a/b/c/d/news/*", "allow"), ("", "allow"), ("/a/b/*/*/*", "allow")}


def test_small_steps_do_not_merge_allowed_and_blocked_templates(spark):
    rows = [("steps.com", f"/{t:02}", urls.BLOCK if i < 2.5 * t else urls.ALLOW) for t in range(21) for i in range(50)] + [("steps.com", "/none", None)]
    found = {r["template"]: r for r in urls.judged_templates(spark.createDataFrame(rows, "host string, template string, label string")).collect()}
    assert len(found) == 22
    assert found["/00"]["purity"] < 0.2 and found["/20"]["template_verdict"] == urls.BLOCK
    assert found["/00"]["branch"] == found["/01"]["branch"] and abs(found["/none"]["purity"] - 0.5) < 0.01


def test_repeated_keys_take_one_place_each(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    table = spark.createDataFrame(rows + rows[:12] + rows[:1], "vec_id bigint, embedding array<double>")
    found = vectors.nearest(table, table.where("vec_id = 0"), 10).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(i, i) for i in range(1, 11)]


def test_the_most_common_length_is_the_dimension(spark):
    keys = spark.range(40).selectExpr("id", "xxhash64(id) as h").orderBy("h").collect()
    short = keys[0]["id"]
    table = spark.createDataFrame([(i, [1.0] if i == short else [float(i), 1.0]) for i in range(40)], "vec_id bigint, embedding array<double>")
    found = vectors.nearest(table, table, 3)
    assert {r["query_id"] for r in found.select("query_id").distinct().collect()} == set(range(40)) - {short}


def test_empty_tables_have_empty_results(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert urls.judge(pages, [urls.Rule("org", "/", urls.ALLOW)]).count() == 0
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.nearest(table, table, 10).count() == 0
    records = spark.createDataFrame([], "record_id bigint, url string, fetched_at timestamp, status int, headers map<string,string>")
    assert revisits.resolve(records).count() == 0
