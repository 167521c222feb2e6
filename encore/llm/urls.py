"""URL filtering by rules and by learned path templates.

Rules decide first: of those that fit a URL the longest wins.  Other URLs are
judged by a tree of path templates per host.  Level by level, path segments that
many URLs of a branch share stay literal, and the rest become the wildcard ``*``.
Branches of a host whose share of blocked URLs does not differ significantly are
merged, and a branch is blocked if its smoothed share of blocked labels is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.store import stored

ALLOW, BLOCK = "allow", "block"
#: A segment stays literal if it has LITERAL_ENOUGH URLs, whatever its branch has: their labels
#: then outweigh the host's.  With fewer it needs this share of its branch's URLs, and this many.
LITERAL_ENOUGH, LITERAL_SHARE, LITERAL_LEAST = 20, 0.05, 3
#: Standard errors by which the blocked shares of separate branches differ, and what
#: stands for the share, in hundredths, of templates without labels.
SIGNIFICANT, NO_LABELS = 1.96, 101
#: The blocked share assumed of a host without labels, how many labels the wider share
#: counts for in smoothing, and the blocked share that rejects a branch.
PRIOR_SHARE, PRIOR_WEIGHT, REJECT_ABOVE = 0.5, 5.0, 0.8


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z lower-cased, and what follows up to ``?`` or ``#``; empty for other texts."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def _by_rules(rules: Sequence[Rule], value: str) -> Column:
    """The name or verdict of the longest rule that fits; null if none does."""
    fits = lambda r: ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*[F.when(fits(r), F.lit(getattr(r, value))) for r in ordered], F.lit(None).cast("string"))


def with_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows with host and path.  Each level counts segments
    before it joins, so a busy host costs one row per segment and task.  Rows leave
    after their last segment, and the levels end when no branch has enough rows left
    for a literal segment."""
    columns, ended = urls.columns, []
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.withColumn("template", F.lit("")).withColumn("_parts", parts)
    while True:
        urls = urls.withColumn("_part", F.coalesce(F.get("_parts", F.lit(len(ended))), F.lit("")))
        counts = urls.groupBy("host", "template", "_part").agg(F.count("*").alias("_n"))
        segments = counts.where("_part != ''")
        totals = segments.groupBy("host", "template").agg(F.sum("_n").alias("_all"))
        needed = F.least(F.lit(LITERAL_ENOUGH), F.greatest(F.lit(LITERAL_LEAST), F.col("_all") * LITERAL_SHARE))
        literal = segments.where(F.col("_n") >= LITERAL_LEAST).join(totals, ["host", "template"]).where(F.col("_n") >= needed)
        literal = literal.select("host", "template", "_part", F.lit(True).alias("_literal"))
        step = F.when(F.col("_part") == "", "").when(F.col("_literal"), F.concat(F.lit("/"), "_part")).otherwise("/*")
        urls = urls.join(literal, ["host", "template", "_part"], "left").withColumn("template", F.concat("template", step))
        urls = stored(urls.select(*columns, "template", "_parts"), "templates")
        left = F.size("_parts") - len(ended) - 1
        ended.append(urls.where(left <= 0))
        urls = urls.where(left > 0)
        if urls.groupBy("host", "template").count().where(F.col("count") >= LITERAL_LEAST).isEmpty():
            ended.append(urls.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), left))))
            return reduce(DataFrame.union, ended).drop("_parts")


def _branches(shares: Column) -> Column:
    """Merge (share, labels, blocked), ordered by share, into branches (shares, labels,
    blocked).  Each is compared with all that its branch holds so far, so small steps
    don't add up.  What has no labels stays apart."""

    def add(branches: Column, x: Column) -> Column:
        last = F.get(branches, F.size(branches) - 1)
        own, others = F.greatest(x.labels, F.lit(1)), F.greatest(last.labels, F.lit(1))
        pooled = (x.blocked + last.blocked) / (own + others)
        error = F.sqrt(pooled * (1 - pooled) * (1 / own + 1 / others))
        alike = (x.labels > 0) & (x.blocked / own - last.blocked / others <= SIGNIFICANT * error)
        branch = lambda shares, labels, blocked: F.array(F.struct(shares.alias("shares"), labels.alias("labels"), blocked.alias("blocked")))
        joined = branch(F.concat(last.shares, F.array(x.share)), last.labels + x.labels, last.blocked + x.blocked)
        return F.when(alike, F.concat(F.slice(branches, 1, F.size(branches) - 1), joined)).otherwise(F.concat(branches, branch(F.array(x.share), x.labels, x.blocked)))

    return F.aggregate(shares, F.array().cast("array<struct<shares: array<int>, labels: bigint, blocked: bigint>>"), add)


def judged_templates(urls: DataFrame) -> DataFrame:
    """host, template, branch, purity and verdict from rows with ``label`` (allow,
    block or null): the smoothed share of blocked labels of each merged branch.

    Templates of a host whose shares lie in the same hundredth are merged first, so
    a host has about a hundred shares to compare, however many templates."""
    blocked = F.count_if(F.col("label") == BLOCK)
    counts = urls.groupBy("host", "template").agg(F.count("label").alias("labels"), blocked.alias("blocked"))
    share = F.when(F.col("labels") == 0, NO_LABELS).otherwise(F.floor(100 * F.col("blocked") / F.greatest("labels", F.lit(1)))).cast("int")
    counts = counts.withColumn("share", share)
    shares = counts.groupBy("host", "share").agg(F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked"))
    smooth = lambda prior: (F.col("blocked") + PRIOR_WEIGHT * prior) / (F.col("labels") + PRIOR_WEIGHT)
    hosts = shares.groupBy("host").agg(F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked"), F.sort_array(F.collect_list(F.struct("share", "labels", "blocked"))).alias("shares"))
    merged = hosts.select("host", smooth(F.lit(PRIOR_SHARE)).alias("_host"), F.posexplode(_branches(F.col("shares"))).alias("branch", "_merged"))
    merged = merged.select("host", "_host", "branch", "_merged.*").withColumn("purity", smooth(F.col("_host")))
    found = counts.select("host", "template", "share").join(merged.select("host", "branch", "purity", F.explode("shares").alias("share")), ["host", "share"])
    return found.select("host", "template", "branch", "purity", F.when(F.col("purity") > REJECT_ABOVE, BLOCK).otherwise(ALLOW).alias("template_verdict"))


def judge(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """key, host, path, rule (null if none fits), verdict, template and purity for
    every row.  URLs that a rule decides are the labels that templates learn from.
    Null and malformed URLs share the empty host."""
    host, path = host_and_path(F.col(url))
    rows = pages.select(key, host.alias("host"), path.alias("path"))
    rows = with_templates(rows.withColumns({"rule": _by_rules(rules, "name"), "label": _by_rules(rules, "verdict")}))
    judged = rows.join(judged_templates(rows), ["host", "template"])
    return judged.select(key, "host", "path", "rule", F.coalesce("label", "template_verdict").alias("verdict"), "template", "purity")
