"""Web archive revisits resolved to the response that they repeat.

A revisit records that a server answered "not modified".  Its content is that of
the latest earlier full response of the same canonical URL, if the validators
agree, and its headers are that response's, updated by those a not-modified
answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a revisit's own values do not replace them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
#: A URL's records are ordered within slots of this many seconds, then across slots.
SLOT_SECONDS = 3600
RESOLVED, NO_RESPONSE, CHANGED = "resolved", "no earlier response", "validators differ"


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no default port, no fragment, ``/`` for an empty path."""
    pattern = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?"
    part = lambda n: F.regexp_extract(url, pattern, n)
    scheme = F.lower(part(1))
    port = F.when(scheme == "http", ":80$").when(scheme == "https", ":443$").otherwise("^$")
    host = F.regexp_replace(F.lower(part(2)), port, F.lit(""))
    path = F.when(part(3) == "", "/").otherwise(part(3))
    return F.when(scheme == "", F.regexp_replace(url, "#.*", "")).otherwise(F.concat(scheme, F.lit("://"), host, path, part(4)))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of equal names the last stays."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(pairs, lambda e: F.lower(e["key"]))
    last = F.filter(pairs, lambda e, i: ~F.exists(F.slice(names, i + 2, F.size(names)), lambda n: n == F.lower(e["key"])))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def resolve(records: DataFrame) -> DataFrame:
    """Resolve every revisit among ``records``: record_id, url, fetched_at (timestamp),
    status (200 for a full response, 304 for a revisit) and headers (map).

    Returns record_id, url, fetched_at, outcome, refers_to (the full response) and
    headers (merged if resolved, else the revisit's own).  Null URLs and times
    resolve to nothing.  If two responses share a time, the larger record_id counts.
    A URL's busiest stretch is split by time, so no task orders all its records."""
    records = records.select(
        "record_id", "url", "fetched_at", "status", _lower_names(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("_url"), F.floor(F.unix_timestamp("fetched_at") / SLOT_SECONDS).alias("_slot"),
    ).where("status in (200, 304)")
    response = F.when((F.col("status") == 200) & F.col("fetched_at").isNotNull(), F.struct("fetched_at", "record_id", "headers"))
    records = records.withColumn("_full", response)
    within = Window.partitionBy("_url", "_slot").orderBy("fetched_at", F.col("status") == 200, "record_id").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("_url").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = records.where("_url is not null and _slot is not null").groupBy("_url", "_slot").agg(F.max_by("_full", F.when(F.col("_full").isNotNull(), F.struct("fetched_at", "record_id"))).alias("_last"))
    earlier = slots.select("_url", "_slot", F.last("_last", ignorenulls=True).over(across).alias("_before"))
    found = records.withColumn("_same", F.last("_full", ignorenulls=True).over(within)).where("status = 304").join(earlier, ["_url", "_slot"], "left")
    source = F.when(F.col("_url").isNotNull() & F.col("fetched_at").isNotNull(), F.coalesce("_same", "_before"))
    found = found.withColumn("_source", source)
    old, new = F.col("_source.headers"), F.col("headers")
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    agree = F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"], new["etag"].isNull() & new["last-modified"].isNull())
    fresh = F.map_filter(new, lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(fresh, name)), fresh)
    outcome = F.when(F.col("_source").isNull(), NO_RESPONSE).when(agree, RESOLVED).otherwise(CHANGED)
    found = found.withColumn("outcome", outcome)
    done = F.col("outcome") == RESOLVED
    return found.select("record_id", "url", "fetched_at", "outcome", F.when(done, F.col("_source.record_id")).alias("refers_to"), F.when(done, merged).otherwise(new).alias("headers"))
