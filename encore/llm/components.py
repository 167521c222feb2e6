"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.store import stored


def _rehang(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: tie each node's larger (or other) neighbours to the
    smallest node of its neighbourhood."""
    both = links.union(links.select("b", "a")).toDF("a", "b") if larger else links
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = both.join(lowest, "a")
    if larger:
        return joined.where("b > a and b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return joined.select("b", "low").union(lowest.select("a", "low")).toDF("a", "b").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: bigint) but the
    smallest of each component, which is the component's number.

    Large-star and small-star steps alternate until nothing changes, which takes
    a number of steps logarithmic in the graph's size.  Links with a null end are
    ignored; repeated links and loops do no harm."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component")
        before = state
        links = stored(_rehang(_rehang(links, larger=True), larger=False), "links")
