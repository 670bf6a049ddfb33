"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved


def _ordered(a, b) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def components(links: DataFrame) -> DataFrame:
    """Component of every linked id.

    `links` has columns a and b (bigint); order, repeats and loops don't matter, and a link
    with a null end is none. Returns (id, component), component being the smallest id
    reachable; ids without a link to another id are absent.

    Each round every id moves to the first of its neighbours and itself, and links are
    rewritten between the places moved to, so linked ids stay linked while their number
    shrinks. The first round goes by the ids' own order, which settles stars around their
    smallest id at once; later rounds take a new order each (the ids with some bits
    flipped), which keeps chains from resisting. A hub's links are aggregated before the
    shuffle, and adaptive execution can split them in the joins.
    """
    edges = saved(links.where("a <> b").select(*_ordered("a", "b")).distinct(), "links")
    place, flips = None, random.Random(0)
    mask = 0
    while not edges.isEmpty():
        key = lambda c, m=mask: F.col(c).bitwiseXOR(F.lit(m).cast("bigint"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = saved(both.groupBy("a").agg(F.min(key("b")).alias("k")).select(
            F.col("a").alias("old"), F.least("k", key("a")).bitwiseXOR(F.lit(mask).cast("bigint")).alias("new")), "moves")
        if place is None:
            place = moved.select(F.col("old").alias("id"), F.col("new").alias("at"))
        else:
            place = saved(place.join(moved, F.col("at") == F.col("old"), "left").select("id", F.coalesce("new", "at").alias("at")), "places")
        edges = saved(
            edges.join(moved.select(F.col("old").alias("a"), F.col("new").alias("new_a")), "a")
            .join(moved.select(F.col("old").alias("b"), F.col("new").alias("new_b")), "b")
            .where("new_a <> new_b").select(*_ordered("new_a", "new_b")).distinct(), "links")
        mask = flips.getrandbits(63)
    if place is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return place.join(place.groupBy("at").agg(F.min("id").alias("component")), "at").select("id", "component")
