"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of a link between two.

    ``links`` has the columns ``a`` and ``b``. In turn, each node hands its
    larger neighbours, then its smaller ones, to the smallest it knows, until
    every component is a star. A node is never collected with its neighbours:
    only their minimum is aggregated and joined back.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select("low", "high"))
        smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        larger = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = stored(smaller.union(smallest).distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(pairs.select("low", "low").distinct())


def deal_pairs(members: DataFrame, group: str, member: str, most: int, part: Column | None = None) -> DataFrame:
    """Adds ``unit`` and ``side``, so that every two members of a group meet in a unit of about ``most`` members.

    A group within ``most`` is one unit, where both members are on side 0. A
    larger one is cut into blocks; each pair of blocks is a unit, with a block
    on each side, and each block is a unit too. ``member`` decides the block.
    ``part`` is how much of a unit's memory a member takes, if not always the same.
    """
    units = F.count("*") / most if part is None else F.greatest(F.count("*") / most, F.sum(part))
    sizes = members.groupBy(group).agg(F.ceil(2 * units).cast("int").alias("blocks"))
    sizes = sizes.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    cut = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = F.struct(F.col(group), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return cut.withColumn("unit", F.xxhash64(unit)).withColumn("side", (F.col("own") > F.col("other")).cast("int")).drop("blocks", "own", "other")


def spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that join what the matrix joins, fewer than it has rows."""
    left, a, b = np.ones(len(linked), bool), [], []
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], reached = False, [root]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            reached += new.tolist()
            a += [at] * len(new)
            b += new.tolist()
    return a, b
