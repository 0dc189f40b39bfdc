"""Connected components of a large link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import durable


def _closer(links: DataFrame) -> DataFrame:
    """One round: link every node's larger neighbours, then its smaller ones, to the
    smallest neighbour. Components stay the same while paths shorten."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    outward = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    least = outward.groupBy("node").agg(F.min("other").alias("least"))
    inward = outward.join(least, "node").where("other > least").select("other", "least")
    return inward.union(least.select("node", "least")).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the two-column table ``links``.

    ``component`` is the smallest node that can be reached. Links may repeat, point
    either way or join a node to itself; links with a null end are ignored. Rounds go on
    until the links form stars, each round's links being written to the checkpoint
    folder. Only their count and checksum reach the driver.
    """
    a, b = links.columns
    ends = links.where(F.col(a) != F.col(b))
    now = durable(ends.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state[0] == 0 or state == seen:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen, now = state, durable(_closer(now))
