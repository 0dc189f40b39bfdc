"""Distributed ordinals and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.storage import checkpointed

# Dimension tables up to this many rows are broadcast; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged (a
    shuffle join). Counting reads at most ``max_rows + 1`` rows of a dimension table."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ordinal(df: DataFrame, order: Sequence[Column], name: str = "ord") -> DataFrame:
    """Adds the 1-based position of each row in a total order, without pulling all rows
    into one partition.

    The rows are range-partitioned and sorted; each row's position inside its partition
    comes from ``monotonically_increasing_id`` (partition id in the upper bits), and the
    partition offsets from a per-partition count, which has one row per partition.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Written once: a second evaluation may draw other range boundaries.
    ranked = checkpointed(ranked)
    ranked = ranked.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_pid", "_mono", "_local", "_offset")
    )
