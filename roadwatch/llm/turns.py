"""Conversations given as one row per turn: their order, and passes over them in that order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import prepare_workers

BATCH_ROWS = 10_000


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and ``position``, counted from 1 in each conversation.

    Turns stand in the order of ``turn``, null first; ties are ordered by role and text, and
    repeated rows stay. A null role or text is empty. Rows without conv_id belong to no
    conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.withColumn("position", F.row_number().over(order).cast("long"))


def in_passes(rows: DataFrame, key: str, order: str, step, schema: str) -> DataFrame:
    """``mapInPandas`` with ``step`` over rows that arrive grouped by ``key`` and sorted by
    ``order``. A group passes through its task in batches and never stands there whole.

    The rows are dealt by a hash of the key. A plain ``repartition(key)`` is left out of the plan
    where both sides of a union are dealt by the key already, and their partitions need not match.
    """
    prepare_workers(rows.sparkSession, BATCH_ROWS)
    return rows.repartition(F.xxhash64(key)).sortWithinPartitions(key, order).mapInPandas(step, schema)


def runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[object, bool, pd.DataFrame, slice]]:
    """``(key, begins, batch, rows)`` for every stretch of equal keys in the sorted
    batches. A group cut by the end of a batch goes on in a stretch that does not begin it."""
    before = None
    for batch in batches:
        keys = batch[key].to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for lo, hi in zip(edges, edges[1:]):
            if hi > lo:
                yield keys[lo], before is None or keys[lo] != before, batch, slice(lo, hi)
                before = keys[lo]
