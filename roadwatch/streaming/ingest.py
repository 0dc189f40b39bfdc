"""Continuous ingest of the position feed into the reading store.

Each micro-batch parses its messages (control frames skipped), writes the valid readings
and the quarantined rejects under its batch id, and the store view keeps one reading per
(plate, event_time) with the last arrival winning. Progress lives in the checkpoint, so
a restart resumes without loss, and a replayed batch rewrites its own folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.plans.ingest import STORE_COLUMNS, latest_per_reading
from roadwatch.sources.feed import parse_feed
from roadwatch.streaming.sink import read_batches, write_batch

_VALID = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("road", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("road_length", T.IntegerType()),
        T.StructField("speed_limit", T.IntegerType()),
    ]
)


def start_stream_ingest(feed_stream: DataFrame, out_root: str, checkpoint: str, *, trigger: dict | None = None):
    """Start ingesting a streaming feed (columns of ``feed_messages``) into ``out_root``."""

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(df).persist()
        write_batch(parsed.where(F.col("reason").isNull()).select(*_VALID.fieldNames()), os.path.join(out_root, "readings"), batch_id)
        write_batch(
            parsed.where(F.col("reason").isNotNull()).select("arrival_seq", "data", "reason"),
            os.path.join(out_root, "quarantine"),
            batch_id,
        )
        parsed.unpersist()

    return (
        feed_stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingested_store(spark: SparkSession, out_root: str) -> DataFrame:
    """The reading store so far: one row per (plate, event_time), last arrival winning."""
    rows = read_batches(spark, os.path.join(out_root, "readings"), _VALID).drop("batch")
    return latest_per_reading(rows, "arrival_seq").select(*STORE_COLUMNS)


def quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("arrival_seq", T.LongType()), T.StructField("data", T.StringType()), T.StructField("reason", T.StringType())]
    )
    return read_batches(spark, os.path.join(out_root, "quarantine"), schema).drop("batch")
