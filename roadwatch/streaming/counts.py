"""The live counts of every refresh, kept as a series that dashboard sessions poll.

Refreshes happen at fixed instants and see what has landed by then. A late reading changes
later refreshes but never an earlier one. Each vehicle's few newest readings are keyed state:
they answer new readings with the vehicle's newest motion row and the refresh from which it
holds. A micro-batch then counts the refreshes that no further reading can reach, and passes
on only the rows that still hold.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.columns import micros, seconds_to_micros, to_micros, ts_micros
from roadwatch.operators import motion as M
from roadwatch.operators.dashboard import SERIES_METRICS, kpi_history
from roadwatch.plans.replay import counts_per_instant
from roadwatch.rules import LITERAL, Rules
from roadwatch.streaming.motion import MOTION_SCHEMA
from roadwatch.streaming.sink import latest_per_key, read_batches, read_newest, write_batch
from roadwatch.streaming.state import NEWEST, VALUES, NewestReadings, keyed

HELD_SCHEMA = T.StructType([*MOTION_SCHEMA.fields, T.StructField("_from", T.LongType()), T.StructField("_arrived", T.LongType())])
SERIES_SCHEMA = T.StructType(
    [T.StructField("_i", T.LongType())] + [T.StructField(c, T.LongType()) for c in ("n_vehicles", "n_collision_risks", "n_over_speed")]
    + [T.StructField("stamp", T.TimestampType())]
)
_PUBLISHED = {"n_cars": "n_vehicles", "n_collisions_risk": "n_collision_risks", "n_over_speed": "n_over_speed"}


def start_stream_counts(log_stream: DataFrame, out_root: str, checkpoint: str, rules: Rules = LITERAL, *, as_of,
                        step_s: float = 10.0, trigger: dict | None = None):
    """Extend the series of live counts by the refreshes up to ``as_of``, one every ``step_s``
    seconds and one at ``as_of`` itself. ``log_stream`` brings rows in the order in which they
    landed. A refresh is counted once a row has come that landed after it."""
    spark = log_stream.sparkSession
    step, end, live = seconds_to_micros(step_s), to_micros(as_of), seconds_to_micros(rules.live_s)
    origin = end % step
    last = (end - origin) // step
    held, series = os.path.join(out_root, "held"), os.path.join(out_root, "series")

    def batch(rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("event_time", ts_micros(F.col("_us")))
        cols = M.motion_columns(rows, rules)
        fresh = rows.select(*[cols.get(c, F.col(c)).alias(c) for c in HELD_SCHEMA.fieldNames()])
        known = read_newest(spark, held, HELD_SCHEMA, batch_id - 1)
        both = known.withColumn("batch", F.lit(0)).unionByName(fresh.withColumn("batch", F.lit(1)))
        write_batch(latest_per_key(both, ["plate", "_from"]).select(*HELD_SCHEMA.fieldNames()), os.path.join(out_root, "changes"), batch_id)
        now = read_newest(spark, os.path.join(out_root, "changes"), HELD_SCHEMA, batch_id)
        clock, begins = now.agg(F.max("_arrived"), F.min("_from")).first()
        before = read_newest(spark, series, SERIES_SCHEMA, batch_id - 1).orderBy(F.desc("_i")).first()
        if clock is None:
            done = before["_i"] if before else -1
        else:
            done = min(last, (clock - 1 - origin) // step)
        # The series of a batch begins with the last refresh of the one before.
        start = before["_i"] + 1 if before else begins
        after = F.lead("_from").over(Window.partitionBy("plate").orderBy("_from"))
        expires = F.expr(f"floor((unix_micros(event_time) + {live} - 1 - {origin}) / {step})").cast("long")
        spans = now.withColumn("_next", after).withColumn("_until", F.least(F.coalesce(F.col("_next") - 1, expires), expires))
        write_batch(spans.where((F.col("_until") > done)).select(*HELD_SCHEMA.fieldNames()), held, batch_id)
        if start is None or start > done:
            write_batch(spark.createDataFrame([before] if before else [], SERIES_SCHEMA), series, batch_id)
            return
        window = spans.where((F.col("_until") >= start) & (F.col("_from") <= done) & (F.col("_from") <= F.col("_until")))
        live_sets = window.withColumn("_i", F.explode(F.sequence(F.greatest("_from", F.lit(start)), F.least("_until", F.lit(done)))))
        instants = spark.range(start, done + 1).select(F.col("id").alias("_i"))
        counts = counts_per_instant(live_sets.select("_i", *M.MOTION_COLUMNS), instants, rules).withColumnRenamed("freshness", "stamp")
        if before:
            counts = counts.unionByName(spark.createDataFrame([before], SERIES_SCHEMA))
        stamp = F.last("stamp", ignorenulls=True).over(Window.orderBy("_i"))  # a row for each refresh of this batch
        write_batch(counts.withColumn("stamp", stamp).select(*SERIES_SCHEMA.fieldNames()), series, batch_id)

    rows = log_stream.select("plate", micros("event_time").alias("_us"), micros("ingest_time").alias("_arrived"), "arrival_seq", *VALUES)
    return (
        keyed(rows, NewestReadings(origin, step), NEWEST).writeStream.outputMode("update").foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def refresh_series(spark: SparkSession, out_root: str, as_of, step_s: float = 10.0) -> DataFrame:
    """``t``, the three counts and ``stamp``, for every refresh counted so far. Where nothing was
    live, the counts are 0 and the stamp is the one before."""
    step = seconds_to_micros(step_s)
    rows = read_batches(spark, os.path.join(out_root, "series"), SERIES_SCHEMA).drop("batch").distinct()
    return rows.select("_i", ts_micros(F.lit(to_micros(as_of) % step) + F.col("_i") * step).alias("t"), "n_vehicles", "n_collision_risks", "n_over_speed", "stamp")


def polled_history(polls: DataFrame, series: DataFrame, as_of, step_s: float = 10.0, rules: Rules = LITERAL) -> DataFrame:
    """The count series that each session collects when its polls read the newest refresh before
    them: repeated stamps are skipped and the last ``rules.history_points`` points remain."""
    step = seconds_to_micros(step_s)
    last = series.agg(F.max("_i")).first()[0]
    at = F.floor((micros("polled_at") - F.lit(to_micros(as_of) % step)) / F.lit(step)).cast("long")
    asked = polls.where(F.col("metric").isin(SERIES_METRICS)).select(
        "session_id", "metric", "poll_seq", F.least(at, F.lit(last).cast("long")).alias("_i")
    )
    values = F.explode(F.create_map(*[x for m, c in _PUBLISHED.items() for x in (F.lit(m), F.col(c))])).alias("metric", "value")
    return kpi_history(asked.join(series.select("_i", "stamp", values), ["_i", "metric"], "left"), rules)
