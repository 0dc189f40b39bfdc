"""The reading log kept by day, for live analyses that never open old days.

Readings are stored under the day of their event time. Closing a day stores each
vehicle's two newest readings before the next day began. A live analysis then needs the days of its
own span and one such table, whose size is the number of vehicles, however long the log is.

Layout under a root folder: ``readings/v=<id>/day=<date>`` and ``before/day=<date>/v=<id>``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.columns import seconds_to_micros, to_micros, ts_micros
from roadwatch.operators.readings import READING_COLUMNS, last_readings
from roadwatch.sources.versions import committed, latest, new_id, write_new

_TYPES = {"arrival_seq": T.LongType(), "event_time": T.TimestampType(), "road": T.StringType(), "plate": T.StringType()}
READING_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.IntegerType())) for c in READING_COLUMNS])
DAY = dt.timedelta(days=1)


def _day(us: int) -> dt.date:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).date()


def add_readings(log: DataFrame, root: str) -> None:
    """Store log rows by the UTC day of their event time. Late rows join their day; close the days
    from it on again afterwards."""
    day = F.to_date(F.to_utc_timestamp("event_time", F.current_timezone()))
    rows = log.select(*READING_COLUMNS, day.alias("day"))
    rows.write.partitionBy("day").parquet(f"{root.rstrip('/')}/readings/v={new_id()}")


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows with their ``day``, by which a scan is pruned."""
    base = f"{root.rstrip('/')}/readings"
    paths = [f"{base}/v={v}" for v in committed(spark, base, "v=")]
    schema = T.StructType([*READING_SCHEMA.fields, T.StructField("v", T.StringType()), T.StructField("day", T.DateType())])
    if not paths:
        return spark.createDataFrame([], schema).drop("v")
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).drop("v")


def _before(spark: SparkSession, root: str, day: dt.date) -> DataFrame | None:
    path = latest(spark, f"{root.rstrip('/')}/before/day={day}")
    return None if path is None else spark.read.schema(READING_SCHEMA).parquet(path)


def close_days(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> None:
    """Close each day from ``first`` to ``last``. A day needs only its own readings and what was
    stored when the day before was closed; where that is missing, all earlier days are read."""
    day = first
    while day <= last:
        earlier = _before(spark, root, day)
        rows = stored_days(spark, root)
        own = rows.where(F.col("day") == day if earlier is not None else F.col("day") <= day).drop("day")
        newest = last_readings(own if earlier is None else own.unionByName(earlier), 2)
        write_new(newest.select(*READING_COLUMNS), os.path.join(root, "before", f"day={day + DAY}"))
        day += DAY


def live_log(spark: SparkSession, root: str, as_of, span_s: float) -> DataFrame:
    """All rows that motion from ``span_s`` before ``as_of`` on depends on, as a small log for any live
    analysis: the days of the span, and each vehicle's last two readings before them. The day
    before the span must have been closed."""
    end = to_micros(as_of)
    first, last = _day(end - seconds_to_micros(span_s)), _day(end)
    rows = stored_days(spark, root).where(F.col("day").between(first, last)).drop("day").where(F.col("event_time") <= ts_micros(end))
    earlier = _before(spark, root, first)
    if earlier is None:
        raise ValueError(f"close {first - DAY} first")
    return rows.unionByName(earlier)
