"""Readings: one stored position per vehicle and time.

The reading log lands every delivery of a reading, including redeliveries and late
corrections. The store keeps one row per ``(plate, event_time)``; the row that landed
last (greatest ``arrival_seq``) wins, so a correction replaces the earlier value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import micros, to_micros, ts_micros
from roadwatch.operators.timeline import HotKeys, hot_keys

READING_COLUMNS = ["arrival_seq", "event_time", "road", "plate", "lane", "pos", "road_length", "speed_limit"]
COPY_SHARES = 4
_VALUE_COLUMNS = ["arrival_seq", "road", "lane", "pos", "road_length", "speed_limit"]

# One reading per (plate, event_time) up to as_of, the last landing winning (DuckDB).
READINGS_SQL = """
SELECT arrival_seq, event_time, road, plate, lane, pos, road_length, speed_limit
FROM position_log
WHERE event_time <= TIMESTAMPTZ '{as_of}'
QUALIFY row_number() OVER (PARTITION BY plate, event_time ORDER BY arrival_seq DESC) = 1
"""


def upsert_readings(log: DataFrame, version: Column | None = None, values: list[str] = _VALUE_COLUMNS) -> DataFrame:
    """One row per (plate, event_time), the row with the greatest ``version``, which is
    its arrival_seq unless given. ``values`` are the other columns to keep.

    A grouped ``max_by`` rather than a window: the partial aggregate collapses repeated
    copies on the map side, so a key with many redeliveries never lands whole in one task.
    Re-running on its own output changes nothing.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("arrival_seq") if version is None else version)
    return (
        log.groupBy("plate", "event_time")
        .agg(latest.alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) if c in values else c for c in READING_COLUMNS if c in ("event_time", "plate", *values)])
    )


def readings(log: DataFrame, as_of) -> DataFrame:
    """Stored readings as seen at ``as_of``: later event times are ignored (the filter
    reaches the Parquet scan), then one row per (plate, event_time)."""
    return upsert_readings(log.where(F.col("event_time") <= ts_micros(to_micros(as_of))))


def tail_readings(log: DataFrame, as_of, since_us: int, *, inclusive: bool = False, context: int = 2, by_plate: bool = False) -> DataFrame:
    """Readings after ``since_us`` (at or after it when ``inclusive``), plus each plate's
    ``context`` latest readings before that point, flagged ``_context``.

    This is all that motion needs for the recent rows: a reading's speed and
    acceleration depend on its two predecessors only. Each task first keeps the latest
    readings of its own share of a plate, so little is shuffled. Copies of a
    reading tie in that step; they are spread over ``COPY_SHARES`` groups and merged
    before the plate's last rows are picked.

    With ``by_plate``, the recent rows are shuffled by plate before their copies are merged, so
    later windows over a plate need no other shuffle. That is for logs without very busy plates.
    """
    upto = ts_micros(to_micros(as_of))
    since = ts_micros(since_us)
    in_tail = (F.col("event_time") >= since) if inclusive else (F.col("event_time") > since)
    recent = log.where((F.col("event_time") <= upto) & in_tail)
    recent = upsert_readings(recent.repartition("plate") if by_plate else recent)
    before = last_readings(log.where((F.col("event_time") <= upto) & ~in_tail), context)
    return recent.withColumn("_context", F.lit(False)).unionByName(before.withColumn("_context", F.lit(True)))


def last_readings(log: DataFrame, n: int) -> DataFrame:
    """Each plate's ``n`` newest stored readings."""
    newest_first = F.col("event_time").desc()
    share = F.pmod("arrival_seq", F.lit(COPY_SHARES))
    near = (
        log.withColumn("_share", share)
        .withColumn("_rank", F.dense_rank().over(Window.partitionBy("plate", "_share").orderBy(newest_first)))
        .where(F.col("_rank") <= n)
    )
    ranked = upsert_readings(near).withColumn("_rank", F.row_number().over(Window.partitionBy("plate").orderBy(newest_first)))
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def with_micros(df: DataFrame, col: str = "event_time", name: str = "_us") -> DataFrame:
    return df.withColumn(name, micros(col))


def hot_plates(log: DataFrame, as_of=None, since_us: int | None = None) -> HotKeys:
    """Plates to split into time segments for per-plate ordered work, from a scan of the
    log's plate and event_time columns only (see ``timeline.hot_keys``). With ``as_of`` and
    ``since_us``, only the readings between them count, and the scan is pruned to them."""
    if since_us is not None:
        log = log.where(F.col("event_time").between(ts_micros(since_us), ts_micros(to_micros(as_of))))
    return hot_keys(log, ["plate"], micros("event_time"))


def all_readings(log: DataFrame, history: DataFrame, as_of, values: list[str] = _VALUE_COLUMNS) -> DataFrame:
    """Stored readings of the recent log and the older history together, up to ``as_of``, with
    the columns ``values``. Where both hold a (plate, event_time), the log's row wins."""
    columns = ["plate", "event_time", *_VALUE_COLUMNS]
    rows = log.select(*columns, F.lit(1).alias("_recent")).unionByName(history.select(*columns, F.lit(0).alias("_recent")))
    rows = rows.where(F.col("event_time") <= ts_micros(to_micros(as_of)))
    return upsert_readings(rows, F.struct("_recent", "arrival_seq"), values)
