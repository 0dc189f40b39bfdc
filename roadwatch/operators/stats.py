"""Counts and per-road / per-vehicle statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.rules import LITERAL, Rules


def live_counts(flagged_live: DataFrame) -> DataFrame:
    """One row: n_roads, n_vehicles, n_collision_risks, n_over_speed and freshness, from
    the live set with its flags (``safety.flag_live_set``) in a single aggregate; an empty
    live set gives zeros and a NULL freshness."""
    candidate = F.col("speed").isNotNull()
    return flagged_live.agg(
        F.count_distinct("road").cast("long").alias("n_roads"),
        F.count_distinct("plate").cast("long").alias("n_vehicles"),
        F.count_if(F.coalesce(F.col("collision_risk"), F.lit(False))).cast("long").alias("n_collision_risks"),
        F.count_if(candidate & F.coalesce(F.abs(F.col("speed")) > F.col("speed_limit"), F.lit(False)))
        .cast("long")
        .alias("n_over_speed"),
        F.max("event_time").alias("freshness"),
    )


def n_roads(live: DataFrame) -> DataFrame:
    return live.agg(F.count_distinct("road").cast("long").alias("n_roads"))


def n_vehicles(live: DataFrame) -> DataFrame:
    return live.agg(F.count_distinct("plate").cast("long").alias("n_vehicles"))


def freshness(live: DataFrame) -> DataFrame:
    """Newest reading time in the live set: the stamp of every published result."""
    return live.agg(F.max("event_time").alias("freshness"))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def roads_per_vehicle(readings: DataFrame) -> DataFrame:
    """Distinct non-NULL roads per plate over the whole history (0 if all are NULL)."""
    return readings.groupBy("plate").agg(F.count_distinct("road").cast("long").alias("n_roads"))


def approx_roads_per_vehicle(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct roads per plate, for histories too large to keep exact
    (plate, road) sets. ``rsd`` bounds the relative standard deviation: 0.02 keeps about 95%
    of plates within 4%. A sketch grows with the roads it has seen, so that a plate with few
    roads takes a few bytes, and at most 4 KB at 0.02 (0.01 would quadruple it)."""
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # the base 2 logarithm of their number
    return readings.where(F.col("road").isNotNull()).groupBy("plate").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("road", F.lit(registers))).cast("double").alias("n_roads_est")
    )


def top_vehicles(per_vehicle: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` plates with the most roads, ties by plate (a top-k, not a full sort)."""
    return per_vehicle.orderBy(F.col("n_roads").desc(), F.col("plate").asc()).limit(k)


def distinct_vehicle_roads(readings: DataFrame) -> DataFrame:
    """One row per (plate, road) used, with the newest reading time on that road."""
    return (
        readings.where(F.col("road").isNotNull())
        .groupBy("plate", "road")
        .agg(F.max("event_time").alias("last_seen"))
    )


def road_stats(motion_rows: DataFrame, rules: Rules = LITERAL) -> DataFrame:
    """Per road (NULL road forming its own row): mean absolute speed, accidents and mean
    crossing time (mean road length over mean speed, NULL when the mean is 0 or NULL).

    Literal rule: every stationary reading counts as an accident. Corrected rule: only a
    reading that stops, i.e. whose plate's previous reading had a NULL or non-zero speed.
    All aggregates are mergeable, so the partial aggregate runs before the shuffle.
    """
    rows = motion_rows
    stopped = F.col("speed") == 0
    if rules.accidents_on_stop:
        # needs the motion's prev_speed column (vehicle_motion(..., prev_speed=True))
        stopped = stopped & F.coalesce(F.col("prev_speed") != 0, F.lit(True))
    mean_speed = F.avg(F.abs(F.col("speed")))
    return rows.groupBy("road").agg(
        mean_speed.alias("mean_speed"),
        F.count_if(F.coalesce(stopped, F.lit(False))).cast("long").alias("n_accidents"),
        F.try_divide(F.avg("road_length"), mean_speed).alias("avg_traversal_time"),
    )


# Reference SQL (DuckDB) tails, built on the readings / motion CTEs (``r``, ``m``).
ROADS_PER_VEHICLE_SQL_TAIL = " SELECT plate, count(DISTINCT road) AS n_roads FROM r GROUP BY plate"
TOP_VEHICLES_SQL_TAIL = (
    " SELECT plate, count(DISTINCT road) AS n_roads FROM r GROUP BY plate ORDER BY n_roads DESC, plate LIMIT 100"
)
DISTINCT_VEHICLE_ROADS_SQL_TAIL = (
    " SELECT plate, road, max(event_time) AS last_seen FROM r WHERE road IS NOT NULL GROUP BY plate, road"
)
ROAD_STATS_SQL_TAIL = (
    " SELECT road, avg(abs(speed)) AS mean_speed, CAST(count(*) FILTER (WHERE speed = 0) AS BIGINT) AS n_accidents, "
    "CASE WHEN avg(abs(speed)) <> 0 THEN avg(road_length) / avg(abs(speed)) END AS avg_traversal_time "
    "FROM m GROUP BY road"
)
ROAD_STATS_CORRECTED_SQL_TAIL = (
    " , ms AS (SELECT *, lag(speed) OVER (PARTITION BY plate ORDER BY event_time) AS speed_prev, "
    "row_number() OVER (PARTITION BY plate ORDER BY event_time) AS k FROM m) "
    "SELECT road, avg(abs(speed)) AS mean_speed, "
    "CAST(count(*) FILTER (WHERE speed = 0 AND (k = 1 OR speed_prev IS NULL OR speed_prev <> 0)) AS BIGINT) AS n_accidents, "
    "CASE WHEN avg(abs(speed)) <> 0 THEN avg(road_length) / avg(abs(speed)) END AS avg_traversal_time "
    "FROM ms GROUP BY road"
)
