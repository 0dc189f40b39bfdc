"""Lookups attached to readings: road definitions and vehicle models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.ordering import broadcast_if_small

# Vehicle models in index order, with (speed_min, speed_max, acc_min, acc_max).
VEHICLE_MODELS = [
    ("beetle", 2, 4, -1, 1),
    ("nivus", 2, 8, -3, 4),
    ("voyage", 2, 6, -2, 2),
]


def enrich_with_roads(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Each reading with its road's length and limit from the road file (``roads`` holds
    one line per road, see ``sources.roads.latest_roads``); NULL when the road is NULL or
    unknown. A left join, so readings are never dropped or repeated; the road table is
    broadcast when its size check passes."""
    dim = roads.select(
        F.col("road_name").alias("_road"),
        F.col("length").alias("world_length"),
        F.col("speed_limit").alias("world_speed_limit"),
    )
    joined = readings.join(broadcast_if_small(dim), readings["road"] == F.col("_road"), "left")
    return joined.select("plate", "event_time", "road", "world_length", "world_speed_limit")


def road_profile(roads: DataFrame) -> DataFrame:
    """Per road: total lanes over both directions and the file's percentages as
    probabilities."""
    return roads.select(
        "road_name",
        (F.col("lanes_f") + F.col("lanes_b")).cast("int").alias("lanes_total"),
        (F.col("prob_of_new_car") / F.lit(100.0)).alias("p_new_car"),
        (F.col("prob_of_changing_lane") / F.lit(100.0)).alias("p_changing_lane"),
        (F.col("prob_of_collision") / F.lit(100.0)).alias("p_collision"),
    )


def plate_code_sum(plate) -> F.Column:
    """Sum of the Unicode code points of a plate's characters."""
    chars = F.split(F.col(plate) if isinstance(plate, str) else plate, "")
    return F.aggregate(chars, F.lit(0).cast("long"), lambda acc, c: acc + F.ascii(c).cast("long"))


def vehicle_models(plates: DataFrame) -> DataFrame:
    """Model of each distinct plate (code-point sum mod 3 indexes ``VEHICLE_MODELS``) with
    its speed and acceleration bounds."""
    table = F.array(
        *[
            F.struct(
                F.lit(m).alias("model"),
                F.lit(a).alias("speed_min"),
                F.lit(b).alias("speed_max"),
                F.lit(c).alias("acc_min"),
                F.lit(d).alias("acc_max"),
            )
            for m, a, b, c, d in VEHICLE_MODELS
        ]
    )
    distinct = plates.select("plate").distinct()
    picked = F.get(table, (plate_code_sum("plate") % F.lit(len(VEHICLE_MODELS))).cast("int"))
    return distinct.select("plate", picked.alias("_m")).select("plate", "_m.*")


# Reference SQL (DuckDB).
VEHICLE_MODELS_SQL = """
WITH p AS (SELECT DISTINCT plate FROM position_log),
n AS (SELECT plate, CAST(list_sum([unicode(c) FOR c IN string_split(plate, '')]) AS BIGINT) AS n FROM p)
SELECT plate, (['beetle', 'nivus', 'voyage'])[coalesce(n, 0) % 3 + 1] AS model,
  CAST((CASE coalesce(n, 0) % 3 WHEN 0 THEN 2 WHEN 1 THEN 2 ELSE 2 END) AS INTEGER) AS speed_min,
  CAST((CASE coalesce(n, 0) % 3 WHEN 0 THEN 4 WHEN 1 THEN 8 ELSE 6 END) AS INTEGER) AS speed_max,
  CAST((CASE coalesce(n, 0) % 3 WHEN 0 THEN -1 WHEN 1 THEN -3 ELSE -2 END) AS INTEGER) AS acc_min,
  CAST((CASE coalesce(n, 0) % 3 WHEN 0 THEN 1 WHEN 1 THEN 4 ELSE 2 END) AS INTEGER) AS acc_max
FROM n
"""
