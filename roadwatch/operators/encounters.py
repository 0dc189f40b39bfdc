"""What several vehicles do together: crashes, and vehicles that travel side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import MICROS, micros, seconds_to_micros, ts_micros
from roadwatch.functions.storage import checkpointed
from roadwatch.operators import timeline
from roadwatch.operators.history import ALL_READINGS_CTE
from roadwatch.operators.readings import hot_plates

STAND_GAP_S = 60.0
SLOT_S = 10
MIN_SLOTS = 3
MIN_CELLS = 10
NEAR_CELLS = 50


def crashes(readings: DataFrame, *, gap_s: float = STAND_GAP_S, hot=None) -> DataFrame:
    """Two or more vehicles standing in one cell at once: from when to when, and how many.

    A vehicle stands while readings under ``gap_s`` apart name the same road, lane and
    position. However long it stands, only its first and last reading go on. Per cell, the
    number of vehicles standing there is a running sum over these, and a crash lasts until
    that number is back at zero.
    """
    hot = hot_plates(readings) if hot is None else hot
    place = ["road", "lane", "pos"]
    rows = readings.select("plate", *place, micros("event_time").alias("_us"))
    rows = timeline.neighbours_within(rows, ["plate"], "_us", ["_us"], ["_us", *place], lags=1, leads=1, hot=hot)

    def stands(side: str) -> Column:
        near = F.abs(F.col("_us") - F.col(f"_us_{side}1")) < seconds_to_micros(gap_s)
        for c in place:
            near = near & (F.col(c) == F.col(f"{c}_{side}1"))
        return F.coalesce(near, F.lit(False))

    rows = rows.select("plate", *place, "_us", stands("lag").alias("_before"), stands("lead").alias("_after"))
    # Of equal times, arrivals come first: stands that share one instant overlap.
    turn = F.col("_us") * 2 + F.col("_before").cast("long")
    ends = rows.where(F.col("_before") != F.col("_after")).groupBy(*place, turn.alias("_turn")).agg(
        F.sum(F.when(F.col("_before"), -1).otherwise(1)).alias("_change"), F.collect_set("plate").alias("_plates")
    )
    ends = checkpointed(ends)
    cells = timeline.hot_keys(ends, place, "_turn")
    ends = timeline.running_sum(ends, place, "_turn", {"_standing": F.col("_change")}, hot=cells)
    opens = (F.col("_standing") == F.col("_change")).cast("int")
    ends = timeline.running_sum(ends, place, "_turn", {"_group": opens}, hot=cells)
    us = F.floor(F.col("_turn") / 2)
    times = ends.groupBy(*place, "_group").agg(
        F.min(F.when(F.col("_standing") > 1, us)).alias("_from"),
        F.max(us).alias("_to"),
        F.array_distinct(F.flatten(F.collect_set("_plates"))).alias("_plates"),
    )
    return times.where(F.col("_from").isNotNull()).select(
        *place, ts_micros(F.col("_from")).alias("crashed_at"), ts_micros(F.col("_to")).alias("cleared_at"),
        F.size("_plates").cast("long").alias("n_vehicles"),
    )


def travel_pairs(readings: DataFrame) -> DataFrame:
    """Pairs of vehicles that drive within ``NEAR_CELLS`` of each other on one road for
    ``MIN_SLOTS`` or more successive slots of ``SLOT_S`` seconds.

    A vehicle drives in a slot if it stays on one road and gains ``MIN_CELLS``, so standing
    traffic never pairs. Vehicles are compared by their whole course over ``MIN_SLOTS`` slots:
    equal roads and neighbouring stretches of road at its first and last slot are join keys.
    Passing traffic, which is close for a slot or two, thus mostly never meets in the join.
    """
    slot = F.floor(micros("event_time") / F.lit(SLOT_S * MICROS))
    placed = readings.where(F.col("road").isNotNull() & F.col("pos").isNotNull())
    slots = placed.groupBy("plate", slot.alias("slot")).agg(
        F.min("road").alias("road"), F.max("road").alias("_other"),
        F.min_by("pos", "event_time").alias("_first"), F.max_by("pos", "event_time").alias("pos"),
    )
    driving = slots.where((F.col("road") == F.col("_other")) & (F.col("pos") - F.col("_first") >= MIN_CELLS))
    # One row per plate and slot, so even a plate that many units send is small here.
    along = Window.partitionBy("plate").orderBy("slot")
    last = MIN_SLOTS - 1
    ahead = [F.lead(F.struct("slot", "road", "pos"), k).over(along).alias(f"_{k}") for k in range(1, MIN_SLOTS)]
    course = driving.select("plate", "slot", F.struct("slot", "road", "pos").alias("_0"), *ahead)
    course = course.where(F.col(f"_{last}.slot") == F.col("slot") + last).select(
        "plate", "slot", F.array(*[F.col(f"_{k}.road") for k in range(MIN_SLOTS)]).alias("roads"),
        F.array(*[F.col(f"_{k}.pos") for k in range(MIN_SLOTS)]).alias("places"),
    )
    near = NEAR_CELLS + 1

    def stretch(k: int) -> Column:
        return F.floor(F.get("places", F.lit(k)) / near)

    def around(k: int) -> Column:
        return F.explode(F.array(*[stretch(k) + d for d in (-1, 0, 1)]))

    a = course.select(F.col("plate").alias("plate_a"), "slot", "roads", F.col("places").alias("_a"), stretch(0).alias("_s"), stretch(last).alias("_e"))
    b = course.select("*", around(0).alias("_s")).select("*", around(last).alias("_e"))
    b = b.select(F.col("plate").alias("plate_b"), "slot", "roads", F.col("places").alias("_b"), "_s", "_e")
    close = F.forall(F.zip_with("_a", "_b", lambda x, y: F.abs(x - y) <= NEAR_CELLS), lambda ok: ok)
    pairs = a.join(b, ["slot", "roads", "_s", "_e"]).where((F.col("plate_a") < F.col("plate_b")) & close)
    in_turn = F.row_number().over(Window.partitionBy("plate_a", "plate_b").orderBy("slot"))
    series = pairs.select("plate_a", "plate_b", "slot", "roads", (F.col("slot") - in_turn).alias("_series"))
    return series.groupBy("plate_a", "plate_b", "_series").agg(
        ts_micros(F.min("slot") * SLOT_S * MICROS).alias("starts_at"),
        (F.count(F.lit(1)) + last).alias("n_slots"),
        F.size(F.array_distinct(F.flatten(F.collect_set("roads")))).cast("long").alias("n_roads"),
    ).drop("_series")


# Reference SQL (DuckDB).
CRASHES_SQL = ALL_READINGS_CTE + """
n AS (SELECT *, coalesce(road = lag(road) OVER w AND lane = lag(lane) OVER w AND pos = lag(pos) OVER w
  AND event_time - lag(event_time) OVER w < INTERVAL 60 SECOND, false) AS stays FROM r WINDOW w AS (PARTITION BY plate ORDER BY event_time)),
s AS (SELECT *, sum((NOT stays)::INT) OVER (PARTITION BY plate ORDER BY event_time) AS stand FROM n),
t AS (SELECT plate, any_value(road) AS road, any_value(lane) AS lane, any_value(pos) AS pos, min(event_time) AS a, max(event_time) AS b
  FROM s GROUP BY plate, stand HAVING count(*) > 1),
g AS (SELECT *, coalesce(a > max(b) OVER (PARTITION BY road, lane, pos ORDER BY a, plate
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM t),
h AS (SELECT *, sum(opens::INT) OVER (PARTITION BY road, lane, pos ORDER BY a, plate) AS grp FROM g)
SELECT road, lane, pos, min(a) FILTER (WHERE NOT opens) AS crashed_at, max(b) AS cleared_at, count(DISTINCT plate) AS n_vehicles
FROM h GROUP BY road, lane, pos, grp HAVING count(DISTINCT plate) > 1
"""
TRAVEL_PAIRS_SQL = ALL_READINGS_CTE + """
s AS (SELECT plate, epoch_us(event_time) // 10000000 AS slot, min(road) AS road, arg_max(pos, event_time) AS pos FROM r
  WHERE road IS NOT NULL AND pos IS NOT NULL GROUP BY ALL
  HAVING min(road) = max(road) AND arg_max(pos, event_time) - arg_min(pos, event_time) >= 10),
p AS (SELECT a.plate AS plate_a, b.plate AS plate_b, slot, road FROM s a JOIN s b USING (slot, road)
  WHERE a.plate < b.plate AND abs(a.pos - b.pos) <= 50),
q AS (SELECT *, slot - row_number() OVER (PARTITION BY plate_a, plate_b ORDER BY slot) AS series FROM p)
SELECT plate_a, plate_b, make_timestamp(min(slot) * 10000000) AS starts_at, count(*) AS n_slots, count(DISTINCT road) AS n_roads
FROM q GROUP BY plate_a, plate_b, series HAVING count(*) >= 3
"""
