"""Replays of the live counts at past instants, from the reading log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import micros, seconds_to_micros, to_micros, ts_micros
from roadwatch.operators import motion as M
from roadwatch.operators import safety as S
from roadwatch.operators import timeline
from roadwatch.rules import LITERAL, Rules


def kpi_timeline(log: DataFrame, as_of, rules: Rules = LITERAL, *, span_s: float = 600.0, step_s: float = 10.0) -> DataFrame:
    """n_vehicles, n_collision_risks and n_over_speed at every ``step_s`` over the
    ``span_s`` before ``as_of`` (both ends included), each as the live analyses would
    have reported at that instant.

    Each motion row is live at the instants in [its time, its time + live_s), so it is
    copied to those few instants only; the newest row per (instant, plate) is each
    instant's live set, and the lane windows run per instant (busy lanes split into
    position ranges). A reading's motion only
    depends on earlier readings, so later readings never leak into an instant.
    """
    end = to_micros(as_of)
    step = seconds_to_micros(step_s)
    n = int(round(span_s / step_s))
    t0 = end - n * step
    live_us = seconds_to_micros(rules.live_s)
    rows = M.motion_since(log, as_of, t0 - live_us, rules)
    e = micros("event_time")
    first = F.greatest(F.lit(0), F.ceil((e - F.lit(t0)) / F.lit(step)).cast("long"))
    last = F.least(F.lit(n), F.floor((e + F.lit(live_us - 1 - t0)) / F.lit(step)).cast("long"))
    per_instant = rows.where(first <= last).select(
        "*", F.explode(F.sequence(first, last)).alias("_i")
    )
    others = [c for c in M.MOTION_COLUMNS if c != "plate"]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("event_time"))
    live = per_instant.groupBy("_i", "plate").agg(newest.alias("_r")).select("_i", "plate", "_r.*")
    span = log.where((F.col("event_time") <= ts_micros(end)) & (F.col("event_time") > ts_micros(t0 - live_us)))
    lanes = timeline.hot_keys(span, ["road", "lane"], S.place_in_lane())
    counts = counts_per_instant(live, log.sparkSession.range(0, n + 1).select(F.col("id").alias("_i")), rules, hot=lanes)
    return counts.select(ts_micros(F.lit(t0) + F.col("_i") * F.lit(step)).alias("t"), "n_vehicles", "n_collision_risks", "n_over_speed")


def counts_per_instant(live: DataFrame, instants: DataFrame, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """For every ``_i`` of ``instants``: the numbers of live vehicles, of those at risk of collision
    and of those over the limit, and the newest reading time. ``live`` holds the live set of
    each instant, told apart by ``_i``. Busy lanes are split at the same places (``hot``) in all."""
    shifted = S.lane_neighbours(live, rules, hot=hot, lane=("_i", "road", "lane"))
    flagged = shifted.withColumn("_risk", S.collision_risk_column(rules))
    flags = flagged.groupBy("_i").agg(
        F.count_if(F.coalesce(F.col("_risk"), F.lit(False))).alias("n_collision_risks"),
        F.count_if(F.coalesce(F.abs(F.col("speed")) > F.col("speed_limit"), F.lit(False))).alias("n_over_speed"),
    )
    vehicles = live.groupBy("_i").agg(F.count(F.lit(1)).alias("n_vehicles"), F.max("event_time").alias("freshness"))
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_vehicles", "n_collision_risks", "n_over_speed")]
    return instants.join(vehicles, "_i", "left").join(flags, "_i", "left").select("_i", *numbers, "freshness")


# Reference SQL (DuckDB) tail on the motion CTE ``m``.
KPI_TIMELINE_SQL_TAIL = """
, ts AS (SELECT TIMESTAMPTZ '{as_of}' - INTERVAL 600 SECOND + INTERVAL 10 SECOND * i AS t FROM range(0, 61) r(i)),
lv AS (SELECT ts.t, m.* FROM ts JOIN m ON m.event_time <= ts.t AND m.event_time > ts.t - INTERVAL 60 SECOND
  QUALIFY row_number() OVER (PARTITION BY ts.t, m.plate ORDER BY m.event_time DESC) = 1),
nb AS (SELECT *, lag(pos) OVER w AS prev_pos, lag(speed) OVER w AS prev_speed FROM lv WHERE speed IS NOT NULL
  WINDOW w AS (PARTITION BY t, road, lane ORDER BY pos NULLS FIRST, plate)),
fl AS (SELECT t, speed, speed_limit, CASE WHEN prev_speed > 0 THEN prev_pos + 2e-6 * prev_speed >= pos
  WHEN prev_speed < 0 THEN prev_pos + 2e-6 * prev_speed <= pos ELSE false END AS collision_risk FROM nb)
SELECT ts.t,
  (SELECT count(*) FROM lv WHERE lv.t = ts.t) AS n_vehicles,
  (SELECT count(*) FROM fl WHERE fl.t = ts.t AND fl.collision_risk) AS n_collision_risks,
  (SELECT count(*) FROM fl WHERE fl.t = ts.t AND abs(fl.speed) > fl.speed_limit) AS n_over_speed
FROM ts
"""
