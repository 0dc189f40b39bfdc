"""Motion: speed, acceleration and lane flag of every reading, per vehicle.

A vehicle's history is its plate's readings in time order, across all roads. Speed is
the position change over the interval since the previous reading; acceleration the
second difference of position; the lane flag compares the lane with the previous one.
How each is computed depends on ``Rules`` (see ``roadwatch.rules``).

The per-plate ordering runs through ``timeline.lag_within``, so a plate with a huge
share of the readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import MICROS, micros, seconds_to_micros, to_micros, ts_micros
from roadwatch.operators import timeline
from roadwatch.operators.readings import readings as _readings
from roadwatch.operators.readings import hot_plates, tail_readings
from roadwatch.rules import LITERAL, Rules

MOTION_COLUMNS = [
    "event_time",
    "road",
    "lane",
    "pos",
    "plate",
    "acceleration",
    "speed",
    "road_length",
    "speed_limit",
    "lane_flag",
]


def with_previous(readings: DataFrame, hot=None) -> DataFrame:
    """Readings plus ``_us`` and the previous two readings' ``_us``, ``pos``, ``lane`` and
    ``road`` of the same plate (``*_lag1``, ``*_lag2``). ``hot`` is the plate split table
    (``readings.hot_plates``); by default it is derived from ``readings``."""
    df = readings.withColumn("_us", micros("event_time"))
    return timeline.lag_within(df, ["plate"], "_us", ["_us", "pos", "lane", "road"], depth=2, hot=hot)


def previous_readings(readings: DataFrame, hot=None) -> DataFrame:
    """Per reading: the plate's previous time, position and lane, and the second-previous
    time and position, regardless of road."""
    df = with_previous(readings, hot)
    return df.select(
        "plate",
        "event_time",
        ts_micros(F.col("_us_lag1")).alias("prev_time"),
        F.col("pos_lag1").alias("prev_pos"),
        F.col("lane_lag1").alias("prev_lane"),
        ts_micros(F.col("_us_lag2")).alias("prev2_time"),
        F.col("pos_lag2").alias("prev2_pos"),
    )


def _seconds(a: Column, b: Column) -> Column:
    return (a - b) / F.lit(float(MICROS))


def motion_columns(df: DataFrame, rules: Rules = LITERAL) -> dict[str, Column]:
    """Speed, acceleration and lane flag from the columns of ``with_previous``."""
    pos, pos1, pos2 = (F.col(c).cast("long") for c in ("pos", "pos_lag1", "pos_lag2"))
    dt = _seconds(F.col("_us"), F.col("_us_lag1"))
    eps = F.lit(float(rules.epsilon_s))
    same_road = F.col("road") == F.col("road_lag1")
    speed = (pos - pos1) / (dt + eps)
    if rules.road_aware:
        speed = F.when(same_road, speed)
    dt1 = _seconds(F.col("_us_lag1"), F.col("_us_lag2"))
    prev_speed = (pos1 - pos2) / (dt1 + eps)
    if rules.road_aware:
        prev_speed = F.when(F.col("road_lag1") == F.col("road_lag2"), prev_speed)
    if rules.acceleration_from_speeds:
        acceleration = (speed - prev_speed) / (dt + eps)
    else:
        acceleration = (pos - F.lit(2) * pos1 + pos2) / ((dt + eps) * (dt + eps))
    if rules.lane_flag_is_change:
        lane_flag = F.col("lane") != F.col("lane_lag1")
    else:
        lane_flag = F.col("lane") == F.col("lane_lag1")
    if rules.road_aware:
        lane_flag = F.when(same_road, lane_flag)
    return {
        "speed": speed.cast("double"),
        "acceleration": acceleration.cast("double"),
        "lane_flag": lane_flag,
        "prev_speed": prev_speed.cast("double"),
    }


def motion_select(df: DataFrame, rules: Rules, prev_speed: bool = False) -> DataFrame:
    """The motion columns (and optionally prev_speed) of a ``with_previous`` frame."""
    cols = motion_columns(df, rules)
    extra = [cols["prev_speed"].alias("prev_speed")] if prev_speed else []
    return df.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in MOTION_COLUMNS], *extra)


def vehicle_motion(
    readings: DataFrame, rules: Rules = LITERAL, *, prev_speed: bool = False, hot=None
) -> DataFrame:
    """One motion row per reading over the whole history; with ``prev_speed``, also the
    speed of the plate's previous reading under the same rules."""
    return motion_select(with_previous(readings, hot), rules, prev_speed)


def motion_since(
    log: DataFrame,
    as_of,
    since_us: int,
    rules: Rules = LITERAL,
    *,
    inclusive: bool = False,
    hot=None,
) -> DataFrame:
    """Motion rows with event time after ``since_us`` (or at it when ``inclusive``), equal to
    ``vehicle_motion`` restricted to them, computed from the recent readings and each
    plate's two readings before the cut only."""
    hot = hot_plates(log, as_of, since_us) if hot is None else hot
    rows = with_previous(tail_readings(log, as_of, since_us, inclusive=inclusive, by_plate=hot.count == 0), hot)
    return motion_select(rows.where(~F.col("_context")), rules)


def motion(log: DataFrame, as_of, rules: Rules = LITERAL, *, prev_speed: bool = False) -> DataFrame:
    """``vehicle_motion`` of the readings stored at ``as_of``."""
    return vehicle_motion(_readings(log, as_of), rules, prev_speed=prev_speed, hot=hot_plates(log))


def trailing(motion_rows: DataFrame, as_of, span_s: float = 60.0, *, inclusive: bool = False) -> DataFrame:
    """Motion rows inside a trailing span before ``as_of``. Apply it after motion is
    derived, so speeds keep their predecessors from before the span."""
    cut = ts_micros(to_micros(as_of) - seconds_to_micros(span_s))
    keep = F.col("event_time") >= cut if inclusive else F.col("event_time") > cut
    return motion_rows.where(keep)


def newest_per_plate(rows: DataFrame) -> DataFrame:
    """Each plate's newest row. A grouped ``max_by`` (partial aggregation on the map
    side) instead of a per-plate window."""
    others = [c for c in rows.columns if c != "plate"]
    newest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("event_time"))
    return rows.groupBy("plate").agg(newest.alias("_r")).select(
        *[F.col("plate") if c == "plate" else F.col(f"_r.{c}").alias(c) for c in rows.columns]
    )


def live_vehicles(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Vehicles whose newest reading is under ``rules.live_s`` old, with that motion row.

    Only the last ``live_s`` of readings (plus two predecessors per plate) are read, and a
    plate whose newest reading is older is absent, as it would be after taking the newest
    row of the whole history.
    """
    since = to_micros(as_of) - seconds_to_micros(rules.live_s)
    return newest_per_plate(motion_since(log, as_of, since, rules, hot=hot))


def live_from_motion(motion_rows: DataFrame, as_of, rules: Rules = LITERAL) -> DataFrame:
    """The live set from already-derived motion rows."""
    return newest_per_plate(trailing(motion_rows, as_of, rules.live_s))


# Reference SQL (DuckDB) for the motion rows; {as_of} is an ISO UTC time.
_PREVIOUS_CTE = (
    "WITH r AS ("
    + "SELECT arrival_seq, event_time, road, plate, lane, pos, road_length, speed_limit FROM position_log "
    + "WHERE event_time <= TIMESTAMPTZ '{as_of}' "
    + "QUALIFY row_number() OVER (PARTITION BY plate, event_time ORDER BY arrival_seq DESC) = 1), "
    + "p AS (SELECT *, epoch_us(event_time) AS us, "
    + "lag(epoch_us(event_time)) OVER w AS us1, lag(epoch_us(event_time), 2) OVER w AS us2, "
    + "lag(pos) OVER w AS pos1, lag(pos, 2) OVER w AS pos2, lag(lane) OVER w AS lane1, "
    + "lag(road) OVER w AS road1, lag(road, 2) OVER w AS road2 "
    + "FROM r WINDOW w AS (PARTITION BY plate ORDER BY event_time))"
)

VEHICLE_MOTION_SQL = (
    _PREVIOUS_CTE
    + ", m AS (SELECT event_time, road, lane, pos, plate, "
    + "(pos - 2 * pos1 + pos2) / (((us - us1) / 1e6 + 1e-1) * ((us - us1) / 1e6 + 1e-1)) AS acceleration, "
    + "(pos - pos1) / ((us - us1) / 1e6 + 1e-1) AS speed, road_length, speed_limit, lane = lane1 AS lane_flag "
    + "FROM p)"
)

VEHICLE_MOTION_CORRECTED_SQL = (
    _PREVIOUS_CTE
    + ", c AS (SELECT *, CASE WHEN road = road1 THEN (pos - pos1) / ((us - us1) / 1e6) END AS speed, "
    + "CASE WHEN road1 = road2 THEN (pos1 - pos2) / ((us1 - us2) / 1e6) END AS speed1 FROM p), "
    + "m AS (SELECT event_time, road, lane, pos, plate, (speed - speed1) / ((us - us1) / 1e6) AS acceleration, "
    + "speed, road_length, speed_limit, CASE WHEN road = road1 THEN lane <> lane1 END AS lane_flag FROM c)"
)

PREVIOUS_READINGS_SQL = (
    _PREVIOUS_CTE
    + " SELECT plate, event_time, make_timestamp(us1) AS prev_time, pos1 AS prev_pos, lane1 AS prev_lane, "
    + "make_timestamp(us2) AS prev2_time, pos2 AS prev2_pos FROM p"
)
