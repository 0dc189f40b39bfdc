"""Safety analyses: collision risk, speeding, bans and dangerous driving.

Live analyses work on the live set (each plate's newest motion row, under a minute
old). Bans look at the last ten seconds of motion; dangerous driving scores each
reading from its speed, acceleration and lane flags over the previous 100 s.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import seconds_to_micros, to_micros, ts_micros
from roadwatch.operators import timeline
from roadwatch.operators.motion import MOTION_COLUMNS, live_vehicles, micros, motion_since, newest_per_plate, trailing
from roadwatch.operators.ordering import ordinal
from roadwatch.operators.readings import hot_plates
from roadwatch.rules import LITERAL, Rules

OVER_SPEED_COLUMNS = ["event_time", "road", "plate", "speed", "speed_limit", "collision_risk"]
RISK_COLUMNS = MOTION_COLUMNS + ["risk_counter", "risk_i", "dangerous_driving"]


def _speed_term(rules: Rules, col: str) -> Column:
    return F.abs(F.col(col)) if rules.absolute_speed else F.col(col)


def place_in_lane() -> Column:
    """A number that never falls in (pos, plate) order: the position, then the plate's first
    four bytes. It splits a jam even where every vehicle stands in one cell."""
    start = F.rpad(F.hex(F.substring(F.encode("plate", "UTF-8"), 1, 4)), 8, "0")
    return F.col("pos").cast("long") * F.lit(1 << 32) + F.conv(start, 16, 10).cast("long")


def lane_neighbours(live: DataFrame, rules: Rules = LITERAL, *, hot=None, lane=("road", "lane")) -> DataFrame:
    """Live rows that have a speed, each with the position and speed of the vehicle just
    behind it in the same road and lane (``prev_pos``, ``prev_speed``) and, when
    ``rules.reverse_looks_ahead``, of the one just ahead (``next_pos``, ``next_speed``).

    Road and lane NULLs form their own groups; order is position then plate, NULLs first.
    A (road, lane) with very many live vehicles is split into ranges of that order
    (``hot``: ``lane_hot_keys``), so a jammed road is not one task. ``lane`` names the
    columns that tell lanes apart, for live sets of several instants at once.
    """
    candidates = live.where(F.col("speed").isNotNull())
    leads = 1 if rules.reverse_looks_ahead else 0
    shifted = timeline.neighbours_within(
        candidates, list(lane), place_in_lane(), ["pos", "plate"], ["pos", "speed"], lags=1, leads=leads, hot=hot
    )
    renamed = {"pos_lag1": "prev_pos", "speed_lag1": "prev_speed", "pos_lead1": "next_pos", "speed_lead1": "next_speed"}
    return shifted.withColumnsRenamed({k: v for k, v in renamed.items() if k in shifted.columns})


def lane_hot_keys(log: DataFrame, as_of, rules: Rules = LITERAL):
    """(road, lane) groups to split for the lane order, judged from the log's readings of
    the live span (a pruned scan of three columns)."""
    upto = to_micros(as_of)
    recent = log.where(
        (F.col("event_time") <= ts_micros(upto)) & (F.col("event_time") > ts_micros(upto - seconds_to_micros(rules.live_s)))
    )
    return timeline.hot_keys(recent, ["road", "lane"], place_in_lane())


def collision_risk_column(rules: Rules = LITERAL) -> Column:
    """Risk flag of a vehicle from its neighbours. Literal rule: the vehicle behind,
    projected ``headway_s`` ahead, reaches this one (or, when it reverses, does not pass
    it). Corrected rule: the vehicle behind reaches it going forward, or the vehicle in
    front reaches it reversing."""
    h = F.lit(float(rules.headway_s))
    prev_pos, prev_speed = F.col("prev_pos"), F.col("prev_speed")
    if not rules.reverse_looks_ahead:
        reach = prev_pos + h * prev_speed
        return (
            F.when(prev_speed > 0, reach >= F.col("pos"))
            .when(prev_speed < 0, reach <= F.col("pos"))
            .otherwise(F.lit(False))
        )
    behind = (prev_speed > 0) & (prev_pos + h * prev_speed >= F.col("pos"))
    ahead = (F.col("next_speed") < 0) & (F.col("next_pos") + h * F.col("next_speed") <= F.col("pos"))
    return F.coalesce(behind, F.lit(False)) | F.coalesce(ahead, F.lit(False))


def collision_flags(live: DataFrame, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Every live vehicle with a speed, with its ``collision_risk`` flag."""
    flagged = lane_neighbours(live, rules, hot=hot).withColumn("collision_risk", collision_risk_column(rules))
    return flagged.select(*MOTION_COLUMNS, "collision_risk")


def collision_risks(flags: DataFrame) -> DataFrame:
    """The vehicles whose flag is true (the published list of collision risks)."""
    return flags.where(F.col("collision_risk"))


def over_speed(flags: DataFrame) -> DataFrame:
    """Flagged live vehicles whose absolute speed exceeds the road's limit. With one live
    row per plate this is already one row per (plate, road)."""
    return flags.where(F.abs(F.col("speed")) > F.col("speed_limit")).select(*OVER_SPEED_COLUMNS)


def lane_order(live: DataFrame) -> DataFrame:
    """Live vehicles with a speed, numbered in road, lane, position, plate order."""
    candidates = live.where(F.col("speed").isNotNull()).select("road", "lane", "pos", "plate", "speed")
    order = [F.col(c).asc_nulls_first() for c in ["road", "lane", "pos", "plate"]]
    return ordinal(candidates, order).select("ord", "road", "lane", "pos", "plate", "speed")


def is_speeding(rules: Rules = LITERAL) -> Column:
    return F.coalesce(_speed_term(rules, "speed") > F.col("speed_limit"), F.lit(False))


def speeding_onsets(recent: DataFrame, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Rows where a plate goes from not speeding (or no earlier row among ``recent``) to
    speeding. ``recent`` is the motion inside the ban window."""
    df = recent.select("plate", "event_time", "speed", "speed_limit").withColumns(
        {"_us": micros("event_time"), "_fast": is_speeding(rules)}
    )
    lagged = timeline.lag_within(df, ["plate"], "_us", ["_fast"], depth=1, hot=hot)
    onset = F.col("_fast") & ~F.coalesce(F.col("_fast_lag1"), F.lit(False))
    return lagged.where(onset).select("plate", "event_time", "speed", "speed_limit")


def ban_window(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Motion rows of the ban window (event time at or after ``as_of - ban_window_s``)."""
    since = to_micros(as_of) - seconds_to_micros(rules.ban_window_s)
    return motion_since(log, as_of, since, rules, inclusive=True, hot=hot)


def speeding_bans(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Banned plates at ``as_of`` straight from the reading log."""
    hot = hot_plates(log, as_of, to_micros(as_of) - seconds_to_micros(rules.ban_window_s)) if hot is None else hot
    return banned_vehicles(speeding_onsets(ban_window(log, as_of, rules, hot=hot), rules, hot=hot), rules)


def bans_from(recent: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Banned plates from motion rows covering at least the ban window before ``as_of``."""
    window = trailing(recent, as_of, rules.ban_window_s, inclusive=True)
    return banned_vehicles(speeding_onsets(window, rules, hot=hot), rules)


def banned_vehicles(onsets: DataFrame, rules: Rules = LITERAL) -> DataFrame:
    """Plates with at least ``ban_min_onsets`` onsets; recomputed at each as_of, so a ban
    lapses once the onsets leave the window."""
    return (
        onsets.groupBy("plate")
        .agg(F.count(F.lit(1)).alias("count_speeding"))
        .where(F.col("count_speeding") >= rules.ban_min_onsets)
    )


def _risk_window(rules: Rules) -> tuple[int, int]:
    return -seconds_to_micros(rules.risk_window_s), -seconds_to_micros(rules.risk_gap_s)


def risk_events(rows: DataFrame, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Adds ``risk_counter`` (0-3): one each for speed over ``safe_speed``, acceleration
    over ``safe_acceleration``, and a lane flag here while some row of the same plate in
    the previous window (``risk_window_s`` back to ``risk_gap_s`` back) has one too."""
    lower, upper = _risk_window(rules)
    df = rows.withColumn("_us", micros("event_time"))
    flagged = timeline.sum_between(
        df,
        ["plate"],
        "_us",
        {"_flags_before": F.when(F.col("lane_flag"), 1).otherwise(0)},
        lower,
        upper,
        count_name="_n_before",
        hot=hot,
    )
    speed = _speed_term(rules, "speed") > F.lit(float(rules.safe_speed))
    acc = _speed_term(rules, "acceleration") > F.lit(float(rules.safe_acceleration))
    lanes = F.col("lane_flag") & (F.col("_flags_before") > 0)
    counter = sum(F.when(c, 1).otherwise(0) for c in (speed, acc, lanes))
    return flagged.withColumn("risk_counter", counter.cast("int")).drop("_flags_before", "_n_before")


def rolling_risk(rows: DataFrame, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Adds ``risk_counter``, ``risk_i`` (sum of risk counters over the previous window,
    NULL when it is empty) and ``dangerous_driving`` (``risk_i >= risk_min_score``)."""
    lower, upper = _risk_window(rules)
    if hot is None:
        hot = timeline.hot_keys(rows, ["plate"], micros("event_time"))
    events = risk_events(rows, rules, hot=hot)
    summed = timeline.sum_between(
        events, ["plate"], "_us", {"_risk_sum": F.col("risk_counter")}, lower, upper, count_name="_n_before", hot=hot
    )
    risk_i = F.when(F.col("_n_before") > 0, F.col("_risk_sum")).cast("long")
    return (
        summed.withColumn("risk_i", risk_i)
        .withColumn("dangerous_driving", F.coalesce(F.col("risk_i") >= rules.risk_min_score, F.lit(False)))
        .drop("_risk_sum", "_n_before", "_us")
    )


def risk_rows(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Motion rows of the risk lookback (event time after ``as_of - risk_lookback_s``)."""
    since = to_micros(as_of) - seconds_to_micros(rules.risk_lookback_s)
    return motion_since(log, as_of, since, rules, hot=hot)


def status_span_s(rules: Rules = LITERAL) -> float:
    """Seconds of motion that the verdicts of live rows depend on: a live row's window
    reaches ``risk_window_s`` back, and so do the windows of the rows inside it."""
    return min(rules.risk_lookback_s, rules.live_s + 2 * rules.risk_window_s)


def driving_status_from(recent: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Driving status from motion rows covering at least ``status_span_s`` before ``as_of``
    (rows older than the span are ignored)."""
    since = to_micros(as_of) - seconds_to_micros(status_span_s(rules))
    rows = recent.where(micros("event_time") > F.lit(since))
    scored = rolling_risk(rows, rules, hot=hot)
    return newest_per_plate(trailing(scored, as_of, rules.live_s)).select(*RISK_COLUMNS)


def driving_status(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Every live vehicle with its newest risk score and verdict.

    The verdict of a live row depends on rows up to two risk windows earlier, so only
    ``live_s + 2 * risk_window_s`` of readings (within the lookback) are scored.
    """
    since = to_micros(as_of) - seconds_to_micros(status_span_s(rules))
    hot = hot_plates(log, as_of, since) if hot is None else hot
    return driving_status_from(motion_since(log, as_of, since, rules, hot=hot), as_of, rules, hot=hot)


def dangerous_vehicles(status: DataFrame) -> DataFrame:
    return status.where(F.col("dangerous_driving"))


def live_flags(log: DataFrame, as_of, rules: Rules = LITERAL) -> DataFrame:
    return collision_flags(live_vehicles(log, as_of, rules), rules, hot=lane_hot_keys(log, as_of, rules))


def flag_live_set(live: DataFrame, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Every live row with ``collision_risk`` (NULL for rows without a speed, which take
    no part in the lane order)."""
    flagged = collision_flags(live, rules, hot=hot)
    idle = live.where(F.col("speed").isNull()).select(*MOTION_COLUMNS, F.lit(None).cast("boolean").alias("collision_risk"))
    return flagged.unionByName(idle)


# Reference SQL (DuckDB), built on the motion CTE ``m`` of roadwatch.operators.motion.
LIVE_CTE = (
    ", live AS (SELECT * FROM m WHERE event_time > TIMESTAMPTZ '{as_of}' - INTERVAL 60 SECOND "
    "QUALIFY row_number() OVER (PARTITION BY plate ORDER BY event_time DESC) = 1)"
)
NEIGHBOURS_CTE = (
    ", nb AS (SELECT *, lag(pos) OVER w AS prev_pos, lag(speed) OVER w AS prev_speed, "
    "lead(pos) OVER w AS next_pos, lead(speed) OVER w AS next_speed FROM live WHERE speed IS NOT NULL "
    "WINDOW w AS (PARTITION BY road, lane ORDER BY pos NULLS FIRST, plate))"
)
FLAGS_CTE = (
    ", fl AS (SELECT event_time, road, lane, pos, plate, acceleration, speed, road_length, speed_limit, "
    "lane_flag, CASE WHEN prev_speed > 0 THEN prev_pos + 2e-6 * prev_speed >= pos "
    "WHEN prev_speed < 0 THEN prev_pos + 2e-6 * prev_speed <= pos ELSE false END AS collision_risk FROM nb)"
)
FLAGS_CORRECTED_CTE = (
    ", fl AS (SELECT event_time, road, lane, pos, plate, acceleration, speed, road_length, speed_limit, "
    "lane_flag, coalesce(prev_speed > 0 AND prev_pos + 2e0 * prev_speed >= pos, false) "
    "OR coalesce(next_speed < 0 AND next_pos + 2e0 * next_speed <= pos, false) AS collision_risk FROM nb)"
)
MOTION_COLS_SQL = "event_time, road, lane, pos, plate, acceleration, speed, road_length, speed_limit, lane_flag"
OVER_SPEED_SELECT = (
    " SELECT event_time, road, plate, speed, speed_limit, collision_risk FROM fl WHERE abs(speed) > speed_limit"
)
LANE_NEIGHBOURS_SQL_TAIL = " SELECT " + MOTION_COLS_SQL + ", prev_pos, prev_speed FROM nb"
LANE_ORDER_SQL_TAIL = (
    " SELECT row_number() OVER (ORDER BY road NULLS FIRST, lane NULLS FIRST, pos NULLS FIRST, plate) AS ord, "
    "road, lane, pos, plate, speed FROM live WHERE speed IS NOT NULL"
)
ONSETS_CTE = (
    ", fast AS (SELECT plate, event_time, speed, speed_limit, coalesce({speed} > speed_limit, false) AS f "
    "FROM m WHERE event_time >= TIMESTAMPTZ '{as_of}' - INTERVAL 10 SECOND), "
    "ons AS (SELECT plate, event_time, speed, speed_limit FROM fast "
    "QUALIFY f AND NOT coalesce(lag(f) OVER (PARTITION BY plate ORDER BY event_time), false))"
)
BANNED_SQL_TAIL = (
    " SELECT plate, count(*) AS count_speeding FROM ons GROUP BY plate HAVING count(*) >= 10"
)
RISK_CTE = (
    ", rr AS (SELECT * FROM m WHERE event_time > TIMESTAMPTZ '{as_of}' - INTERVAL 10000 SECOND), "
    "re AS (SELECT *, (CASE WHEN {speed} > 100 THEN 1 ELSE 0 END) + (CASE WHEN {acc} > 100 THEN 1 ELSE 0 END) "
    "+ (CASE WHEN lane_flag AND max(CASE WHEN lane_flag THEN 1 END) OVER rw = 1 THEN 1 ELSE 0 END) AS risk_counter "
    "FROM rr WINDOW rw AS (PARTITION BY plate ORDER BY event_time "
    "RANGE BETWEEN INTERVAL 100 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING)), "
    "ri AS (SELECT *, CAST(sum(risk_counter) OVER rw AS BIGINT) AS risk_i FROM re "
    "WINDOW rw AS (PARTITION BY plate ORDER BY event_time "
    "RANGE BETWEEN INTERVAL 100 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING)), "
    "rk AS (SELECT *, coalesce(risk_i >= 6, false) AS dangerous_driving FROM ri), "
    "ds AS (SELECT " + MOTION_COLS_SQL + ", CAST(risk_counter AS INTEGER) AS risk_counter, risk_i, dangerous_driving "
    "FROM rk WHERE event_time > TIMESTAMPTZ '{as_of}' - INTERVAL 60 SECOND "
    "QUALIFY row_number() OVER (PARTITION BY plate ORDER BY event_time DESC) = 1)"
)
