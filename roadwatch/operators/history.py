"""Reports over a vehicle's or road's whole history: trips, fines, shared plates, usual
speeds, trouble spots and restated days.

They read the recent log and the older history together (``readings.all_readings``).
Per-plate order runs through ``timeline``, so the factory-default plate is spread
over many tasks like in the live analyses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import MICROS, micros, seconds_to_micros, ts_micros
from roadwatch.operators import motion as M
from roadwatch.operators import safety as S
from roadwatch.operators import timeline
from roadwatch.operators.readings import hot_plates, upsert_readings
from roadwatch.rules import LITERAL, Rules

TRIP_GAP_S = 60.0
CLASH_S = 60.0
STRETCH_CELLS = 50
HOUR, DAY = 3600 * MICROS, 86_400 * MICROS


def vehicle_trips(readings: DataFrame, *, gap_s: float = TRIP_GAP_S, hot=None) -> DataFrame:
    """One row per trip: a plate's readings that follow each other in under ``gap_s``.

    ``cells`` adds up the forward moves between neighbouring readings on one road; a fall
    in position (a wrap at the road's end or a glitch) adds nothing.
    """
    hot = hot_plates(readings) if hot is None else hot
    rows = readings.select("plate", "road", "pos", micros("event_time").alias("_us"))
    rows = timeline.lag_within(rows, ["plate"], "_us", ["_us", "road", "pos"], depth=1, hot=hot)
    starts = F.coalesce(F.col("_us") - F.col("_us_lag1") >= seconds_to_micros(gap_s), F.lit(True))
    moved = F.col("pos").cast("long") - F.col("pos_lag1")
    counts = ~starts & (F.col("road") == F.col("road_lag1")) & (moved > 0)
    rows = rows.select("plate", "_us", "road", starts.alias("_starts"), F.when(counts, moved).otherwise(0).alias("_moved"))
    rows = timeline.running_sum(rows, ["plate"], "_us", {"_trip": F.col("_starts").cast("int")}, hot=hot)
    on_road = F.when(F.col("road").isNotNull(), F.col("_us"))
    return rows.groupBy("plate", "_trip").agg(
        ts_micros(F.min("_us")).alias("trip_start"),
        ts_micros(F.max("_us")).alias("trip_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min_by("road", on_road).alias("first_road"),
        F.max_by("road", on_road).alias("last_road"),
        F.count_distinct("road").alias("n_roads"),
        F.sum("_moved").alias("cells"),
    ).drop("_trip")


def fines_ledger(readings: DataFrame, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Every plate with a fine: how many it has, the newest, and when it first earned a
    ban. A fine is due whenever a vehicle starts to speed; ``ban_min_onsets`` fines within
    ``ban_window_s`` earn a ban, which stays on record."""
    hot = hot_plates(readings) if hot is None else hot
    fines = S.speeding_onsets(M.vehicle_motion(readings, rules, hot=hot), rules, hot=hot)
    fines = fines.select("plate", "event_time", micros("event_time").alias("_us"))
    before = rules.ban_min_onsets - 1
    fines = timeline.lag_within(fines, ["plate"], "_us", ["_us"], depth=before, hot=hot)
    banned = F.col("_us") - F.col(f"_us_lag{before}") <= seconds_to_micros(rules.ban_window_s)
    return fines.groupBy("plate").agg(
        F.count(F.lit(1)).alias("n_fines"),
        F.max("event_time").alias("last_fine"),
        F.min(F.when(banned, F.col("event_time"))).alias("first_ban"),
    )


def road_hours(motion_rows: DataFrame) -> DataFrame:
    """Each road's mean absolute speed per hour beside the median of the same road and hour
    of day on all other dates (``usual_speed``, from ``n_days`` dates)."""
    hour = F.floor(micros("event_time") / F.lit(HOUR))
    hours = motion_rows.where(F.col("speed").isNotNull()).groupBy("road", hour.alias("_hour")).agg(F.avg(F.abs("speed")).alias("mean_speed"))
    # One entry per date, in order of speed: the median without an entry needs no second sort.
    days = hours.groupBy("road", F.pmod("_hour", F.lit(24)).alias("_of_day")).agg(
        F.sort_array(F.collect_list(F.struct("mean_speed", "_hour"))).alias("_days")
    )
    rows = days.select("road", "_days", (F.size("_days") - 1).alias("n"), F.posexplode("_days").alias("_i", "_own"))

    def other(k: Column) -> Column:
        return F.get("_days", F.when(k < F.col("_i"), k).otherwise(k + 1))["mean_speed"]

    low, high = F.floor((F.col("n") - 1) / 2).cast("int"), F.floor(F.col("n") / 2).cast("int")
    return rows.select(
        ts_micros(F.col("_own._hour") * F.lit(HOUR)).alias("hour"),
        "road",
        F.col("_own.mean_speed").alias("mean_speed"),
        F.when(F.col("n") > 0, (other(low) + other(high)) / 2).alias("usual_speed"),
        F.col("n").cast("long").alias("n_days"),
    )


def shared_plates(readings: DataFrame, *, within_s: float = CLASH_S) -> DataFrame:
    """Plates that several vehicles seem to send: after a reading on another road, the plate
    is back on a road where it was at most ``within_s`` ago."""
    rows = readings.where(F.col("road").isNotNull()).select("plate", "road", "event_time", micros("event_time").alias("_us"))
    rows = timeline.lag_within(rows, ["plate"], "_us", ["road"], depth=1, name="_other_{col}", hot=hot_plates(readings))
    rows = timeline.lag_within(rows, ["plate", "road"], "_us", ["_us"], depth=1, name="_last{col}")
    clash = (F.col("road") != F.col("_other_road")) & (F.col("_us") - F.col("_last_us") <= seconds_to_micros(within_s))
    return rows.where(clash).groupBy("plate").agg(
        F.count(F.lit(1)).alias("n_clashes"), F.min("event_time").alias("first_clash"), F.max("event_time").alias("last_clash")
    )


def road_hotspots(readings: DataFrame, rules: Rules = LITERAL, *, stretch: int = STRETCH_CELLS, hot=None) -> DataFrame:
    """Stationary readings and collision flags per day, road and stretch of cells.

    Collision flags are taken at every full span of ``rules.live_s`` (a minute). A reading is
    live at exactly one of these instants, so all live sets come from one grouping.
    """
    hot = hot_plates(readings) if hot is None else hot
    live_us = F.lit(seconds_to_micros(rules.live_s))
    instant = F.ceil(micros("event_time") / live_us).alias("_instant")
    rows = M.vehicle_motion(readings, rules, hot=hot).select("*", instant)
    others = [c for c in rows.columns if c not in ("plate", "_instant")]
    newest = F.max_by(F.struct(*others), F.col("event_time"))
    live = rows.groupBy("_instant", "plate").agg(newest.alias("_r")).select("_instant", "plate", "_r.*")
    lane = ["_instant", "road", "lane"]
    busy = timeline.hot_keys(readings.select("*", instant), lane, S.place_in_lane())
    flagged = S.lane_neighbours(live, rules, hot=busy, lane=lane).where(S.collision_risk_column(rules))
    found = rows.where(F.col("speed") == 0).select("event_time", "road", "pos", F.lit(1).alias("stationary"), F.lit(0).alias("flag"))
    found = found.unionByName(flagged.select("event_time", "road", "pos", F.lit(0).alias("stationary"), F.lit(1).alias("flag")))
    return found.where(F.col("road").isNotNull() & F.col("pos").isNotNull()).groupBy(
        utc_date(utc_day("event_time")).alias("day"), "road", F.floor(F.col("pos") / stretch).cast("int").alias("stretch")
    ).agg(F.sum("stationary").alias("n_stationary"), F.sum("flag").alias("n_collision_flags"))


def utc_day(time) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(micros(time) / F.lit(DAY)).cast("int")


def utc_date(day: Column) -> Column:
    return F.date_from_unix_date(day)


def restated_road_days(history: DataFrame, rules: Rules = LITERAL) -> DataFrame:
    """Each day's road report as it stood when the day closed, and with all rows that
    landed later.

    The closing report of a day needs that day's rows landed by midnight and, for the first
    speed of each plate, the plate's newest earlier reading known by then. That reading is a
    running maximum over days, so no day reads the history before it again.
    """
    columns = ["arrival_seq", "event_time", "plate", "road", "lane", "pos", "road_length", "speed_limit"]
    rows = history.select(*columns, utc_day("event_time").alias("_day"), utc_day("ingest_time").alias("_landed"))
    in_time = rows.where(F.col("_landed") <= F.col("_day"))
    # The first day on which a row can be the reading before that day.
    usable = rows.groupBy("plate", F.greatest(F.col("_day") + 1, "_landed").alias("_day")).agg(
        F.max(F.struct("event_time", *[c for c in columns if c not in ("event_time", "plate")])).alias("_last")
    )
    days = in_time.select("plate", "_day").distinct().withColumn("_asked", F.lit(True))
    so_far = Window.partitionBy("plate").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = usable.join(days, ["plate", "_day"], "full").select("plate", "_day", "_asked", F.max("_last").over(so_far).alias("_last"))
    known = known.where(F.col("_asked") & F.col("_last").isNotNull()).select("plate", "_day", "_last.*")

    closing = _stored(in_time, "_day").withColumn("_counts", F.lit(True)).unionByName(
        known.withColumn("_counts", F.lit(False)), allowMissingColumns=True
    )
    closing = _speeds(closing, ["plate", "_day"], rules).where("_counts").withColumn("_closing", F.lit(True))
    final = _speeds(_stored(rows, "_day"), ["plate"], rules).withColumn("_closing", F.lit(False))
    both = closing.drop("_counts").unionByName(final)

    def figures(name: str, chosen: Column) -> list[Column]:
        return [
            F.count_if(chosen).alias(f"n_readings_{name}"),
            F.avg(F.when(chosen, F.abs("speed"))).alias(f"mean_speed_{name}"),
            F.count_if(chosen & F.coalesce(F.col("speed") == 0, F.lit(False))).alias(f"n_accidents_{name}"),
        ]

    report = both.groupBy("_day", "road").agg(*figures("closing", F.col("_closing")), *figures("final", ~F.col("_closing")))
    names = [f"{c}_{v}" for c in ("n_readings", "mean_speed", "n_accidents") for v in ("closing", "final")]
    return report.select(utc_date(F.col("_day")).alias("day"), "road", *names)


def _stored(rows: DataFrame, day: str) -> DataFrame:
    """One reading per (plate, event_time), the last landing winning, with its day."""
    return upsert_readings(rows).withColumn(day, utc_day("event_time"))


def _speeds(rows: DataFrame, keys: list[str], rules: Rules) -> DataFrame:
    kept = [c for c in ("_day", "_counts") if c in rows.columns]
    rows = rows.select("plate", *kept, "road", "pos", "lane", micros("event_time").alias("_us"))
    rows = timeline.lag_within(rows, keys, "_us", ["_us", "pos", "lane", "road"], depth=2)
    return rows.select(*kept, "road", M.motion_columns(rows, rules)["speed"].alias("speed"))


# Reference SQL (DuckDB). ``r`` holds the stored readings of both tables.
ALL_READINGS_CTE = """
WITH u AS (SELECT event_time, plate, road, lane, pos, speed_limit, arrival_seq, 1 AS recent FROM position_log
  UNION ALL SELECT event_time, plate, road, lane, pos, speed_limit, arrival_seq, 0 FROM position_history),
r AS (SELECT * FROM u WHERE event_time <= TIMESTAMPTZ '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY plate, event_time ORDER BY recent DESC, arrival_seq DESC) = 1),
"""
_SPEED = "(pos - lag(pos) OVER w) / ((epoch_us(event_time) - lag(epoch_us(event_time)) OVER w) / 1e6 + 1e-1) AS speed"
_BY_PLATE = "WINDOW w AS (PARTITION BY plate ORDER BY event_time)"
VEHICLE_TRIPS_SQL = ALL_READINGS_CTE + f"""
g AS (SELECT *, coalesce(epoch_us(event_time) - lag(epoch_us(event_time)) OVER w >= 60000000, true) AS starts,
  CASE WHEN road = lag(road) OVER w THEN greatest(pos - lag(pos) OVER w, 0) END AS moved FROM r {_BY_PLATE}),
t AS (SELECT *, sum(starts::INT) OVER w AS trip FROM g {_BY_PLATE})
SELECT plate, min(event_time) AS trip_start, max(event_time) AS trip_end, count(*) AS n_readings,
  arg_min(road, event_time) FILTER (WHERE road IS NOT NULL) AS first_road,
  arg_max(road, event_time) FILTER (WHERE road IS NOT NULL) AS last_road, count(DISTINCT road) AS n_roads,
  CAST(coalesce(sum(moved) FILTER (WHERE NOT starts), 0) AS BIGINT) AS cells
FROM t GROUP BY plate, trip
"""
FINES_LEDGER_SQL = ALL_READINGS_CTE + f"""
m AS (SELECT *, {_SPEED} FROM r {_BY_PLATE}),
s AS (SELECT *, coalesce(speed > speed_limit, false) AS fast FROM m),
f AS (SELECT plate, event_time FROM s QUALIFY fast AND NOT lag(fast, 1, false) OVER (PARTITION BY plate ORDER BY event_time)),
c AS (SELECT *, count(*) OVER (PARTITION BY plate ORDER BY event_time RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND CURRENT ROW) AS n FROM f)
SELECT plate, count(*) AS n_fines, max(event_time) AS last_fine, min(event_time) FILTER (WHERE n >= 10) AS first_ban FROM c GROUP BY plate
"""
ROAD_HOURS_SQL = ALL_READINGS_CTE + f"""
m AS (SELECT *, {_SPEED} FROM r {_BY_PLATE}),
h AS (SELECT epoch_us(event_time) // 3600000000 AS h, road, avg(abs(speed)) AS mean_speed FROM m WHERE speed IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(a.h * 3600000000) AS hour, a.road, any_value(a.mean_speed) AS mean_speed,
  median(b.mean_speed) AS usual_speed, count(b.h) AS n_days
FROM h a LEFT JOIN h b ON a.road IS NOT DISTINCT FROM b.road AND a.h % 24 = b.h % 24 AND a.h <> b.h GROUP BY a.h, a.road
"""
SHARED_PLATES_SQL = """
WITH r AS (SELECT * FROM position_log WHERE event_time <= TIMESTAMPTZ '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY plate, event_time ORDER BY arrival_seq DESC) = 1),
p AS (SELECT plate, road, event_time, lag(road) OVER (PARTITION BY plate ORDER BY event_time) AS road1,
  lag(event_time) OVER (PARTITION BY plate, road ORDER BY event_time) AS seen FROM r WHERE road IS NOT NULL)
SELECT plate, count(*) AS n_clashes, min(event_time) AS first_clash, max(event_time) AS last_clash
FROM p WHERE road <> road1 AND event_time - seen <= INTERVAL 60 SECOND GROUP BY plate
"""
ROAD_HOTSPOTS_SQL = f"""
WITH r AS (SELECT * FROM position_history QUALIFY row_number() OVER (PARTITION BY plate, event_time ORDER BY arrival_seq DESC) = 1),
m AS (SELECT *, CAST(ceil(epoch_us(event_time) / 6e7) AS BIGINT) AS minute, {_SPEED} FROM r {_BY_PLATE}),
live AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY minute, plate ORDER BY event_time DESC) = 1),
n AS (SELECT *, lag(pos) OVER w AS pos1, lag(speed) OVER w AS speed1 FROM live WHERE speed IS NOT NULL
  WINDOW w AS (PARTITION BY minute, road, lane ORDER BY pos NULLS FIRST, plate)),
x AS (SELECT event_time, road, pos, 1 AS stationary, 0 AS flag FROM m WHERE speed = 0
  UNION ALL SELECT event_time, road, pos, 0, 1 FROM n WHERE (speed1 > 0 AND pos1 + 2e-6 * speed1 >= pos) OR (speed1 < 0 AND pos1 + 2e-6 * speed1 <= pos))
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, road, CAST(floor(pos / 50) AS INTEGER) AS stretch,
  CAST(sum(stationary) AS BIGINT) AS n_stationary, CAST(sum(flag) AS BIGINT) AS n_collision_flags
FROM x WHERE road IS NOT NULL AND pos IS NOT NULL GROUP BY ALL
"""
RESTATED_ROAD_DAYS_SQL = f"""
WITH h AS (SELECT *, epoch_us(event_time) // 86400000000 AS day, epoch_us(ingest_time) // 86400000000 AS landed FROM position_history),
v AS (SELECT DISTINCT day AS version FROM h UNION ALL SELECT NULL),
r AS (SELECT version, h.* FROM v JOIN h ON version IS NULL OR landed <= version
  QUALIFY row_number() OVER (PARTITION BY version, plate, event_time ORDER BY arrival_seq DESC) = 1),
m AS (SELECT *, {_SPEED} FROM r WINDOW w AS (PARTITION BY version, plate ORDER BY event_time)),
k AS (SELECT *, version IS NOT NULL AS closing FROM m WHERE version IS NULL OR version = day)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, road,
  count(*) FILTER (WHERE closing) AS n_readings_closing, count(*) FILTER (WHERE NOT closing) AS n_readings_final,
  avg(abs(speed)) FILTER (WHERE closing) AS mean_speed_closing, avg(abs(speed)) FILTER (WHERE NOT closing) AS mean_speed_final,
  count(*) FILTER (WHERE closing AND speed = 0) AS n_accidents_closing, count(*) FILTER (WHERE NOT closing AND speed = 0) AS n_accidents_final
FROM k GROUP BY k.day, road
"""
