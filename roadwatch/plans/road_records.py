"""What is kept per road and day: the limits that vehicles report, and summaries of the
traffic from which any span of days can be answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.storage import checkpointed
from roadwatch.operators.history import ALL_READINGS_CTE, utc_date, utc_day
from roadwatch.operators.ordering import broadcast_if_small
from roadwatch.sources.roads import ROAD_LINES_CTE
from roadwatch.sources.versions import write_new

WEEK_DAYS = 7
LIMIT_QUANTILE = 0.85
# Standard errors of about 1.6 % of the vehicles and 0.4 % of the speeds' ranks.
PLATE_SKETCH_LG_K = 12
SPEED_SKETCH_K = 800


def road_limits(readings: DataFrame, roads: DataFrame, root: str) -> DataFrame:
    """Periods in which each road kept one speed limit, with the road file's limit.

    The limit in force on a day is the one that most readings state, the lowest of equals.
    Readings that state another one are written under ``root/contradicting``. ``roads`` holds
    one line per road.
    """
    stated = readings.where(F.col("road").isNotNull() & F.col("speed_limit").isNotNull())
    stated = stated.select("plate", "event_time", "road", utc_day("event_time").alias("_day"), "speed_limit")
    counts = stated.groupBy("road", "_day", "speed_limit").agg(F.count(F.lit(1)).alias("_n"))
    most = F.max(F.struct("_n", (-F.col("speed_limit")).alias("_low")))
    days = counts.groupBy("road", "_day").agg(most.alias("_most"), F.sum("_n").alias("_n"))
    days = checkpointed(days.select("road", "_day", (-F.col("_most._low")).alias("in_force"), "_n", (F.col("_n") - F.col("_most._n")).alias("_others")))
    against = stated.join(broadcast_if_small(days.select("road", "_day", "in_force")), ["road", "_day"])
    against = against.where(F.col("speed_limit") != F.col("in_force"))
    write_new(against.select("plate", "event_time", "road", "speed_limit", "in_force"), f"{root}/contradicting")

    by_day = Window.partitionBy("road").orderBy("_day")  # one row per day
    changed = F.coalesce(F.col("in_force") != F.lag("in_force").over(by_day), F.lit(True)).cast("int")
    periods = days.withColumn("_changed", changed).withColumn("_period", F.sum("_changed").over(by_day))
    periods = periods.groupBy("road", "_period").agg(
        utc_date(F.min("_day")).alias("valid_from"),
        utc_date(F.max("_day")).alias("valid_to"),
        F.first("in_force").alias("speed_limit"),
        F.sum("_n").alias("n_readings"),
        F.sum("_others").alias("n_contradicting"),
    ).drop("_period")
    known = roads.select(F.col("road_name").alias("road"), F.col("speed_limit").alias("world_speed_limit"))
    return periods.join(broadcast_if_small(known), "road", "left")


def summarise_road_days(motion_rows: DataFrame, root: str) -> DataFrame:
    """Write one summary per road and day under ``root/summaries``: the number of readings and
    sketches of the plates and of the speeds above zero. Each is a few kilobytes at most,
    however busy the road."""
    moving = F.when(F.col("speed") > 0, F.col("speed"))
    days = motion_rows.where(F.col("road").isNotNull()).groupBy(utc_date(utc_day("event_time")).alias("day"), "road").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.hll_sketch_agg("plate", PLATE_SKETCH_LG_K).alias("plates"),
        F.kll_sketch_agg_double(moving, SPEED_SKETCH_K).alias("speeds"),
    )
    return motion_rows.sparkSession.read.parquet(write_new(days, f"{root}/summaries"))


def road_spans(summaries: DataFrame, n_days: int = WEEK_DAYS) -> DataFrame:
    """For each road and day with traffic, the ``n_days`` days up to it, from summaries alone:
    readings, distinct vehicles (estimated) and the speed that 85 % of readings keep to."""
    wanted = summaries.select("day", "road")
    reach = F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
    spread = summaries.select("*", reach.alias("_later")).withColumn("day", F.date_add("day", F.col("_later")))
    merged = spread.join(wanted, ["day", "road"], "left_semi").groupBy("day", "road").agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_sketch_estimate(F.hll_union_agg("plates")).cast("double").alias("n_vehicles_est"),
        F.kll_merge_agg_double("speeds", SPEED_SKETCH_K).alias("_speeds"),
    )
    any_speed = F.kll_sketch_get_n_double("_speeds") > 0
    p85 = F.when(any_speed, F.kll_sketch_get_quantile_double("_speeds", F.lit(LIMIT_QUANTILE)))
    return merged.select("day", "road", "n_readings", "n_vehicles_est", p85.alias("p85_speed"))


# Reference SQL (DuckDB).
ROAD_LIMITS_SQL = ROAD_LINES_CTE + ", " + ALL_READINGS_CTE.replace("WITH ", "", 1) + """
c AS (SELECT road, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, speed_limit, count(*) AS n FROM r
  WHERE road IS NOT NULL AND speed_limit IS NOT NULL GROUP BY ALL),
d AS (SELECT *, sum(n) OVER (PARTITION BY road, day) AS total FROM c
  QUALIFY row_number() OVER (PARTITION BY road, day ORDER BY n DESC, speed_limit) = 1),
e AS (SELECT *, coalesce(speed_limit <> lag(speed_limit) OVER (PARTITION BY road ORDER BY day), true) AS changed FROM d),
f AS (SELECT *, sum(changed::INT) OVER (PARTITION BY road ORDER BY day) AS period FROM e)
SELECT f.road, min(day) AS valid_from, max(day) AS valid_to, any_value(f.speed_limit) AS speed_limit, CAST(sum(total) AS BIGINT) AS n_readings,
  CAST(sum(total - n) AS BIGINT) AS n_contradicting, any_value(latest.speed_limit) AS world_speed_limit
FROM f LEFT JOIN latest ON f.road = latest.road_name GROUP BY f.road, period
"""
# The exact figures that the summaries estimate.
ROAD_WEEKS_SQL = ALL_READINGS_CTE + """
m AS (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN road = lag(road) OVER w
  THEN (pos - lag(pos) OVER w) / ((epoch_us(event_time) - lag(epoch_us(event_time)) OVER w) / 1e6) END AS speed
  FROM r WINDOW w AS (PARTITION BY plate ORDER BY event_time)),
d AS (SELECT DISTINCT day, road FROM m WHERE road IS NOT NULL)
SELECT d.day, d.road, count(*) AS n_readings, count(DISTINCT plate) AS n_vehicles, list(speed) FILTER (WHERE speed > 0) AS speeds
FROM d JOIN m ON m.road = d.road AND m.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
"""
