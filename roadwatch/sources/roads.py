"""The road definition file: one space-separated line per road, no header.

``road_name lanes_f lanes_b length speed_limit prob_of_new_car prob_of_changing_lane
prob_of_collision car_speed_min car_speed_max car_acc_min car_acc_max
collision_fix_time``; numbers may be zero-padded or negative. A road can appear again
later in the file; the later valid line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROAD_INT_FIELDS = [
    "lanes_f",
    "lanes_b",
    "length",
    "speed_limit",
    "prob_of_new_car",
    "prob_of_changing_lane",
    "prob_of_collision",
    "car_speed_min",
    "car_speed_max",
    "car_acc_min",
    "car_acc_max",
    "collision_fix_time",
]
ROAD_COLUMNS = ["line_no", "road_name", *ROAD_INT_FIELDS]
_FIELD = r"^-?[0-9]+$"


def road_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` rows of a road file. The file is a small fixed dimension, so it
    is read whole and split into numbered lines."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", "\n", -1)).alias("_i", "line")).select(
        (F.col("_i") + 1).cast("int").alias("line_no"), "line"
    )


def parse_road_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields and ``valid``: trailing blanks and carriage returns are
    removed, the rest split on single spaces; valid lines have 13 fields, the last twelve
    32-bit integers (leading zeros and a minus sign allowed)."""
    f = F.split(F.regexp_replace("line", r"\s+$", ""), " ", -1)
    ints = {c: F.get(f, i + 1) for i, c in enumerate(ROAD_INT_FIELDS)}
    valid = F.size(f) == 13
    for e in ints.values():
        valid = valid & F.coalesce(e.rlike(_FIELD), F.lit(False)) & e.try_cast("int").isNotNull()
    return lines.select(
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        F.get(f, 0).alias("road_name"),
        *[F.when(valid, e).try_cast("int").alias(c) for c, e in ints.items()],
        valid.alias("valid"),
    )


def read_roads(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, repeated roads included."""
    parsed = parse_road_lines(lines)
    return parsed.where("valid").select(*ROAD_COLUMNS)


def road_rejects(lines: DataFrame) -> DataFrame:
    """Lines kept aside: blank, truncated or malformed, with their line number."""
    return parse_road_lines(lines).where("not valid").select("line_no", "line")


def latest_roads(roads: DataFrame) -> DataFrame:
    """One row per road name: its valid line with the greatest line number."""
    others = [c for c in ROAD_COLUMNS if c != "road_name"]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("line_no"))
    return roads.groupBy("road_name").agg(latest.alias("_r")).select(
        "road_name", *[F.col(f"_r.{c}").alias(c) for c in others]
    )


# Reference SQL (DuckDB) for the typed road lines.
ROAD_LINES_CTE = r"""
WITH s AS (SELECT line_no, string_split(regexp_replace(line, '\s+$', ''), ' ') AS f FROM world_file),
v AS (SELECT line_no, f FROM s WHERE len(f) = 13
  AND list_bool_and([regexp_full_match(x, '-?[0-9]+') FOR x IN f[2:13]])),
rd AS (SELECT CAST(line_no AS INTEGER) AS line_no, f[1] AS road_name,
  CAST(f[2] AS INTEGER) AS lanes_f, CAST(f[3] AS INTEGER) AS lanes_b, CAST(f[4] AS INTEGER) AS length,
  CAST(f[5] AS INTEGER) AS speed_limit, CAST(f[6] AS INTEGER) AS prob_of_new_car,
  CAST(f[7] AS INTEGER) AS prob_of_changing_lane, CAST(f[8] AS INTEGER) AS prob_of_collision,
  CAST(f[9] AS INTEGER) AS car_speed_min, CAST(f[10] AS INTEGER) AS car_speed_max,
  CAST(f[11] AS INTEGER) AS car_acc_min, CAST(f[12] AS INTEGER) AS car_acc_max,
  CAST(f[13] AS INTEGER) AS collision_fix_time FROM v),
latest AS (SELECT * FROM rd QUALIFY row_number() OVER (PARTITION BY road_name ORDER BY line_no DESC) = 1)
"""
READ_ROADS_SQL = ROAD_LINES_CTE + "SELECT * FROM rd"
