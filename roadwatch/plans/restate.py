"""Daily road reports that are written when a day closes and restated when late readings
have changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.history import restated_road_days
from roadwatch.rules import LITERAL, Rules
from roadwatch.sources.versions import committed, new_id, write_new

FIGURES = ["n_readings", "mean_speed", "n_accidents"]


def restate_road_days(history: DataFrame, root: str, rules: Rules = LITERAL) -> DataFrame:
    """Write every day's closing report under ``root/days``, then the final report of those
    days that late rows changed. Returns both versions side by side."""
    spark = history.sparkSession
    both = spark.read.parquet(write_new(restated_road_days(history, rules), f"{root}/compared"))
    changed = [~F.col(f"{f}_closing").eqNullSafe(F.col(f"{f}_final")) for f in FIGURES]
    late = both.where(changed[0] | changed[1] | changed[2]).select("day").distinct()
    for version, rows in (("closing", both), ("final", both.join(late, "day", "left_semi"))):
        report = rows.where(F.col(f"n_readings_{version}") > 0)
        report = report.select("day", "road", *[F.col(f"{f}_{version}").alias(f) for f in FIGURES])
        report.repartition("day").write.partitionBy("day").mode("errorifexists").parquet(new_version(root))
    return both


def new_version(root: str) -> str:
    return f"{root}/days/v={new_id()}"


def current_road_days(spark: SparkSession, root: str) -> DataFrame:
    """The newest report of every day."""
    folder = f"{root}/days"
    paths = [f"{folder}/v={v}" for v in committed(spark, folder, "v=")]
    rows = spark.read.option("basePath", folder).parquet(*paths)
    newest = rows.groupBy("day").agg(F.max("v").alias("v"))  # one row per day
    return rows.join(newest, ["day", "v"]).select("day", "road", *FIGURES)
