"""The results store: published lists and counts, read by the monitoring page.

A refresh writes all its results into a new snapshot folder and commits it last with
a marker table; readers take the newest committed snapshot, so they never see two
refreshes mixed. Nothing is overwritten or deleted. Lists are comma-separated text tables with a header; counts and
freshness stamps are one Parquet table. Everything is read back with declared schemas,
so plates and roads keep their leading zeros and NULL stays NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from roadwatch.sources.versions import latest, new_id, write_new

_MOTION_FIELDS = [
    T.StructField("event_time", T.TimestampType()),
    T.StructField("road", T.StringType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("plate", T.StringType()),
    T.StructField("acceleration", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("road_length", T.IntegerType()),
    T.StructField("speed_limit", T.IntegerType()),
    T.StructField("lane_flag", T.BooleanType()),
]

LIST_SCHEMAS: dict[str, T.StructType] = {
    "list_over_speed": T.StructType(
        [
            T.StructField("event_time", T.TimestampType()),
            T.StructField("road", T.StringType()),
            T.StructField("plate", T.StringType()),
            T.StructField("speed", T.DoubleType()),
            T.StructField("speed_limit", T.IntegerType()),
            T.StructField("collision_risk", T.BooleanType()),
        ]
    ),
    "list_collisions_risk": T.StructType(_MOTION_FIELDS + [T.StructField("collision_risk", T.BooleanType())]),
    "top_100": T.StructType([T.StructField("plate", T.StringType()), T.StructField("n_roads", T.LongType())]),
    "list_banned_cars": T.StructType(
        [T.StructField("plate", T.StringType()), T.StructField("count_speeding", T.LongType())]
    ),
    "list_roads": T.StructType(
        [
            T.StructField("road", T.StringType()),
            T.StructField("mean_speed", T.DoubleType()),
            T.StructField("n_accidents", T.LongType()),
            T.StructField("avg_traversal_time", T.DoubleType()),
        ]
    ),
    "list_dangerous_cars": T.StructType(
        _MOTION_FIELDS
        + [
            T.StructField("risk_counter", T.IntegerType()),
            T.StructField("risk_i", T.LongType()),
            T.StructField("dangerous_driving", T.BooleanType()),
        ]
    ),
}
COUNT_NAMES = ["n_roads", "n_cars", "n_collisions_risk", "n_over_speed"]
RESULT_NAMES = COUNT_NAMES + [
    "list_over_speed",
    "list_collisions_risk",
    "top_100",
    "list_banned_cars",
    "list_roads",
    "list_dangerous_cars",
]
KPI_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("stamp", T.TimestampType()),
    ]
)
_CSV = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE, _CSV_READ = _CSV | {"emptyValue": '""'}, _CSV | {"emptyValue": "", "multiLine": "true"}


def publish_table(df: DataFrame, path: str) -> str:
    """Publish a list under ``path`` as a comma-separated table with a header. Each
    publication is a new version; readers see only the newest, so it replaces the
    previous one without deleting anything."""
    return write_new(df, path, "csv", **_CSV_WRITE)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest published version of a list with its declared types; empty (typed)
    when nothing was published."""
    newest = latest(spark, path)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**_CSV_READ).csv(newest)


class ResultsStore:
    """Snapshots of published results under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, set[str]] = {}  # results by snapshot, until it is committed

    def new_snapshot(self, prefix: str | None = None) -> str:
        """A fresh snapshot id (after ``prefix`` when given); ids sort in creation order."""
        return f"{prefix}-{new_id()}" if prefix else new_id()

    def _dir(self, snapshot: str) -> str:
        return os.path.join(self.root, "snapshots", snapshot)

    def write_list(self, snapshot: str, name: str, df: DataFrame) -> None:
        schema = LIST_SCHEMAS[name]
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        typed.write.mode("errorifexists").options(**_CSV_WRITE).csv(os.path.join(self._dir(snapshot), name))
        self._written.setdefault(snapshot, set()).add(name)

    def write_kpis(self, snapshot: str, kpis: DataFrame) -> None:
        kpis.select("name", "value", "stamp").write.mode("errorifexists").parquet(os.path.join(self._dir(snapshot), "kpis"))
        self._written.setdefault(snapshot, set()).add("kpis")

    def commit(self, snapshot: str) -> None:
        """Make a snapshot visible, with the names of the results that it holds."""
        held = F.array(*map(F.lit, sorted(self._written.pop(snapshot, set())))).cast("array<string>")
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(snapshot).alias("snapshot"), held.alias("results"), F.current_timestamp().alias("committed_at"))
        marker.write.mode("errorifexists").parquet(os.path.join(self._dir(snapshot), "_committed"))

    def snapshots(self) -> DataFrame:
        """Committed snapshot ids."""
        try:
            return self.spark.read.schema("snapshot string, results array<string>").parquet(os.path.join(self.root, "snapshots", "*", "_committed"))
        except AnalysisException:
            return self.spark.createDataFrame([], "snapshot string, results array<string>")

    def latest(self, result: str | None = None) -> str | None:
        """The newest committed snapshot, or the newest that holds ``result``: a report that
        publishes some results leaves the others as they were."""
        held = self.snapshots()
        if result is not None:
            held = held.where(F.array_contains("results", result))
        row = held.agg(F.max("snapshot")).first()
        return row[0] if row else None

    def read_list(self, name: str, snapshot: str | None = None) -> DataFrame:
        snapshot = snapshot or self.latest(name)
        if snapshot is None:
            return self.spark.createDataFrame([], LIST_SCHEMAS[name])
        try:
            return self.spark.read.schema(LIST_SCHEMAS[name]).options(**_CSV_READ).csv(os.path.join(self._dir(snapshot), name))
        except AnalysisException:
            return self.spark.createDataFrame([], LIST_SCHEMAS[name])

    def read_kpis(self, snapshot: str | None = None) -> DataFrame:
        snapshot = snapshot or self.latest("kpis")
        if snapshot is None:
            return self.spark.createDataFrame([], KPI_SCHEMA)
        try:
            return self.spark.read.schema(KPI_SCHEMA).parquet(os.path.join(self._dir(snapshot), "kpis"))
        except AnalysisException:
            return self.spark.createDataFrame([], KPI_SCHEMA)

    def summary(self, snapshot: str | None = None) -> DataFrame:
        """One row per published result: result, n_rows, value (counts only) and stamp."""
        kpis = self.read_kpis(snapshot)
        stamps = kpis.where(F.col("name").startswith("time_")).select(
            F.substring("name", 6, 1000).alias("result"), F.col("stamp")
        )
        counts = kpis.where(F.col("name").isin(COUNT_NAMES)).select(
            F.col("name").alias("result"), F.lit(1).cast("long").alias("n_rows"), "value"
        )
        lists = None
        for name in LIST_SCHEMAS:
            part = self.read_list(name, snapshot).agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
                F.lit(name).alias("result"), "n_rows", F.lit(None).cast("long").alias("value")
            )
            lists = part if lists is None else lists.unionByName(part)
        return counts.unionByName(lists).join(stamps, "result", "left").select("result", "n_rows", "value", "stamp")
