"""Moving old readings out of the reading store without changing any live result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.columns import seconds_to_micros, to_micros, ts_micros
from roadwatch.operators.ordering import broadcast_if_small
from roadwatch.operators.safety import status_span_s
from roadwatch.rules import LITERAL, Rules
from roadwatch.sources.kvstore import decoded_pairs
from roadwatch.sources.versions import committed, new_id

PAIRS = "key string, value string, archive_day date"

# Which pairs are archived, and under which day (DuckDB); follows a CTE ``d`` of decoded pairs.
ARCHIVE_SQL_TAIL = """
, old AS (SELECT plate, event_time, dense_rank() OVER (PARTITION BY plate ORDER BY event_time DESC) AS n
  FROM d WHERE plate IS NOT NULL AND event_time <= TIMESTAMP '{as_of}' - INTERVAL 260 SECOND),
kept AS (SELECT plate, min(event_time) AS since FROM old WHERE n <= 2 GROUP BY plate)
SELECT key, value, CASE WHEN event_time < since THEN CAST(event_time AS DATE) END AS archive_day FROM d LEFT JOIN kept USING (plate)
"""


def archive_days(kv: DataFrame, as_of, rules: Rules = LITERAL) -> DataFrame:
    """The store's pairs with ``archive_day``, the UTC day to archive each under, or NULL if it stays.

    Live counts, bans and driving status need the readings of the last minutes and each
    vehicle's two newest ones before them. Those stay, and so do pairs that are no readings.
    """
    live = max(rules.live_s, rules.ban_window_s, status_span_s(rules))
    pairs = decoded_pairs(kv).select("key", "value", "plate", "event_time")
    old = pairs.where(F.col("plate").isNotNull() & (F.col("event_time") <= ts_micros(to_micros(as_of) - seconds_to_micros(live))))
    rank = F.dense_rank().over(Window.partitionBy("plate").orderBy(F.desc("event_time")))
    kept = old.select("plate", "event_time").withColumn("_n", rank).where("_n <= 2").groupBy("plate").agg(F.min("event_time").alias("_since"))
    day = F.to_date(F.to_utc_timestamp("event_time", F.current_timezone()))
    return pairs.join(broadcast_if_small(kept), "plate", "left").select("key", "value", F.when(F.col("event_time") < F.col("_since"), day).alias("archive_day"))


def archive_store(kv: DataFrame, root: str, as_of, rules: Rules = LITERAL) -> DataFrame:
    """Write the pairs that stay and, by day, those archived, as one new version under ``root``.

    Readers see the version only once it is whole, so a run that stops halfway loses nothing:
    the store before it still holds every pair. Returns the pairs as written."""
    path = f"{root.rstrip('/')}/v={new_id()}"
    archive_days(kv, as_of, rules).write.partitionBy("archive_day").parquet(path)
    return kv.sparkSession.read.schema(PAIRS).parquet(path)


def remaining_store(spark: SparkSession, root: str) -> DataFrame:
    """The pairs of the newest version that are not archived. No archived day is opened."""
    newest = committed(spark, root, "v=")[-1]
    return spark.read.schema(PAIRS).parquet(f"{root.rstrip('/')}/v={newest}").where("archive_day is null").select("key", "value")


def archived_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Everything archived by all runs, with its day."""
    paths = [f"{root.rstrip('/')}/v={v}" for v in committed(spark, root, "v=")]
    schema = f"{PAIRS}, v string"
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).where("archive_day is not null").drop("v")
