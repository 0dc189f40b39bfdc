"""The position feed: comma-separated messages as the subscriber receives them.

A message is ``time,road,plate,lane,pos,road_length,speed_limit`` with no header or
quoting; time is epoch seconds with up to six decimals. Control frames (kind other than
``message``) are skipped. Messages that cannot become readings go to a quarantine with
a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import parse_epoch_seconds, parse_int

MESSAGE_FIELDS = ["time", "road", "plate", "lane", "pos", "road_length", "speed_limit"]
INT_FIELDS = ["lane", "pos", "road_length", "speed_limit"]
PARSED_COLUMNS = ["arrival_seq", "event_time", "road", "plate", "lane", "pos", "road_length", "speed_limit"]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every message row with its typed fields and ``reason`` (NULL when valid):
    ``short`` under seven fields, else ``bad_number`` when time or an integer field does
    not parse, else ``empty_key`` when road or plate is empty. Later fields are ignored."""
    f = F.split(F.col("data"), ",", -1)
    typed = {
        "event_time": parse_epoch_seconds(F.get(f, 0)),
        "road": F.get(f, 1),
        "plate": F.get(f, 2),
        **{c: parse_int(F.get(f, i + 3)) for i, c in enumerate(INT_FIELDS)},
    }
    msgs = feed.where(F.col("kind") == "message").select(
        "arrival_seq", "data", F.size(f).alias("_n"), *[e.alias(c) for c, e in typed.items()]
    )
    bad_number = F.col("event_time").isNull()
    for c in INT_FIELDS:
        bad_number = bad_number | F.col(c).isNull()
    reason = (
        F.when(F.col("_n") < 7, F.lit("short"))
        .when(bad_number, F.lit("bad_number"))
        .when((F.length("road") == 0) | (F.length("plate") == 0), F.lit("empty_key"))
    )
    return msgs.withColumn("reason", reason).drop("_n")


def parse_messages(feed: DataFrame) -> DataFrame:
    """Typed readings of the valid messages, one per message (replays included)."""
    return parse_feed(feed).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def parse_rejects(feed: DataFrame) -> DataFrame:
    """The invalid messages with their reason, as often as they occur."""
    return parse_feed(feed).where(F.col("reason").isNotNull()).select("arrival_seq", "data", "reason")


# Reference SQL (DuckDB) for the parsed feed.
PARSE_FEED_CTE = r"""
WITH s AS (
  SELECT arrival_seq, data, string_split(data, ',') AS f FROM feed_messages WHERE kind = 'message'),
t AS (
  SELECT arrival_seq, data, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+')
      THEN make_timestamp(CAST(TRY_CAST(f[1] AS DECIMAL(24,6)) * 1000000 AS BIGINT)) END AS event_time,
    f[2] AS road, f[3] AS plate,
    CASE WHEN regexp_full_match(trim(f[4], E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4], E' \t\r\n') AS INTEGER) END AS lane,
    CASE WHEN regexp_full_match(trim(f[5], E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[5], E' \t\r\n') AS INTEGER) END AS pos,
    CASE WHEN regexp_full_match(trim(f[6], E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6], E' \t\r\n') AS INTEGER) END AS road_length,
    CASE WHEN regexp_full_match(trim(f[7], E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[7], E' \t\r\n') AS INTEGER) END AS speed_limit
  FROM s),
p AS (
  SELECT *, CASE WHEN n < 7 THEN 'short'
    WHEN event_time IS NULL OR lane IS NULL OR pos IS NULL OR road_length IS NULL OR speed_limit IS NULL THEN 'bad_number'
    WHEN length(road) = 0 OR length(plate) = 0 THEN 'empty_key' END AS reason
  FROM t)
"""
PARSE_MESSAGES_SQL = (
    PARSE_FEED_CTE
    + "SELECT arrival_seq, event_time, road, plate, lane, pos, road_length, speed_limit FROM p WHERE reason IS NULL"
)
PARSE_REJECTS_SQL = PARSE_FEED_CTE + "SELECT arrival_seq, data, reason FROM p WHERE reason IS NOT NULL"
INGEST_POSITION_FEED_SQL = (
    PARSE_FEED_CTE
    + "SELECT event_time, road, plate, lane, pos, road_length, speed_limit FROM p WHERE reason IS NULL "
    "QUALIFY row_number() OVER (PARTITION BY plate, event_time ORDER BY arrival_seq DESC) = 1"
)
