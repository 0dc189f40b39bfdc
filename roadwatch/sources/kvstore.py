"""The reading store's key/value text form.

Each stored reading is one pair: key ``"<epoch seconds> <plate>"`` and value
``"<road> <lane> <pos> <road_length> <speed_limit>"``, split on every single space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import epoch_seconds_text, parse_epoch_seconds, parse_int

DECODED_COLUMNS = ["key", "event_time", "road", "plate", "lane", "pos", "road_length", "speed_limit"]
_INTS = ["lane", "pos", "road_length", "speed_limit"]


def _split_pairs(kv: DataFrame) -> DataFrame:
    return kv.select("key", "value", F.split("key", " ", -1).alias("_k"), F.split("value", " ", -1).alias("_v"))


def _decode(pairs: DataFrame) -> DataFrame:
    k, v = F.col("_k"), F.col("_v")
    return pairs.withColumns(
        {
            "event_time": parse_epoch_seconds(F.get(k, 0)),
            "plate": F.nullif(F.get(k, 1), F.lit("")),
            "road": F.nullif(F.get(v, 0), F.lit("")),
            **{c: parse_int(F.get(v, i + 1)) for i, c in enumerate(_INTS)},
        }
    )


def decode_kv(kv: DataFrame) -> DataFrame:
    """One typed row per pair; missing, empty or unparsable fields are NULL and fields
    beyond the expected ones are ignored."""
    return _decode(_split_pairs(kv)).select(*DECODED_COLUMNS)


def decoded_pairs(kv: DataFrame) -> DataFrame:
    """Each pair as it is, with its decoded fields."""
    return _decode(_split_pairs(kv)).select("value", *DECODED_COLUMNS)


def decode_rejects(kv: DataFrame) -> DataFrame:
    """Pairs that are not a complete reading: the key is not two fields, the value not
    five non-empty fields, or the time, plate or an integer field does not decode."""
    d = _decode(_split_pairs(kv))
    complete = (
        (F.size("_k") == 2)
        & (F.size("_v") == 5)
        & F.forall("_v", lambda x: F.length(x) > 0)
        & F.col("event_time").isNotNull()
        & F.col("plate").isNotNull()
    )
    for c in _INTS:
        complete = complete & F.col(c).isNotNull()
    return d.where(~complete).select("key", "value")


def encode_kv(readings: DataFrame) -> DataFrame:
    """Key/value pairs of stored readings; a NULL field is written as an empty field, so
    decoding gives the reading back."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ["road", *_INTS]]
    return readings.select(
        F.concat_ws(" ", epoch_seconds_text("event_time"), F.col("plate")).alias("key"),
        F.concat_ws(" ", *fields).alias("value"),
    )


# Reference SQL (DuckDB).
DECODE_CTE = r"""
WITH s AS (SELECT key, value, string_split(key, ' ') AS k, string_split(value, ' ') AS v FROM kv_store),
d AS (SELECT key, value, k, v,
  CASE WHEN regexp_full_match(k[1], '[+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+')
    THEN make_timestamp(CAST(TRY_CAST(k[1] AS DECIMAL(24,6)) * 1000000 AS BIGINT)) END AS event_time,
  nullif(v[1], '') AS road, nullif(k[2], '') AS plate,
  CASE WHEN regexp_full_match(trim(v[2], E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(v[2], E' \t\r\n') AS INTEGER) END AS lane,
  CASE WHEN regexp_full_match(trim(v[3], E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(v[3], E' \t\r\n') AS INTEGER) END AS pos,
  CASE WHEN regexp_full_match(trim(v[4], E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(v[4], E' \t\r\n') AS INTEGER) END AS road_length,
  CASE WHEN regexp_full_match(trim(v[5], E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(v[5], E' \t\r\n') AS INTEGER) END AS speed_limit
  FROM s)
"""
DECODE_KV_SQL = DECODE_CTE + "SELECT key, event_time, road, plate, lane, pos, road_length, speed_limit FROM d"
DECODE_REJECTS_SQL = DECODE_CTE + (
    "SELECT key, value FROM d WHERE NOT (len(k) = 2 AND len(v) = 5 AND list_bool_and([length(x) > 0 FOR x IN v]) "
    "AND event_time IS NOT NULL AND plate IS NOT NULL AND lane IS NOT NULL AND pos IS NOT NULL "
    "AND road_length IS NOT NULL AND speed_limit IS NOT NULL)"
)
