import datetime as dt

from pyspark.sql import types as T

AS_OF = dt.datetime(2026, 11, 6, 21, 20, 0, tzinfo=dt.timezone.utc)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("plate", T.StringType()),
        T.StructField("road", T.StringType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("road_length", T.IntegerType()),
        T.StructField("speed_limit", T.IntegerType()),
    ]
)


def at(seconds: float) -> dt.datetime:
    """A time relative to AS_OF."""
    return AS_OF + dt.timedelta(microseconds=round(seconds * 1_000_000))


def make_log(spark, rows):
    """Reading-log rows from (plate, seconds before AS_OF as a negative number, pos, lane,
    road, road_length, speed_limit); missing trailing fields default to lane 0, BR-100,
    500 and 20. Arrival order is list order."""
    out = []
    for i, r in enumerate(rows):
        plate, t, pos, *rest = r
        lane, road, length, limit = (list(rest) + [0, "BR-100", 500, 20][len(rest):])[:4]
        out.append((i, at(t), at(t), plate, road, lane, pos, length, limit))
    return spark.createDataFrame(out, LOG_SCHEMA)
