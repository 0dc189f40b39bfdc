"""Telling apart the vehicles that send one plate."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import MICROS, micros, seconds_to_micros, ts_micros
from roadwatch.operators import timeline

TRACK_GAP_S = 60.0
MAX_SPEED = 100


def vehicle_tracks(readings: DataFrame, *, hot=None) -> DataFrame:
    """Each reading with the start of its vehicle's pass along the road and that vehicle's speed.

    A reading continues a track of its plate and road whose latest reading is under
    ``TRACK_GAP_S`` old and lies behind it by no more than ``MAX_SPEED`` cells a second; of
    several the one nearest in lane, then in position, then in time. Otherwise it starts a
    track. Readings without road, lane or position are left out.

    Which track a reading takes depends on all choices before it, so a task walks through its
    readings in order and keeps only the tracks still open. No track outlives a silence of
    ``TRACK_GAP_S``, so a large plate is divided at those (``hot`` names such plates and roads).
    """
    rows = readings.select("plate", "road", "lane", "pos", micros("event_time").alias("_us")).dropna(subset=["road", "lane", "pos"])
    keys = ["plate", "road"]
    hot = timeline.hot_keys(rows, keys, "_us") if hot is None else hot
    parts = list(keys)
    if hot.count:
        rows = timeline.lag_within(rows, keys, "_us", ["_us"], depth=1, hot=hot)
        silent = F.coalesce(F.col("_us") - F.col("_us_lag1") >= seconds_to_micros(TRACK_GAP_S), F.lit(True))
        rows = timeline.running_sum(rows, keys, "_us", {"_part": silent.cast("int")}, hot=hot)
        parts.append("_part")
    rows = rows.select(*parts, "lane", "pos", "_us").repartition(*parts).sortWithinPartitions(*keys, "_us")
    tracked = rows.mapInPandas(_follow, "plate string, _us long, road string, _start long, speed double")
    return tracked.select("plate", ts_micros(F.col("_us")).alias("event_time"), "road", ts_micros(F.col("_start")).alias("track_start"), "speed")


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    gap = seconds_to_micros(TRACK_GAP_S)
    key, tracks = None, []  # the open tracks of one plate and road: (time, lane, position, start)
    for rows in batches:
        starts, speeds = [], []
        for plate, road, lane, pos, us in zip(*(rows[c].tolist() for c in ("plate", "road", "lane", "pos", "_us"))):
            if key != (plate, road):
                key, tracks = (plate, road), []
            tracks = [t for t in tracks if us - t[0] < gap]
            behind = [t for t in tracks if 0 <= (pos - t[2]) * MICROS <= MAX_SPEED * (us - t[0])]
            start, speed = us, None
            if behind:
                last = min(behind, key=lambda t: (abs(lane - t[1]), pos - t[2], -t[0]))
                tracks.remove(last)
                start, speed = last[3], (pos - last[2]) / ((us - last[0]) / MICROS)
            tracks.append((us, lane, pos, start))
            starts.append(start)
            speeds.append(speed)
        yield pd.DataFrame(
            {"plate": rows["plate"], "_us": rows["_us"], "road": rows["road"], "_start": starts, "speed": pd.array(speeds, dtype="Float64")}
        )
