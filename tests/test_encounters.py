"""Crashes, vehicles that travel together, mixed plates, and records per road and day."""

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadwatch import jobs as J
from roadwatch import testing
from roadwatch.operators.encounters import CRASHES_SQL, TRAVEL_PAIRS_SQL, crashes, travel_pairs
from roadwatch.operators.readings import upsert_readings
from roadwatch.operators.tracks import vehicle_tracks
from roadwatch.plans.road_records import ROAD_WEEKS_SQL, road_spans, summarise_road_days

from .helpers import at, make_log


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _as_tables(log, folder):
    """The made-up rows as the two tables of readings, the history being empty."""
    pq.write_table(log.toArrow(), f"{folder}/position_log.parquet")
    pq.write_table(log.limit(0).toArrow(), f"{folder}/position_history.parquet")
    return folder


def test_two_stands_that_share_one_instant_are_a_crash(spark):
    rows = [("A", t, 40) for t in (-100, -90, -80)] + [("B", t, 40) for t in (-80, -70)]
    rows += [("C", t, 41) for t in (-100, -90)]  # stands alone in the next cell
    rows += [("D", -60, 40), ("D", -50, 40)]  # arrives when the cell is free again
    found = [tuple(r) for r in crashes(make_log(spark, rows)).withColumns({c: F.unix_micros(c) for c in ("crashed_at", "cleared_at")}).collect()]
    us = [int(at(s).timestamp()) * 1_000_000 for s in (-80, -70)]
    assert found == [("BR-100", 0, 40, *us, 2)]


def test_no_table_rows_no_encounters(spark):
    empty = make_log(spark, [("A", -1, 1)]).limit(0)
    assert crashes(empty).count() == travel_pairs(empty).count() == vehicle_tracks(empty).count() == 0


@pytest.mark.parametrize("seed", range(2))
def test_busy_cells_match_sql(spark, small_segments, scratch_dir, seed):
    draw = random.Random(seed)
    rows = [(draw.choice("ABCDE"), -draw.randrange(900), draw.choice([7, 7, 7, 8, None]), 0, draw.choice(["BR-1"] * 9 + [None])) for _ in range(600)]
    folder = _as_tables(make_log(spark, rows), scratch_dir)
    assert J.crashes_job(spark, folder).count() > 3
    testing.assert_matches(J.crashes_job(spark, folder), CRASHES_SQL.format(as_of=J.REPORT_AS_OF), folder)


@pytest.mark.parametrize("seed", range(2))
def test_dense_traffic_matches_sql(spark, scratch_dir, seed):
    """Vehicles at almost equal speeds drift apart and together, and change roads."""
    draw = random.Random(seed)
    rows = []
    for plate in "ABCDEFGH":
        pos, road = draw.randrange(60), "BR-1"
        for t in range(-300, 0, 3):
            pos += draw.choice([3, 6, 9, 12])
            if t == -150:
                road = draw.choice(["BR-1", "BR-2"])
            rows.append((plate, t, pos, 0, road))
    folder = _as_tables(make_log(spark, rows), scratch_dir)
    assert J.travel_pairs_job(spark, folder).count() > 3
    testing.assert_matches(J.travel_pairs_job(spark, folder), TRAVEL_PAIRS_SQL.format(as_of=J.REPORT_AS_OF), folder)


def test_a_jam_gives_no_pairs(spark):
    rows = [(f"P{i}", t, 100 + i + t // 20) for i in range(30) for t in range(-120, 0, 2)]
    assert travel_pairs(make_log(spark, rows)).count() == 0


def test_vehicles_with_one_plate_are_taken_apart(spark):
    """Three made-up vehicles send one plate from different lanes and speeds."""
    rows, own = [], {}
    for i, speed in enumerate((5, 9, 14)):
        for k in range(20):
            t = -60 + 2 * k + i * 0.5
            rows.append(("AAA0A00", t, 100 * i + 2 * speed * k, i))
            own[at(t).timestamp()] = speed, at(-60 + i * 0.5).timestamp()
    found = vehicle_tracks(make_log(spark, rows)).select("speed", *[F.unix_micros(c) / 1e6 for c in ("event_time", "track_start")]).collect()
    assert len(found) == 60
    for speed, time, start in found:
        assert own[time][1] == start
        assert speed == (None if time == start else pytest.approx(own[time][0]))


def _tracks_by_hand(rows):
    """Every track of a plate and road is compared with every later reading."""
    tracks, out = defaultdict(list), {}
    for plate, us, road, lane, pos in sorted(rows):
        fits = []
        for track in tracks[plate, road]:
            us1, lane1, pos1 = track[-1]
            s = (us - us1) / 1e6
            if s < 60 and 0 <= pos - pos1 <= 100 * s:
                fits.append((abs(lane - lane1), pos - pos1, s, track))
        if fits:
            _, cells, s, track = min(fits, key=lambda f: f[:3])
            out[plate, us] = road, track[0][0], cells / s
        else:
            track = []
            tracks[plate, road].append(track)
            out[plate, us] = road, us, None
        track.append((us, lane, pos))
    return out


@pytest.mark.parametrize("segments", [None, "50"])
def test_tracks_match_a_comparison_by_hand(spark, segments):
    if segments:
        spark.conf.set("roadwatch.timeline.segmentRows", segments)
    try:
        found = {(r[0], r[1]): tuple(r[2:]) for r in J.vehicle_tracks_job(spark, _dir("odd")).select(
            "plate", F.unix_micros("event_time"), "road", F.unix_micros("track_start"), "speed").collect()}
    finally:
        spark.conf.unset("roadwatch.timeline.segmentRows")
    log = spark.read.parquet(_dir("odd") + "/position_log.parquet").where(F.col("event_time") <= F.lit(J.REPORT_AS_OF).cast("timestamp"))
    rows = upsert_readings(log).dropna(subset=["road", "lane", "pos"])
    want = _tracks_by_hand([tuple(r) for r in rows.select("plate", F.unix_micros("event_time"), "road", "lane", "pos").collect()])
    assert found == {k: (v[0], v[1], v[2] if v[2] is None else pytest.approx(v[2])) for k, v in want.items()}


def _check_weeks(rows, want):
    assert {(r["day"], r["road"]) for r in rows} == set(want) and len(rows) == len(want)
    errors = []
    for r in rows:
        n_readings, n_vehicles, speeds = want[r["day"], r["road"]]
        assert r["n_readings"] == n_readings
        errors.append(abs(r["n_vehicles_est"] - n_vehicles) / n_vehicles)
        if not speeds:
            assert r["p85_speed"] is None
            continue
        below = sum(s < r["p85_speed"] - 1e-9 for s in speeds) / len(speeds)
        upto = sum(s <= r["p85_speed"] + 1e-9 for s in speeds) / len(speeds)
        assert below <= 0.87 and upto >= 0.83
    errors.sort()
    assert errors[-1] < 0.15 and errors[int(0.95 * len(errors))] < 0.05


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_road_weeks_are_near_the_exact_figures(spark, name):
    exact = testing.duckdb_rows(ROAD_WEEKS_SQL.format(as_of=J.REPORT_AS_OF), _dir(name))
    _check_weeks(J.road_weeks_job(spark, _dir(name)).collect(), {(d, road): rest for d, road, *rest in exact})


def test_busy_roads_keep_their_accuracy(spark, scratch_dir):
    """50,000 vehicles a day of which half return the next day."""
    rows = spark.range(150_000).selectExpr(
        "timestampadd(DAY, id div 50000, timestamp'2026-11-01 00:00:00Z') AS event_time", "'BR-1' AS road",
        "cast(id % 50000 + (id div 50000) * 25000 AS string) AS plate", "cast(id % 1000 AS double) AS speed")
    summaries = summarise_road_days(rows, scratch_dir)
    for n_days, vehicles in ((1, [50_000] * 3), (7, [50_000, 75_000, 100_000])):
        found = road_spans(summaries, n_days).orderBy("day").collect()
        assert [r["n_vehicles_est"] for r in found] == [pytest.approx(v, rel=0.05) for v in vehicles]
        assert all(830 <= r["p85_speed"] <= 870 for r in found)


def test_limits_change_and_return(spark, scratch_dir):
    """Made-up limits by day: 20, a day without traffic, 20 and 16 equally often (the lower counts), 20 again."""
    day = 86_400
    stated = {4: [20, 20, 16], 2: [16, 20], 1: [20, None], 0: [20]}
    rows = [(f"P{i}", -ago * day - 60, 1, 0, "BR-1", 500, limit) for ago, limits in stated.items() for i, limit in enumerate(limits)]
    folder = _as_tables(make_log(spark, rows), scratch_dir)
    pq.write_table(spark.createDataFrame([(1, "BR-1 2 2 0500 18 1 1 1 1 2 -1 1 10")], "line_no int, line string").toArrow(), f"{folder}/world_file.parquet")
    periods = J.road_limits_job(spark, folder, out_dir=f"{scratch_dir}/out")
    found = [(r[0].day, r[1].day, *r[2:]) for r in periods.select(
        "valid_from", "valid_to", "speed_limit", "n_readings", "n_contradicting", "world_speed_limit").orderBy("valid_from").collect()]
    assert found == [(2, 2, 20, 3, 1, 18), (4, 4, 16, 2, 1, 18), (5, 6, 20, 2, 0, 18)]
    against = spark.read.parquet(f"{scratch_dir}/out/contradicting/*").orderBy("event_time")
    assert [tuple(r) for r in against.select("plate", "speed_limit", "in_force").collect()] == [("P2", 16, 20), ("P1", 20, 16)]
