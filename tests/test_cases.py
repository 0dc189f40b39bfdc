"""Hand-worked cases for thresholds and each literal/corrected rule, plus properties."""

import math

import pytest
from pyspark.sql import functions as F

from roadwatch import CORRECTED, LITERAL
from roadwatch.operators import dashboard as D
from roadwatch.operators import motion as M
from roadwatch.operators import safety as S
from roadwatch.operators import stats as ST
from roadwatch.operators.ordering import ordinal
from roadwatch.operators.readings import readings, upsert_readings
from roadwatch.sources import feed as FD
from roadwatch.sources import kvstore as KV
from tests.helpers import AS_OF, make_log


def _motion(spark, rows, rules):
    return {r["event_time"]: r for r in M.motion(make_log(spark, rows), AS_OF, rules).collect()}


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6))


def test_motion_literal_and_corrected(spark):
    rows = [("001", -2.7, 0, 0), ("001", -1.8, 10, 0), ("001", -0.9, 35, 1)]
    lit = sorted(_motion(spark, rows, LITERAL).values(), key=lambda r: r["event_time"])
    assert [r["speed"] for r in lit] == [None, 10.0, 25.0]
    assert _close(lit[2]["acceleration"], 15.0)
    assert [r["lane_flag"] for r in lit] == [None, True, False]
    cor = sorted(_motion(spark, rows, CORRECTED).values(), key=lambda r: r["event_time"])
    assert _close(cor[1]["speed"], 11.111111) and _close(cor[2]["speed"], 27.777778)
    assert _close(cor[2]["acceleration"], 18.518519)
    assert [r["lane_flag"] for r in cor] == [None, False, True]


def test_road_change_speed(spark):
    rows = [("002", -1.8, 400), ("002", -0.9, 0, 0, "BR-101")]
    lit = sorted(_motion(spark, rows, LITERAL).values(), key=lambda r: r["event_time"])
    assert lit[1]["speed"] == -400.0
    cor = sorted(_motion(spark, rows, CORRECTED).values(), key=lambda r: r["event_time"])
    assert cor[1]["speed"] is None


def _live_plates(spark, rows, rules=LITERAL):
    return {r["plate"] for r in M.live_vehicles(make_log(spark, rows), AS_OF, rules).collect()}


def test_liveness_boundary(spark):
    assert _live_plates(spark, [("030", -60, 1), ("031", -59.999999, 1)]) == {"031"}


def _risks(spark, rows, rules):
    flags = S.live_flags(make_log(spark, rows), AS_OF, rules)
    return {r["plate"] for r in S.collision_risks(flags).collect()}


def test_headway(spark):
    rows = [
        ("010", -1.8, 90), ("010", -0.9, 100),
        ("011", -1.8, 105), ("011", -0.9, 115),
        ("012", -1.8, 105), ("012", -0.9, 115),
        ("013", -1.8, 290), ("013", -0.9, 300),
    ]
    assert _risks(spark, rows, LITERAL) == {"012"}
    assert _risks(spark, rows, CORRECTED) == {"011", "012"}


def test_reversing(spark):
    rows = [("020", -1.8, 60), ("020", -0.9, 50), ("021", -1.8, 390), ("021", -0.9, 400)]
    assert _risks(spark, rows, LITERAL) == {"021"}
    assert _risks(spark, rows, CORRECTED) == set()


def _ban_rows(plate, last_i, every_step=False, start=0, sign=1):
    pos, out = start, []
    for i in range(last_i + 1):
        if i > 0 and (every_step or i % 2 == 1):
            pos += sign * 20
        out.append((plate, -10 + 0.4 * i, pos))
    return out


def _onsets(spark, rows, rules):
    log = make_log(spark, rows)
    found = S.speeding_onsets(S.ban_window(log, AS_OF, rules), rules)
    return {r["plate"]: r["n"] for r in found.groupBy("plate").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_ban_threshold(spark):
    rows = _ban_rows("040", 20) + _ban_rows("041", 18) + _ban_rows("042", 20, every_step=True)
    assert _onsets(spark, rows, LITERAL) == {"040": 10, "041": 9, "042": 1}
    banned = {r["plate"] for r in S.speeding_bans(make_log(spark, rows), AS_OF, LITERAL).collect()}
    assert banned == {"040"}


def test_ban_sign(spark):
    rows = _ban_rows("043", 20, start=400, sign=-1)
    assert {r["plate"] for r in S.speeding_bans(make_log(spark, rows), AS_OF, LITERAL).collect()} == set()
    assert {r["plate"]: r["count_speeding"] for r in S.speeding_bans(make_log(spark, rows), AS_OF, CORRECTED).collect()} == {"043": 10}


def _road_stats(spark, rows, rules):
    log = make_log(spark, rows)
    return ST.road_stats(M.motion(log, AS_OF, rules, prev_speed=rules.accidents_on_stop), rules).collect()[0]


def test_road_statistics(spark):
    rows = [("050", t, p, 0, "BR-100", 300) for t, p in [(-3.6, 0), (-2.7, 10), (-1.8, 10), (-0.9, 10)]]
    lit = _road_stats(spark, rows, LITERAL)
    assert _close(lit["mean_speed"], 3.333333) and lit["n_accidents"] == 2 and _close(lit["avg_traversal_time"], 90.0)
    cor = _road_stats(spark, rows, CORRECTED)
    assert _close(cor["mean_speed"], 3.703704) and cor["n_accidents"] == 1 and _close(cor["avg_traversal_time"], 81.0)


def test_zero_mean_speed(spark):
    r = _road_stats(spark, [("051", -1.8, 5), ("051", -0.9, 5)], LITERAL)
    assert r["mean_speed"] == 0.0 and r["n_accidents"] == 1 and r["avg_traversal_time"] is None


def test_danger_threshold(spark):
    rows = [("060", -k, 100 - k) for k in range(9, 0, -1)] + [("061", -k, 200 - k) for k in range(8, 0, -1)]
    status = {r["plate"]: r for r in S.driving_status(make_log(spark, rows), AS_OF, LITERAL).collect()}
    assert status["060"]["risk_i"] == 6 and status["060"]["dangerous_driving"]
    assert status["061"]["risk_i"] == 5 and not status["061"]["dangerous_driving"]
    corrected = S.driving_status(make_log(spark, rows), AS_OF, CORRECTED)
    assert corrected.where("dangerous_driving").count() == 0


def test_upsert_last_landing_wins_and_is_idempotent(spark):
    log = make_log(spark, [("070", -5, 10), ("070", -5, 12)])
    once = upsert_readings(log)
    assert [r["pos"] for r in once.collect()] == [12]
    twice = upsert_readings(once.withColumn("ingest_time", F.col("event_time")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_parsing_rules(spark):
    # made-up feed lines for the test
    feed = spark.createDataFrame(
        [
            (1, "message", "1793999999.5,BR-100,007,0,35,500,20"),
            (2, "message", "1793999999.6,BR-100,008,0,35,500,20,extra"),
            (3, "message", "1793999999.7,BR-100,009,0"),
            (4, "message", "1793999999.8,BR-100,010,z,35,500,20"),
            (5, "message", "1793999999.9,,011,0,35,500,20"),
            (6, "subscribe", "1"),
            (7, "message", "1793999999.95,BR-100,012,1, 36,500,20"),
        ],
        "arrival_seq long, kind string, data string",
    )
    kept = {r["arrival_seq"]: r for r in FD.parse_messages(feed).collect()}
    assert set(kept) == {1, 2, 7} and kept[1]["plate"] == "007" and kept[7]["pos"] == 36
    reasons = {r["arrival_seq"]: r["reason"] for r in FD.parse_rejects(feed).collect()}
    assert reasons == {3: "short", 4: "bad_number", 5: "empty_key"}


def test_kv_round_trip(spark):
    log = make_log(spark, [("007", -1.5, 10, 2), ("AB1C234", -2.000001, 0, 1), ("X", -3, None, None)])
    stored = upsert_readings(log)
    back = KV.decode_kv(KV.encode_kv(stored)).select("event_time", "road", "plate", "lane", "pos", "road_length", "speed_limit")
    want = stored.select("event_time", "road", "plate", "lane", "pos", "road_length", "speed_limit")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _polls(spark, rows):
    return spark.createDataFrame(
        [(i, 0, AS_OF, "n_cars", s, v) for i, (s, v) in enumerate(rows)],
        "poll_seq long, session_id long, polled_at timestamp, metric string, stamp string, value string",
    )


def test_history_skips_repeated_stamps_and_keeps_the_last_points(spark):
    polls = D.read_result(_polls(spark, [("1", "5"), ("1", "6"), ("2", "7"), ("3", "8")]))
    got = [(r["value"]) for r in D.kpi_history(polls).orderBy("poll_seq").collect()]
    assert got == [5, 7, 8]
    capped = [(r["value"]) for r in D.kpi_history(polls, LITERAL.with_(history_points=2)).orderBy("poll_seq").collect()]
    assert capped == [7, 8]


def test_staleness_rounds_half_to_even(spark):
    stamp = AS_OF.timestamp()
    polls = D.read_result(_polls(spark, [(f"{stamp - 2.5}", "1"), (f"{stamp - 3.5}", "1"), (None, None)]))
    assert [r["age_s"] for r in D.staleness(polls).orderBy("poll_seq").collect()] == [2, 4, 0]


def test_empty_input(spark):
    log = make_log(spark, [("080", -500, 1)]).where("false")
    live = M.live_vehicles(log, AS_OF)
    row = ST.live_counts(S.flag_live_set(live)).collect()[0]
    assert (row["n_roads"], row["n_vehicles"], row["n_collision_risks"], row["n_over_speed"]) == (0, 0, 0, 0)
    assert row["freshness"] is None


def test_ordinal_matches_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("a"), F.col("id").alias("b"))
    got = ordinal(df, [F.col("a"), F.col("b")]).collect()
    want = sorted((r["a"], r["b"]) for r in df.collect())
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["ord"])] == want
    assert sorted(r["ord"] for r in got) == list(range(1, 5001))


@pytest.mark.parametrize("segment_rows", ["3", "1000000"])
def test_sum_between_matches_brute_force(spark, segment_rows):
    from roadwatch.operators import timeline

    spark.conf.set("roadwatch.timeline.segmentRows", segment_rows)
    try:
        pts = [(k % 3, (k * 37) % 200, (k * 13) % 5) for k in range(300)]
        pts = list({(a, b): (a, b, c) for a, b, c in pts}.values())
        df = spark.createDataFrame(pts, "k long, o long, v long")
        got = {(r["k"], r["o"]): (r["s"], r["n"]) for r in timeline.sum_between(df, ["k"], "o", {"s": F.col("v")}, -10, -1, count_name="n").collect()}
        for a, b, _ in pts:
            inside = [c for x, y, c in pts if x == a and b - 10 <= y <= b - 1]
            assert got[(a, b)] == (sum(inside), len(inside))
    finally:
        spark.conf.unset("roadwatch.timeline.segmentRows")


def test_approx_roads_of_few_are_exact(spark):
    from roadwatch.operators.stats import approx_roads_per_vehicle

    # 20,000 plates, each on two of 1,000 roads
    other = "(id div 2 + id % 2 * (1 + id div 2000 * 37)) % 1000"
    rows = spark.range(40_000).selectExpr("string(id div 2) AS plate", f"concat('BR-', {other}) AS road")
    assert approx_roads_per_vehicle(rows).where("n_roads_est <> 2").count() == 0


def test_approx_roads_within_error(spark):
    import os

    from roadwatch import jobs as J

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = {r["plate"]: r["n_roads"] for r in J.roads_per_vehicle_job(spark, d).collect()}
    est = {r["plate"]: r["n_roads_est"] for r in J.approx_roads_per_vehicle_job(spark, d).collect()}
    exact = {p: n for p, n in exact.items() if n}  # plates without a road have no estimate
    assert set(est) == set(exact)
    err = [abs(est[p] - n) for p, n in exact.items()]
    assert all(e <= 0.15 * exact[p] + 1 for e, p in zip(err, exact))
    assert sum(e <= 0.05 * n for e, n in zip(err, exact.values())) >= 0.95 * len(exact)


def test_readings_filter_reaches_the_scan(spark):
    import os

    from roadwatch import jobs as J

    log = J.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "position_log")
    plan = readings(log, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_time), LessThanOrEqual(event_time" in plan


@pytest.mark.parametrize("segment_rows", ["2", "1000000"])
def test_neighbours_within_matches_brute_force(spark, segment_rows):
    from roadwatch.operators import timeline

    spark.conf.set("roadwatch.timeline.segmentRows", segment_rows)
    try:
        rows = [(k % 2, None if k % 11 == 0 else (k * 7) % 40, f"p{k:03d}", float(k)) for k in range(120)]
        df = spark.createDataFrame(rows, "g long, pos int, plate string, v double")
        hot = timeline.hot_keys(df, ["g"], "pos")
        assert (hot.count > 0) == (segment_rows == "2")
        got = {
            r["plate"]: (r["v_lag1"], r["v_lead1"])
            for r in timeline.neighbours_within(df, ["g"], "pos", ["pos", "plate"], ["v"], lags=1, leads=1, hot=hot).collect()
        }
        for g in (0, 1):
            seq = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
            for i, r in enumerate(seq):
                want = (seq[i - 1][3] if i > 0 else None, seq[i + 1][3] if i + 1 < len(seq) else None)
                assert got[r[2]] == want
    finally:
        spark.conf.unset("roadwatch.timeline.segmentRows")


def test_far_positions_do_not_overflow(spark):
    from roadwatch.operators import motion as M

    log = make_log(spark, [("AAA1A11", -3, 0), ("AAA1A11", -2, 1_500_000_000), ("AAA1A11", -1, 0)])
    rows = M.motion(log, AS_OF).orderBy("event_time").collect()
    assert rows[-1]["acceleration"] < -1_000_000_000


def test_fractional_seconds_before_1970(spark):
    from roadwatch.functions.columns import epoch_seconds_text

    times = spark.createDataFrame([(-1_500_000,), (-2_000_000,), (-1,), (1_250_000,)], "us long")
    text = [r[0] for r in times.select(epoch_seconds_text(F.timestamp_micros("us"))).collect()]
    assert text == ["-1.5", "-2", "-0.000001", "1.25"]


def test_numbers_have_no_gaps_with_extra_columns(spark):
    from roadwatch.operators.ordering import ordinal

    rows = spark.range(300_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("k"), F.col("id").alias("extra"))
    n, low, high = ordinal(rows, [F.col("k")]).agg(F.count_distinct("ord"), F.min("ord"), F.max("ord")).first()
    assert (n, low, high) == (300_000, 1, 300_000)


def test_one_wrong_clock_leaves_segments_even(spark, small_segments):
    from roadwatch.operators.timeline import hot_keys, with_segments

    rows = spark.range(2000).select(F.lit("p").alias("plate"), F.when(F.col("id") == 0, 0).otherwise(F.col("id") + 10**15).alias("t"))
    sizes = [r["count"] for r in with_segments(rows, "t", hot_keys(rows, ["plate"], "t")).groupBy("_seg").count().collect()]
    assert len(sizes) > 200 and max(sizes) <= 40


def test_every_road_line_is_a_road_or_a_reject(spark):
    from roadwatch.sources.roads import read_roads, road_rejects

    good = "BR-1 1 1 020 12 1 1 1 1 2 -02 3 4"
    texts = [good + " \r", good.replace("12", "99999999999"), good.replace("12", "1O"), "", good.replace(" 1 1 ", " 1  1 ", 1)]
    lines = spark.createDataFrame(list(enumerate(texts, 1)), "line_no int, line string")
    assert [r["line_no"] for r in read_roads(lines).collect()] == [1]
    assert sorted(map(tuple, road_rejects(lines).collect())) == list(enumerate(texts, 1))[1:]
