"""Plan checks: batch plans stay JVM-side and never build all pairs."""

import os

import pytest

from roadwatch import jobs as J
from tests.helpers import make_log

JOBS = [J.vehicle_motion_job, J.over_speed_rows, J.banned_vehicles_rows, J.rolling_risk_job, J.driving_status_rows,
        J.road_stats_rows, J.vehicle_trips_job, J.road_hours_job, J.shared_plates_job, J.road_hotspots_job, J.kpi_history_job, J.kpi_timeline_job, J.parse_messages_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, job):
    df = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_live_tail_limits_before_the_shuffle(spark):
    from roadwatch.operators import motion as M

    log = J.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "position_log")
    plan = M.live_vehicles(log, J.REPORT_AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "GreaterThan(event_time" in plan


def test_hot_key_table_is_bounded_and_results_stay_exact(spark, small_segments, monkeypatch):
    from roadwatch import testing
    from roadwatch.operators import timeline
    from roadwatch.operators.readings import hot_plates

    monkeypatch.setattr(timeline, "SHARES", 20)
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    hot = hot_plates(J.table(spark, d, "position_log"))
    assert 0 < hot.count < 20 and hot.count == hot.frame.count()
    testing.assert_matches(J.vehicle_motion_job(spark, d), J.VEHICLE_MOTION_ROWS_SQL.format(as_of=J.REPORT_AS_OF), d)


def test_live_queries_look_for_hot_plates_in_recent_rows_only(spark, monkeypatch):
    from roadwatch.operators import readings as R

    seen = []
    monkeypatch.setattr(R, "hot_keys", lambda df, keys, order: seen.append(df) or R.HotKeys(tuple(keys), 0))
    J.banned_vehicles_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in seen]
    assert plans and all("GreaterThanOrEqual(event_time" in p for p in plans)


@pytest.mark.parametrize("job", [J.rolling_risk_job, J.risk_events_job], ids=lambda j: j.__name__)
def test_windowed_sums_shuffle_no_more_than_motion(spark, job):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan, motion = (j(spark, d)._jdf.queryExecution().executedPlan().toString() for j in (job, J.trailing_job))
    assert "Generate" not in plan
    assert plan.count("Exchange hashpartitioning") == motion.count("Exchange hashpartitioning")


HISTORY_JOBS = [J.previous_readings_job, J.vehicle_trips_job, J.fines_ledger_job, J.road_hours_job, J.road_hotspots_job]


@pytest.mark.parametrize("job", HISTORY_JOBS, ids=lambda j: j.__name__)
def test_history_queries_count_hot_plates_before_removing_copies(spark, monkeypatch, job):
    from roadwatch.operators import readings as R

    seen = []
    monkeypatch.setattr(R, "hot_keys", lambda df, keys, order: seen.append(df) or R.HotKeys(tuple(keys), 0))
    job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert seen and not any("Exchange" in df._jdf.queryExecution().executedPlan().toString() for df in seen)


@pytest.mark.parametrize("job", [J.rolling_risk_job, J.risk_events_job], ids=lambda j: j.__name__)
def test_only_busy_plates_are_split(spark, scratch_dir, monkeypatch, job):
    from roadwatch.operators import timeline

    rows = [("AAA0A00", -300 + 3 * k, 7 * k % 90, k % 2) for k in range(90)] + [(f"00{k % 5}", -280 + 9 * k, 3 * k, k % 3) for k in range(25)]
    rows += [("001", -20_000, 5), ("AAA0A00", -20_000, 5), ("001", -271, 8), ("AAA0A00", -297, 8)]  # before the lookback, and corrections
    make_log(spark, rows).write.parquet(os.path.join(scratch_dir, "position_log.parquet"))
    whole = sorted(map(tuple, job(spark, scratch_dir).collect()))
    split, with_cuts = [], timeline._with_cuts
    monkeypatch.setattr(timeline, "_with_cuts", lambda df, hot: split.append(df) or with_cuts(df, hot))
    spark.conf.set(timeline.SEGMENT_ROWS_CONF, "20")
    try:
        assert sorted(map(tuple, job(spark, scratch_dir).collect())) == whole
        assert split and all({r["plate"] for r in df.select("plate").collect()} == {"AAA0A00"} for df in split)
    finally:
        spark.conf.unset(timeline.SEGMENT_ROWS_CONF)
