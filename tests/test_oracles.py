"""Every batch query against its reference SQL over the shared Parquet tables."""

import os

import pytest

from roadwatch import jobs as J
from roadwatch import testing
from roadwatch.operators import encounters as EN
from roadwatch.operators import history as H
from roadwatch.plans.road_records import ROAD_LIMITS_SQL

CASES = {
    "upsert_readings": (J.upsert_readings_job, J.UPSERT_READINGS_SQL),
    "vehicle_motion": (J.vehicle_motion_job, J.VEHICLE_MOTION_ROWS_SQL),
    "vehicle_motion_corrected": (J.vehicle_motion_corrected_job, J.VEHICLE_MOTION_CORRECTED_ROWS_SQL),
    "previous_readings": (J.previous_readings_job, J.PREVIOUS_READINGS_SQL),
    "speed": (J.speed_job, J.SPEED_SQL),
    "acceleration": (J.acceleration_job, J.ACCELERATION_SQL),
    "lane_flag": (J.lane_flag_job, J.LANE_FLAG_SQL),
    "trailing": (J.trailing_job, J.TRAILING_SQL),
    "live_vehicles": (J.live_vehicles_job, J.LIVE_VEHICLES_SQL),
    "lane_neighbours": (J.lane_neighbours_job, J.LANE_NEIGHBOURS_SQL),
    "collision_flags": (J.collision_flags_job, J.COLLISION_FLAGS_SQL),
    "collision_risks": (J.collision_risks_job, J.COLLISION_RISKS_SQL),
    "collision_risks_corrected": (J.collision_risks_corrected_job, J.COLLISION_RISKS_CORRECTED_SQL),
    "over_speed": (J.over_speed_job, J.OVER_SPEED_SQL),
    "over_speed_corrected": (J.over_speed_corrected_job, J.OVER_SPEED_CORRECTED_SQL),
    "lane_order": (J.lane_order_job, J.LANE_ORDER_SQL),
    "n_roads": (J.n_roads_job, J.N_ROADS_SQL),
    "n_vehicles": (J.n_vehicles_job, J.N_VEHICLES_SQL),
    "n_collision_risks": (J.n_collision_risks_job, J.N_COLLISION_RISKS_SQL),
    "n_over_speed": (J.n_over_speed_job, J.N_OVER_SPEED_SQL),
    "freshness": (J.freshness_job, J.FRESHNESS_SQL),
    "live_counts": (J.live_counts_job, J.LIVE_COUNTS_SQL),
    "roads_per_vehicle": (J.roads_per_vehicle_job, J.ROADS_PER_VEHICLE_SQL),
    "top_vehicles": (J.top_vehicles_job, J.TOP_VEHICLES_SQL),
    "distinct_vehicle_roads": (J.distinct_vehicle_roads_job, J.DISTINCT_VEHICLE_ROADS_SQL),
    "road_stats": (J.road_stats_job, J.ROAD_STATS_SQL),
    "road_stats_corrected": (J.road_stats_corrected_job, J.ROAD_STATS_CORRECTED_SQL),
    "speeding_onsets": (J.speeding_onsets_job, J.SPEEDING_ONSETS_SQL),
    "banned_vehicles": (J.banned_vehicles_job, J.BANNED_VEHICLES_SQL),
    "banned_vehicles_corrected": (J.banned_vehicles_corrected_job, J.BANNED_VEHICLES_CORRECTED_SQL),
    "risk_events": (J.risk_events_job, J.RISK_EVENTS_SQL),
    "rolling_risk": (J.rolling_risk_job, J.ROLLING_RISK_SQL),
    "driving_status": (J.driving_status_job, J.DRIVING_STATUS_SQL),
    "dangerous_vehicles": (J.dangerous_vehicles_job, J.DANGEROUS_VEHICLES_SQL),
    "dangerous_vehicles_corrected": (J.dangerous_vehicles_corrected_job, J.DANGEROUS_VEHICLES_CORRECTED_SQL),
    "parse_messages": (J.parse_messages_job, J.PARSE_MESSAGES_SQL),
    "parse_rejects": (J.parse_rejects_job, J.PARSE_REJECTS_SQL),
    "decode_kv": (J.decode_kv_job, J.DECODE_KV_SQL),
    "decode_rejects": (J.decode_rejects_job, J.DECODE_REJECTS_SQL),
    "encode_kv": (J.encode_kv_job, J.ENCODE_KV_SQL),
    "read_roads": (J.read_roads_job, J.READ_ROADS_SQL),
    "enrich_with_roads": (J.enrich_with_roads_job, J.ENRICH_WITH_ROADS_SQL),
    "road_profile": (J.road_profile_job, J.ROAD_PROFILE_SQL),
    "vehicle_models": (J.vehicle_models_job, J.VEHICLE_MODELS_SQL),
    "read_result": (J.read_result_job, J.READ_RESULT_SQL),
    "staleness": (J.staleness_job, J.STALENESS_SQL),
    "kpi_history": (J.kpi_history_job, J.KPI_HISTORY_SQL),
    "kpi_range": (J.kpi_range_job, J.KPI_RANGE_SQL),
    "report_view": (J.report_view_job, J.REPORT_VIEW_SQL),
    "kpi_timeline": (J.kpi_timeline_job, J.KPI_TIMELINE_SQL),
    "ingest_position_feed": (J.ingest_position_feed_job, J.INGEST_POSITION_FEED_SQL),
    "vehicle_trips": (J.vehicle_trips_job, H.VEHICLE_TRIPS_SQL),
    "fines_ledger": (J.fines_ledger_job, H.FINES_LEDGER_SQL),
    "road_hours": (J.road_hours_job, H.ROAD_HOURS_SQL),
    "shared_plates": (J.shared_plates_job, H.SHARED_PLATES_SQL),
    "road_hotspots": (J.road_hotspots_job, H.ROAD_HOTSPOTS_SQL),
    "restate_road_days": (J.restate_road_days_job, H.RESTATED_ROAD_DAYS_SQL),
    "crashes": (J.crashes_job, EN.CRASHES_SQL),
    "travel_pairs": (J.travel_pairs_job, EN.TRAVEL_PAIRS_SQL),
    "road_limits": (J.road_limits_job, ROAD_LIMITS_SQL),
    "dashboard_pages": (J.dashboard_pages_job, J.DASHBOARD_PAGES_SQL),
    "refresh_dashboard_results": (J.refresh_dashboard_results_job, J.REFRESH_RESULTS_SQL),
    "feed_to_dashboard": (J.feed_to_dashboard_job, J.FEED_TO_DASHBOARD_SQL),
    "publish_table": (J.publish_table_job, J.ROAD_STATS_SQL),
}

# Queries whose per-key ordered work goes through the segmented timeline helpers.
SEGMENTED = [
    "vehicle_motion",
    "vehicle_motion_corrected",
    "previous_readings",
    "live_vehicles",
    "lane_neighbours",
    "collision_flags",
    "collision_risks_corrected",
    "over_speed",
    "over_speed_corrected",
    "live_counts",
    "road_stats_corrected",
    "speeding_onsets",
    "rolling_risk",
    "dangerous_vehicles",
    "kpi_history",
    "kpi_range",
    "kpi_timeline",
    "vehicle_trips",
    "fines_ledger",
    "shared_plates",
    "road_hotspots",
    "restate_road_days",
    "crashes",
]


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_dirty_tables(spark, name):
    job, sql = CASES[name]
    testing.assert_matches(job(spark, _dir("odd")), sql.format(as_of=J.REPORT_AS_OF), _dir("odd"))


@pytest.mark.parametrize("name", [
    "vehicle_motion", "over_speed", "banned_vehicles", "driving_status", "road_stats", "vehicle_trips", "fines_ledger", "road_hours",
    "shared_plates", "road_hotspots", "restate_road_days", "crashes", "travel_pairs", "road_limits", "dashboard_pages", "feed_to_dashboard",
])
def test_matches_sql_at_sf001(spark, name):
    job, sql = CASES[name]
    testing.assert_matches(job(spark, _dir("sf0.01")), sql.format(as_of=J.REPORT_AS_OF), _dir("sf0.01"))


@pytest.mark.parametrize("name", SEGMENTED)
def test_split_hot_keys_give_the_same_rows(spark, small_segments, name):
    job, sql = CASES[name]
    testing.assert_matches(job(spark, _dir("odd")), sql.format(as_of=J.REPORT_AS_OF), _dir("odd"))


@pytest.mark.parametrize("range_s", [1, 60, 300, None])
def test_kpi_range_windows(spark, range_s):
    sql = J.KPI_RANGE_SQL
    if range_s is None:
        sql = sql.replace("WHERE k.stamp IS NOT NULL AND epoch_us(k.stamp) > epoch_us(now) - 10000000", "WHERE k.stamp IS NOT NULL")
    else:
        sql = sql.replace("- 10000000)", f"- {range_s * 1_000_000})")
    assert sql != J.KPI_RANGE_SQL
    testing.assert_matches(J.kpi_range_job(spark, _dir("sf0.01"), range_s=range_s), sql, _dir("sf0.01"))
