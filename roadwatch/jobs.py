"""Runnable jobs: each reads the tables under a data folder and returns a DataFrame.

Every function here takes ``(spark, data_dir)`` plus keyword options (``as_of``,
``rules``, output locations) and composes the operators. Tables are Parquet files named
``<table>.parquet`` inside ``data_dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.columns import micros, seconds_to_micros, to_micros
from roadwatch.functions.storage import shared_folder
from roadwatch.operators import dashboard as D
from roadwatch.operators import encounters as EN
from roadwatch.operators import enrich as E
from roadwatch.operators import history as H
from roadwatch.operators import motion as M
from roadwatch.operators import safety as S
from roadwatch.operators import stats as ST
from roadwatch.operators import tracks as TR
from roadwatch.operators.dashboard import KPI_HISTORY_SQL, KPI_RANGE_SQL, READ_RESULT_SQL, STALENESS_SQL
from roadwatch.operators.enrich import VEHICLE_MODELS_SQL
from roadwatch.operators.motion import PREVIOUS_READINGS_SQL, VEHICLE_MOTION_CORRECTED_SQL, VEHICLE_MOTION_SQL
from roadwatch.operators.readings import READING_COLUMNS, READINGS_SQL, all_readings, hot_plates, readings, upsert_readings
from roadwatch.operators.timeline import hot_apart, hot_keys
from roadwatch.plans import ingest as I
from roadwatch.plans import replay as RP
from roadwatch.plans import reports as RE
from roadwatch.plans import road_records as RR
from roadwatch.plans.archive import ARCHIVE_SQL_TAIL, archive_store
from roadwatch.plans.restate import restate_road_days
from roadwatch.rules import CORRECTED, LITERAL, Rules
from roadwatch.sources import days as DY
from roadwatch.sources import feed as FD
from roadwatch.sources import kvstore as KV
from roadwatch.sources import roads as RD
from roadwatch.sources.feed import INGEST_POSITION_FEED_SQL, PARSE_MESSAGES_SQL, PARSE_REJECTS_SQL
from roadwatch.sources.kvstore import DECODE_KV_SQL, DECODE_REJECTS_SQL
from roadwatch.sources.results import LIST_SCHEMAS, ResultsStore, publish_table, read_table
from roadwatch.sources.roads import READ_ROADS_SQL, ROAD_LINES_CTE
from roadwatch.sources.versions import committed, write_new

__all__ = [
    "DECODE_KV_SQL", "DECODE_REJECTS_SQL", "INGEST_POSITION_FEED_SQL", "KPI_HISTORY_SQL", "KPI_RANGE_SQL",
    "PARSE_MESSAGES_SQL", "PARSE_REJECTS_SQL", "READ_RESULT_SQL", "READ_ROADS_SQL", "STALENESS_SQL",
    "VEHICLE_MODELS_SQL", "PREVIOUS_READINGS_SQL",
]

# The reporting instant used when none is given: the end of the recorded traffic.
REPORT_AS_OF = "2026-11-06T21:20:00+00:00"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _log(spark, data_dir):
    return table(spark, data_dir, "position_log")


def live_log(spark, data_dir, as_of):
    """The log as live analyses need it: a small part of the log by day (``sources.days``) where
    ``data_dir`` has one as ``position_days``, else the whole table."""
    root = os.path.join(data_dir, "position_days")
    if committed(spark, os.path.join(root, "readings"), "v="):
        return DY.live_log(spark, root, as_of, LITERAL.risk_lookback_s)
    return _log(spark, data_dir)


def _published(spark, data_dir, name, rows, as_of, out_dir):
    """``rows`` published as the list ``name`` with the freshness stamp, as then read."""
    store = ResultsStore(spark, out_dir or work_dir(spark, "results"))
    return RE.publish_list(store, name, rows, live_log(spark, data_dir, as_of), as_of)


# ---------------------------------------------------------------- readings and motion


def upsert_readings_job(spark, data_dir):
    return upsert_readings(_log(spark, data_dir)).select(*READING_COLUMNS)


def vehicle_motion_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return M.motion(_log(spark, data_dir), as_of, rules)


def vehicle_motion_corrected_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return vehicle_motion_job(spark, data_dir, as_of=as_of, rules=CORRECTED)


def previous_readings_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    log = _log(spark, data_dir)
    return M.previous_readings(readings(log, as_of), hot_plates(log))


def speed_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return vehicle_motion_job(spark, data_dir, as_of=as_of).select("plate", "event_time", "speed")


def acceleration_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return vehicle_motion_job(spark, data_dir, as_of=as_of).select("plate", "event_time", "acceleration")


def lane_flag_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return vehicle_motion_job(spark, data_dir, as_of=as_of).select("plate", "event_time", "lane_flag")


def trailing_job(spark, data_dir, *, as_of=REPORT_AS_OF, span_s: float = 60.0, inclusive: bool = False):
    since = to_micros(as_of) - seconds_to_micros(span_s)
    return M.motion_since(live_log(spark, data_dir, as_of), as_of, since, LITERAL, inclusive=inclusive)


def live_vehicles_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return M.live_vehicles(live_log(spark, data_dir, as_of), as_of, rules).select(*M.MOTION_COLUMNS)


# ---------------------------------------------------------------- live analyses


def _flags(spark, data_dir, as_of, rules):
    return S.live_flags(live_log(spark, data_dir, as_of), as_of, rules)


def lane_neighbours_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    log = live_log(spark, data_dir, as_of)
    live = M.live_vehicles(log, as_of, LITERAL)
    hot = S.lane_hot_keys(log, as_of)
    return S.lane_neighbours(live, LITERAL, hot=hot).select(*M.MOTION_COLUMNS, "prev_pos", "prev_speed")


def collision_flags_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return _flags(spark, data_dir, as_of, rules)


def collision_risks_rows(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return S.collision_risks(_flags(spark, data_dir, as_of, rules))


def collision_risks_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Live vehicles at risk of collision, published as ``list_collisions_risk``."""
    return _published(spark, data_dir, "list_collisions_risk", collision_risks_rows(spark, data_dir, as_of=as_of), as_of, out_dir)


def collision_risks_corrected_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return collision_risks_rows(spark, data_dir, as_of=as_of, rules=CORRECTED)


def over_speed_rows(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return S.over_speed(_flags(spark, data_dir, as_of, rules))


def over_speed_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Live vehicles over their road's limit, published as ``list_over_speed``."""
    return _published(spark, data_dir, "list_over_speed", over_speed_rows(spark, data_dir, as_of=as_of), as_of, out_dir)


def over_speed_corrected_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return over_speed_rows(spark, data_dir, as_of=as_of, rules=CORRECTED)


def lane_order_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return S.lane_order(M.live_vehicles(live_log(spark, data_dir, as_of), as_of, LITERAL))


def live_counts_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    """One row with the four live counts and the freshness stamp."""
    log = live_log(spark, data_dir, as_of)
    live = M.live_vehicles(log, as_of, rules)
    return ST.live_counts(S.flag_live_set(live, rules, hot=S.lane_hot_keys(log, as_of, rules)))


def n_roads_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return ST.n_roads(M.live_vehicles(live_log(spark, data_dir, as_of), as_of))


def n_vehicles_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return ST.n_vehicles(M.live_vehicles(live_log(spark, data_dir, as_of), as_of))


def n_collision_risks_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return ST.count_rows(collision_risks_rows(spark, data_dir, as_of=as_of), "n_collision_risks")


def n_over_speed_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return ST.count_rows(over_speed_rows(spark, data_dir, as_of=as_of), "n_over_speed")


def freshness_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return ST.freshness(M.live_vehicles(live_log(spark, data_dir, as_of), as_of))


# ---------------------------------------------------------------- historical analyses


def roads_per_vehicle_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return ST.roads_per_vehicle(readings(_log(spark, data_dir), as_of))


def approx_roads_per_vehicle_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return ST.approx_roads_per_vehicle(readings(_log(spark, data_dir), as_of))


def top_vehicles_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL, out_dir: str | None = None):
    """The vehicles that used the most roads, published as ``top_100``."""
    rows = ST.top_vehicles(roads_per_vehicle_job(spark, data_dir, as_of=as_of), rules.top_k)
    return ST.top_vehicles(_published(spark, data_dir, "top_100", rows, as_of, out_dir), rules.top_k)


def distinct_vehicle_roads_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return ST.distinct_vehicle_roads(readings(_log(spark, data_dir), as_of))


def road_stats_rows(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    rows = M.motion(_log(spark, data_dir), as_of, rules, prev_speed=rules.accidents_on_stop)
    return ST.road_stats(rows, rules)


def road_stats_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Mean speed, accidents and crossing time per road, published as ``list_roads``."""
    return _published(spark, data_dir, "list_roads", road_stats_rows(spark, data_dir, as_of=as_of), as_of, out_dir)


def road_stats_corrected_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return road_stats_rows(spark, data_dir, as_of=as_of, rules=CORRECTED)


def speeding_onsets_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    log = live_log(spark, data_dir, as_of)
    hot = hot_plates(log)
    return S.speeding_onsets(S.ban_window(log, as_of, rules, hot=hot), rules, hot=hot)


def banned_vehicles_rows(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return S.speeding_bans(_log(spark, data_dir), as_of, rules)


def banned_vehicles_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Vehicles banned for repeated speeding, published as ``list_banned_cars``."""
    return _published(spark, data_dir, "list_banned_cars", banned_vehicles_rows(spark, data_dir, as_of=as_of), as_of, out_dir)


def banned_vehicles_corrected_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return banned_vehicles_rows(spark, data_dir, as_of=as_of, rules=CORRECTED)


def _risk(spark, data_dir, score, as_of, rules: Rules):
    """The motion of the risk lookback as ``score`` rates it, busy plates apart from the others."""
    log = live_log(spark, data_dir, as_of)
    return hot_apart(log, hot_plates(log), lambda part, hot: score(S.risk_rows(part, as_of, rules, hot=hot), rules, hot=hot))


def risk_events_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return _risk(spark, data_dir, S.risk_events, as_of, rules).select("plate", "event_time", "risk_counter")


def rolling_risk_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    scored = _risk(spark, data_dir, S.rolling_risk, as_of, rules)
    return scored.select("plate", "event_time", "risk_counter", "risk_i", "dangerous_driving")


def driving_status_rows(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return S.driving_status(_log(spark, data_dir), as_of, rules)


def driving_status_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Every live vehicle with its risk score and verdict, published as ``list_dangerous_cars``."""
    return _published(spark, data_dir, "list_dangerous_cars", driving_status_rows(spark, data_dir, as_of=as_of), as_of, out_dir)


def dangerous_vehicles_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return S.dangerous_vehicles(driving_status_rows(spark, data_dir, as_of=as_of, rules=rules))


def dangerous_vehicles_corrected_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return dangerous_vehicles_job(spark, data_dir, as_of=as_of, rules=CORRECTED)


# ---------------------------------------------------------------- whole histories


def _all_readings(spark, data_dir, as_of, **columns):
    return all_readings(_log(spark, data_dir), table(spark, data_dir, "position_history"), as_of, **columns)


def _hot_in_all(spark, data_dir):
    """The plates to split, counted on the tables themselves rather than on the readings derived from them."""
    history = table(spark, data_dir, "position_history")
    return hot_plates(_log(spark, data_dir).select("plate", "event_time").unionByName(history.select("plate", "event_time")))


def vehicle_trips_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return H.vehicle_trips(_all_readings(spark, data_dir, as_of, values=["road", "pos"]), hot=_hot_in_all(spark, data_dir))


def fines_ledger_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Every vehicle's fines, kept as a written table."""
    ledger = H.fines_ledger(_all_readings(spark, data_dir, as_of), hot=_hot_in_all(spark, data_dir))
    return spark.read.parquet(write_new(ledger, os.path.join(out_dir or work_dir(spark, "fines"), "ledger")))


def road_hours_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    return H.road_hours(M.vehicle_motion(_all_readings(spark, data_dir, as_of), rules, hot=_hot_in_all(spark, data_dir)))


def shared_plates_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return H.shared_plates(readings(_log(spark, data_dir), as_of))


def road_hotspots_job(spark, data_dir, *, rules: Rules = LITERAL):
    history = table(spark, data_dir, "position_history")
    return H.road_hotspots(upsert_readings(history), rules, hot=hot_plates(history))


def restate_road_days_job(spark, data_dir, *, rules: Rules = LITERAL, out_dir: str | None = None):
    return restate_road_days(table(spark, data_dir, "position_history"), out_dir or work_dir(spark, "road-days"), rules)


def crashes_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return EN.crashes(_all_readings(spark, data_dir, as_of), hot=_hot_in_all(spark, data_dir))


def travel_pairs_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return EN.travel_pairs(_all_readings(spark, data_dir, as_of))


def vehicle_tracks_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    log = _log(spark, data_dir)
    return TR.vehicle_tracks(readings(log, as_of), hot=hot_keys(log, ["plate", "road"], micros("event_time")))


def road_limits_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Each road's limits over time; the readings that contradict them are written as a table."""
    rows = _all_readings(spark, data_dir, as_of)
    return RR.road_limits(rows, _latest_roads(spark, data_dir), out_dir or work_dir(spark, "road-limits"))


def road_weeks_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Each road's last seven days, from one written summary per road and day."""
    rows = M.vehicle_motion(_all_readings(spark, data_dir, as_of), CORRECTED, hot=_hot_in_all(spark, data_dir))
    return RR.road_spans(RR.summarise_road_days(rows, out_dir or work_dir(spark, "road-weeks")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what the job of the same name returns, over views named like the
# tables; ``{as_of}`` is replaced by an ISO UTC time.

_R = "WITH r AS (" + READINGS_SQL + ")"
_M, _MC = VEHICLE_MOTION_SQL, VEHICLE_MOTION_CORRECTED_SQL
_LIVE = _M + S.LIVE_CTE
_LIVE_C = _MC + S.LIVE_CTE
_FLAGS = _LIVE + S.NEIGHBOURS_CTE + S.FLAGS_CTE
_FLAGS_C = _LIVE_C + S.NEIGHBOURS_CTE + S.FLAGS_CORRECTED_CTE
_MOTION_OUT = " SELECT " + S.MOTION_COLS_SQL + " FROM m"

ARCHIVE_STORE_SQL = KV.DECODE_CTE + ARCHIVE_SQL_TAIL
UPSERT_READINGS_SQL = (
    "SELECT arrival_seq, event_time, road, plate, lane, pos, road_length, speed_limit FROM position_log "
    "QUALIFY row_number() OVER (PARTITION BY plate, event_time ORDER BY arrival_seq DESC) = 1"
)
VEHICLE_MOTION_ROWS_SQL = _M + _MOTION_OUT
VEHICLE_MOTION_CORRECTED_ROWS_SQL = _MC + _MOTION_OUT
SPEED_SQL = _M + " SELECT plate, event_time, speed FROM m"
ACCELERATION_SQL = _M + " SELECT plate, event_time, acceleration FROM m"
LANE_FLAG_SQL = _M + " SELECT plate, event_time, lane_flag FROM m"
TRAILING_SQL = _M + _MOTION_OUT + " WHERE event_time > TIMESTAMPTZ '{as_of}' - INTERVAL 60 SECOND"
LIVE_VEHICLES_SQL = _LIVE + " SELECT " + S.MOTION_COLS_SQL + " FROM live"
LANE_NEIGHBOURS_SQL = _LIVE + S.NEIGHBOURS_CTE + S.LANE_NEIGHBOURS_SQL_TAIL
COLLISION_FLAGS_SQL = _FLAGS + " SELECT * FROM fl"
COLLISION_RISKS_SQL = _FLAGS + " SELECT * FROM fl WHERE collision_risk"
COLLISION_RISKS_CORRECTED_SQL = _FLAGS_C + " SELECT * FROM fl WHERE collision_risk"
OVER_SPEED_SQL = _FLAGS + S.OVER_SPEED_SELECT
OVER_SPEED_CORRECTED_SQL = _FLAGS_C + S.OVER_SPEED_SELECT
LANE_ORDER_SQL = _LIVE + S.LANE_ORDER_SQL_TAIL
N_ROADS_SQL = _LIVE + " SELECT count(DISTINCT road) AS n_roads FROM live"
N_VEHICLES_SQL = _LIVE + " SELECT count(DISTINCT plate) AS n_vehicles FROM live"
N_COLLISION_RISKS_SQL = _FLAGS + " SELECT count(*) FILTER (WHERE collision_risk) AS n_collision_risks FROM fl"
N_OVER_SPEED_SQL = _FLAGS + " SELECT count(*) FILTER (WHERE abs(speed) > speed_limit) AS n_over_speed FROM fl"
FRESHNESS_SQL = _LIVE + " SELECT max(event_time) AS freshness FROM live"
LIVE_COUNTS_SQL = (
    _FLAGS
    + " SELECT (SELECT count(DISTINCT road) FROM live) AS n_roads, (SELECT count(DISTINCT plate) FROM live) AS n_vehicles, "
    "(SELECT count(*) FILTER (WHERE collision_risk) FROM fl) AS n_collision_risks, "
    "(SELECT count(*) FILTER (WHERE abs(speed) > speed_limit) FROM fl) AS n_over_speed, "
    "(SELECT max(event_time) FROM live) AS freshness"
)
ROADS_PER_VEHICLE_SQL = _R + ST.ROADS_PER_VEHICLE_SQL_TAIL
TOP_VEHICLES_SQL = _R + ST.TOP_VEHICLES_SQL_TAIL
DISTINCT_VEHICLE_ROADS_SQL = _R + ST.DISTINCT_VEHICLE_ROADS_SQL_TAIL
ROAD_STATS_SQL = _M + ST.ROAD_STATS_SQL_TAIL
ROAD_STATS_CORRECTED_SQL = _MC + ST.ROAD_STATS_CORRECTED_SQL_TAIL
SPEEDING_ONSETS_SQL = _M + S.ONSETS_CTE.replace("{speed}", "speed") + " SELECT * FROM ons"
BANNED_VEHICLES_SQL = _M + S.ONSETS_CTE.replace("{speed}", "speed") + S.BANNED_SQL_TAIL
BANNED_VEHICLES_CORRECTED_SQL = _MC + S.ONSETS_CTE.replace("{speed}", "abs(speed)") + S.BANNED_SQL_TAIL
_RISK = _M + S.RISK_CTE.replace("{speed}", "speed").replace("{acc}", "acceleration")
_RISK_C = _MC + S.RISK_CTE.replace("{speed}", "abs(speed)").replace("{acc}", "abs(acceleration)")
RISK_EVENTS_SQL = _RISK + " SELECT plate, event_time, CAST(risk_counter AS INTEGER) AS risk_counter FROM re"
ROLLING_RISK_SQL = (
    _RISK + " SELECT plate, event_time, CAST(risk_counter AS INTEGER) AS risk_counter, risk_i, dangerous_driving FROM rk"
)
DRIVING_STATUS_SQL = _RISK + " SELECT * FROM ds"
DANGEROUS_VEHICLES_SQL = _RISK + " SELECT * FROM ds WHERE dangerous_driving"
DANGEROUS_VEHICLES_CORRECTED_SQL = _RISK_C + " SELECT * FROM ds WHERE dangerous_driving"


# ---------------------------------------------------------------- sources, lookups, ingest




def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's outputs under the cluster's shared checkpoint folder."""
    return os.path.join(shared_folder(spark), "roadwatch", f"{name}-{uuid.uuid4().hex[:12]}")


def parse_messages_job(spark, data_dir):
    return FD.parse_messages(table(spark, data_dir, "feed_messages"))


def parse_rejects_job(spark, data_dir):
    return FD.parse_rejects(table(spark, data_dir, "feed_messages"))


def decode_kv_job(spark, data_dir):
    return KV.decode_kv(table(spark, data_dir, "kv_store"))


def archive_store_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """The reading store divided into what stays and, by day, what is archived."""
    return archive_store(table(spark, data_dir, "kv_store"), out_dir or work_dir(spark, "archive"), as_of)


def decode_rejects_job(spark, data_dir):
    return KV.decode_rejects(table(spark, data_dir, "kv_store"))


def encode_kv_job(spark, data_dir):
    return KV.encode_kv(upsert_readings(_log(spark, data_dir)))


def read_roads_job(spark, data_dir):
    return RD.read_roads(table(spark, data_dir, "world_file"))


def road_rejects_job(spark, data_dir):
    """The road file's lines that cannot become road rows, to be repaired."""
    return RD.road_rejects(table(spark, data_dir, "world_file"))


def _latest_roads(spark, data_dir):
    return RD.latest_roads(RD.read_roads(table(spark, data_dir, "world_file")))


def enrich_with_roads_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return E.enrich_with_roads(readings(_log(spark, data_dir), as_of), _latest_roads(spark, data_dir))


def road_profile_job(spark, data_dir):
    return E.road_profile(_latest_roads(spark, data_dir))


def vehicle_models_job(spark, data_dir):
    return E.vehicle_models(_log(spark, data_dir))


def ingest_position_feed_job(spark, data_dir, *, out_dir: str | None = None):
    out = out_dir or work_dir(spark, "ingest")
    feed = table(spark, data_dir, "feed_messages")
    return I.ingest_position_feed(feed, os.path.join(out, "store"), os.path.join(out, "quarantine"))


def merge_readings_into_store_job(spark, data_dir, *, out_dir: str | None = None):
    """Seeds a versioned store from the key/value dump, then merges the ingested feed."""
    out = out_dir or work_dir(spark, "merge")
    root = os.path.join(out, "store")
    I.merge_into_store(root, I.store_from_kv(table(spark, data_dir, "kv_store")))
    new, _ = I.ingest_feed(table(spark, data_dir, "feed_messages"))
    return I.merge_into_store(root, new)


# ---------------------------------------------------------------- dashboard


def _results(spark, data_dir):
    return D.read_result(table(spark, data_dir, "kpi_polls"))


def read_result_job(spark, data_dir):
    return _results(spark, data_dir)


def staleness_job(spark, data_dir):
    return D.staleness(_results(spark, data_dir))


def kpi_history_job(spark, data_dir):
    return D.kpi_history(_results(spark, data_dir))


def kpi_range_job(spark, data_dir, *, range_s: float | None = 10.0):
    return D.kpi_range(_results(spark, data_dir), range_s)


def report_view_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return D.report_view(over_speed_rows(spark, data_dir, as_of=as_of))


def preview_job(spark, data_dir, *, as_of=REPORT_AS_OF, rules: Rules = LITERAL):
    log = _log(spark, data_dir)
    hot = hot_plates(log)
    recent = RE.recent_motion(log, as_of, rules, hot=hot)
    live = RE.live_frames(log, as_of, rules, hot=hot, recent=recent)
    hist = RE.historical_frames(log, as_of, rules, hot=hot, recent=recent)
    n = rules.preview_rows
    return D.preview(
        {
            "list_over_speed": (live["list_over_speed"], "plate", n),
            "list_collisions_risk": (live["list_collisions_risk"], "plate", n),
            "list_roads": (hist["list_roads"], "road", n),
            "list_banned_cars": (hist["list_banned_cars"], "plate", None),
            "list_dangerous_cars": (S.dangerous_vehicles(hist["list_dangerous_cars"]), "plate", None),
        }
    )


def publish_table_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    path = os.path.join(out_dir or work_dir(spark, "publish"), "list_roads")
    publish_table(road_stats_rows(spark, data_dir, as_of=as_of), path)
    return read_table(spark, path, LIST_SCHEMAS["list_roads"])


def publish_kpis_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    store = ResultsStore(spark, out_dir or work_dir(spark, "results"))
    RE.live_report(_log(spark, data_dir), as_of, store=store)
    return store.read_kpis()


def live_report_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    store = ResultsStore(spark, out_dir or work_dir(spark, "results"))
    return RE.live_report(live_log(spark, data_dir, as_of), as_of, store=store)


def historical_report_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    store = ResultsStore(spark, out_dir or work_dir(spark, "results"))
    return RE.historical_report(_log(spark, data_dir), as_of, store=store)


def refresh_dashboard_results_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    store = ResultsStore(spark, out_dir or work_dir(spark, "results"))
    return RE.refresh_dashboard_results(_log(spark, data_dir), as_of, store=store)


def dashboard_refresh_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Refreshes the results, then serves the page from the store and the poll log."""
    store = ResultsStore(spark, out_dir or work_dir(spark, "results"))
    RE.refresh_dashboard_results(_log(spark, data_dir), as_of, store=store)
    return D.dashboard_panels(store, _results(spark, data_dir), as_of)


def dashboard_pages_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """Refreshes the results, then shows all six lists page by page."""
    store = ResultsStore(spark, out_dir or work_dir(spark, "results"))
    RE.refresh_dashboard_results(_log(spark, data_dir), as_of, store=store)
    lists = {name: store.read_list(name) for name in LIST_SCHEMAS}
    lists["list_dangerous_cars"] = S.dangerous_vehicles(lists["list_dangerous_cars"])
    return D.display_pages(lists)


def feed_to_dashboard_job(spark, data_dir, *, as_of=REPORT_AS_OF, out_dir: str | None = None):
    """The whole application in one run: merges the raw feed into the reading store, sets
    malformed messages aside, then computes and publishes all results from that store."""
    out = out_dir or work_dir(spark, "application")
    new, malformed = I.ingest_feed(table(spark, data_dir, "feed_messages"))
    write_new(malformed, os.path.join(out, "quarantine"))
    root = os.path.join(out, "store")
    I.merge_into_store(root, I.store_from_kv(table(spark, data_dir, "kv_store")))
    stored = I.merge_into_store(root, new)
    # The store holds one row per plate and time, so no landing order is left to compare.
    stored = stored.withColumn("arrival_seq", F.xxhash64("plate", "event_time"))
    return RE.refresh_dashboard_results(stored, as_of, store=ResultsStore(spark, os.path.join(out, "results")))


def kpi_timeline_job(spark, data_dir, *, as_of=REPORT_AS_OF):
    return RP.kpi_timeline(_log(spark, data_dir), as_of)



ENRICH_WITH_ROADS_SQL = (
    ROAD_LINES_CTE
    + ", r AS (" + READINGS_SQL + ") "
    "SELECT r.plate, r.event_time, r.road, latest.length AS world_length, latest.speed_limit AS world_speed_limit "
    "FROM r LEFT JOIN latest ON r.road = latest.road_name"
)
ROAD_PROFILE_SQL = ROAD_LINES_CTE + (
    "SELECT road_name, CAST(lanes_f + lanes_b AS INTEGER) AS lanes_total, prob_of_new_car / 1e2 AS p_new_car, "
    "prob_of_changing_lane / 1e2 AS p_changing_lane, prob_of_collision / 1e2 AS p_collision FROM latest"
)
ENCODE_KV_SQL = (
    "WITH r AS (" + UPSERT_READINGS_SQL + "), u AS (SELECT *, epoch_us(event_time) AS us FROM r) "
    "SELECT CASE WHEN us % 1000000 = 0 THEN CAST(us // 1000000 AS VARCHAR) "
    "ELSE CAST(floor(us / 1e6)::BIGINT AS VARCHAR) || '.' || rtrim(lpad(CAST(us - floor(us / 1e6)::BIGINT * 1000000 AS VARCHAR), 6, '0'), '0') END "
    "|| ' ' || plate AS key, "
    "coalesce(road, '') || ' ' || coalesce(CAST(lane AS VARCHAR), '') || ' ' || coalesce(CAST(pos AS VARCHAR), '') || ' ' "
    "|| coalesce(CAST(road_length AS VARCHAR), '') || ' ' || coalesce(CAST(speed_limit AS VARCHAR), '') AS value FROM u"
)
REPORT_VIEW_SQL = _FLAGS + " SELECT plate, speed, collision_risk FROM fl WHERE abs(speed) > speed_limit"
KPI_TIMELINE_SQL = _M + RP.KPI_TIMELINE_SQL_TAIL

# All lists at once, then the ten results with their row counts and shared stamp.
_ALL = _FLAGS + (S.ONSETS_CTE + ", ban AS (" + S.BANNED_SQL_TAIL + ")" + S.RISK_CTE).replace("{speed}", "speed").replace("{acc}", "acceleration") + (
    ", top AS (" + ST.TOP_VEHICLES_SQL_TAIL + "), roads AS (" + ST.ROAD_STATS_SQL_TAIL + ")"
)
REFRESH_RESULTS_SQL = _ALL + """
, res AS (SELECT 'n_roads' AS result, 1 AS n_rows, count(DISTINCT road) AS value FROM live
UNION ALL SELECT 'n_cars', 1, count(*) FROM live
UNION ALL SELECT 'n_collisions_risk', 1, count(*) FILTER (WHERE collision_risk) FROM fl
UNION ALL SELECT 'n_over_speed', 1, count(*) FILTER (WHERE abs(speed) > speed_limit) FROM fl
UNION ALL SELECT 'list_over_speed', count(*) FILTER (WHERE abs(speed) > speed_limit), NULL FROM fl
UNION ALL SELECT 'list_collisions_risk', count(*) FILTER (WHERE collision_risk), NULL FROM fl
UNION ALL SELECT 'top_100', count(*), NULL FROM top UNION ALL SELECT 'list_banned_cars', count(*), NULL FROM ban
UNION ALL SELECT 'list_roads', count(*), NULL FROM roads UNION ALL SELECT 'list_dangerous_cars', count(*), NULL FROM ds)
SELECT result, n_rows, value, (SELECT max(event_time) FROM live) AS stamp FROM res
"""
DASHBOARD_PAGES_SQL = _ALL + """
, shown AS (SELECT 'list_over_speed' AS result, row_number() OVER (ORDER BY plate) AS ord, plate, NULL AS road, speed, collision_risk,
  NULL::BIGINT AS n_roads, NULL::DOUBLE AS mean_speed, NULL::DOUBLE AS avg_traversal_time, NULL::BIGINT AS n_accidents FROM fl WHERE abs(speed) > speed_limit
UNION ALL SELECT 'list_collisions_risk', row_number() OVER (ORDER BY plate), plate, NULL, speed, NULL, NULL, NULL, NULL, NULL FROM fl WHERE collision_risk
UNION ALL SELECT 'list_banned_cars', row_number() OVER (ORDER BY plate), plate, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ban
UNION ALL SELECT 'list_dangerous_cars', row_number() OVER (ORDER BY plate), plate, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ds WHERE dangerous_driving
UNION ALL SELECT 'top_100', row_number() OVER (ORDER BY n_roads DESC, plate), plate, NULL, NULL, NULL, n_roads, NULL, NULL, NULL FROM top
UNION ALL SELECT 'list_roads', row_number() OVER (ORDER BY road NULLS FIRST), NULL, road, NULL, NULL, NULL, mean_speed, avg_traversal_time, n_accidents FROM roads)
SELECT result, (ord - 1) // 20 + 1 AS page, ord, plate, road, speed, collision_risk, n_roads, mean_speed, avg_traversal_time, n_accidents FROM shown
"""
# The merged store stands in for the reading log.
FEED_TO_DASHBOARD_SQL = (
    "WITH merged AS (SELECT *, 1 AS new, '' AS key FROM (" + INGEST_POSITION_FEED_SQL + ") UNION ALL BY NAME "
    "SELECT *, 0 AS new FROM (" + DECODE_KV_SQL + ") WHERE event_time IS NOT NULL AND plate IS NOT NULL), "
    "position_log AS (SELECT *, 0 AS arrival_seq FROM merged "
    "QUALIFY row_number() OVER (PARTITION BY plate, event_time ORDER BY new DESC, key DESC) = 1) "
    "SELECT * FROM (" + REFRESH_RESULTS_SQL + ")"
)
