"""Refresh jobs: compute the ten monitoring results at one instant and publish them.

The live half (road, vehicle, collision-risk and over-speed counts, the over-speed and
collision lists) works on the live set only. The historical half (top vehicles, bans,
road statistics, driving status) reads history. Both are stamped with the same
freshness: the newest reading time in the live set.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import seconds_to_micros, to_micros, ts_micros
from roadwatch.operators import motion as M
from roadwatch.operators import safety as S
from roadwatch.operators import stats as ST
from roadwatch.operators.readings import hot_plates, readings
from roadwatch.rules import LITERAL, Rules
from roadwatch.sources.results import COUNT_NAMES, RESULT_NAMES, ResultsStore


def recent_motion(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> DataFrame:
    """Motion rows covering every live-side result (live set, bans, driving status)."""
    span = max(rules.live_s, rules.ban_window_s, S.status_span_s(rules))
    since = to_micros(as_of) - seconds_to_micros(span)
    return M.motion_since(log, as_of, since, rules, inclusive=True, hot=hot)


def live_frames(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None, recent: DataFrame | None = None) -> dict[str, DataFrame]:
    """Live set with flags, both live lists and the one-row count table."""
    recent = recent_motion(log, as_of, rules, hot=hot) if recent is None else recent
    lanes = S.lane_hot_keys(log, as_of, rules)
    flagged = S.flag_live_set(M.live_from_motion(recent, as_of, rules), rules, hot=lanes).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    candidates = flagged.where(F.col("speed").isNotNull())
    return {
        "live": flagged,
        "list_over_speed": S.over_speed(candidates),
        "list_collisions_risk": S.collision_risks(candidates),
        "counts": ST.live_counts(flagged),
    }


def history_frames(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> dict[str, DataFrame]:
    """The two lists that depend on every stored reading."""
    stored = readings(log, as_of)
    history = M.vehicle_motion(stored, rules, prev_speed=rules.accidents_on_stop, hot=hot)
    return {"top_100": ST.top_vehicles(ST.roads_per_vehicle(stored), rules.top_k), "list_roads": ST.road_stats(history, rules)}


def driver_frames(recent: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None) -> dict[str, DataFrame]:
    """Bans and driving status, from the motion of the last minutes."""
    return {
        "list_banned_cars": S.bans_from(recent, as_of, rules, hot=hot),
        "list_dangerous_cars": S.driving_status_from(recent, as_of, rules, hot=hot),
    }


def historical_frames(log: DataFrame, as_of, rules: Rules = LITERAL, *, hot=None, recent: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four historical lists."""
    hot = hot_plates(log) if hot is None else hot
    recent = recent_motion(log, as_of, rules, hot=hot) if recent is None else recent
    return history_frames(log, as_of, rules, hot=hot) | driver_frames(recent, as_of, rules, hot=hot)


def write_lists(store: ResultsStore, snapshot: str, lists: dict[str, DataFrame], parallel: int = 4) -> None:
    """Write independent lists as concurrent Spark jobs, so the scheduler can overlap
    their stages; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(lists)))) as pool:
        for f in [pool.submit(store.write_list, snapshot, name, df) for name, df in lists.items()]:
            f.result()


def publish_list(store: ResultsStore, name: str, rows: DataFrame, log: DataFrame, as_of, rules: Rules = LITERAL) -> DataFrame:
    """Publish one list with its freshness stamp, leaving all other results as they are;
    returns the list as published."""
    since = to_micros(as_of) - seconds_to_micros(rules.live_s)
    live = log.where((F.col("event_time") > ts_micros(since)) & (F.col("event_time") <= ts_micros(to_micros(as_of))))
    stamp = live.agg(F.max("event_time").alias("stamp")).select(F.lit(f"time_{name}").alias("name"), F.lit(None).cast("long").alias("value"), "stamp")
    previous = store.read_kpis()
    both = previous.withColumn("now", F.lit(0)).unionByName(stamp.withColumn("now", F.lit(1)))
    newest = F.max_by("stamp", F.when(F.col("stamp").isNotNull(), F.col("now")))  # with nothing live the old stamp stays
    kpis = both.groupBy("name").agg(F.max("value").alias("value"), newest.alias("stamp"))
    snapshot = store.new_snapshot()
    with ThreadPoolExecutor(max_workers=2) as pool:
        for f in [pool.submit(store.write_list, snapshot, name, rows), pool.submit(store.write_kpis, snapshot, kpis.coalesce(1))]:
            f.result()
    store.commit(snapshot)
    return store.read_list(name, snapshot)


def kpi_rows(counts: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """The four counts and the ten ``time_<result>`` stamps as (name, value, stamp) rows.

    ``counts`` is the one-row live count table. When nothing is live the counts are 0 and
    each stamp keeps its previous value (``previous`` holds the last published rows).
    """
    pairs = [("n_roads", "n_roads"), ("n_cars", "n_vehicles"), ("n_collisions_risk", "n_collision_risks"),
             ("n_over_speed", "n_over_speed")]
    items = [F.struct(F.lit(n).alias("name"), F.col(c).cast("long").alias("value")) for n, c in pairs]
    items += [F.struct(F.lit(f"time_{r}").alias("name"), F.lit(None).cast("long").alias("value")) for r in RESULT_NAMES]
    rows = counts.select(F.explode(F.array(*items)).alias("_k"), F.col("freshness").alias("stamp")).select(
        "_k.name", "_k.value", "stamp"
    )
    if previous is not None:
        prev = F.broadcast(previous.select(F.col("name").alias("_name"), F.col("stamp").alias("_prev")))
        rows = rows.join(prev, rows["name"] == F.col("_name"), "left").select(
            "name", "value", F.coalesce("stamp", "_prev").alias("stamp")
        )
    return rows


def live_report(log: DataFrame, as_of, rules: Rules = LITERAL, *, store: ResultsStore | None = None,
                snapshot: str | None = None) -> DataFrame:
    """One row of live counts and freshness; with a store, also publishes both live lists
    and the counts with stamps into ``snapshot`` (committed when it is new)."""
    frames = live_frames(log, as_of, rules)
    if store is None:
        return frames["counts"]
    own = snapshot is None
    snapshot = snapshot or store.new_snapshot()
    previous = store.read_kpis()
    counts = store.spark.createDataFrame(frames["counts"].collect(), frames["counts"].schema)  # one row
    store.write_kpis(snapshot, kpi_rows(counts, previous))
    write_lists(store, snapshot, {name: frames[name] for name in ("list_over_speed", "list_collisions_risk")})
    frames["live"].unpersist()
    if own:
        store.commit(snapshot)
    return counts


def historical_report(log: DataFrame, as_of, rules: Rules = LITERAL, *, store: ResultsStore,
                      snapshot: str | None = None) -> DataFrame:
    """Writes the four historical lists as named tables; one (result, n_rows) row each."""
    own = snapshot is None
    snapshot = snapshot or store.new_snapshot()
    frames = historical_frames(log, as_of, rules)
    write_lists(store, snapshot, frames)
    if own:
        store.commit(snapshot)
    return store.summary(snapshot).where(F.col("result").isin(list(frames))).select("result", "n_rows")


def refresh_dashboard_results(log: DataFrame, as_of, rules: Rules = LITERAL, *, store: ResultsStore,
                              snapshot_id: str | None = None) -> DataFrame:
    """One full refresh into a new committed snapshot; one row per result with n_rows, the
    count value (counts only) and the shared stamp. Publishes nothing when no reading is
    stored at ``as_of``."""
    upto = log.where(F.col("event_time") <= ts_micros(to_micros(as_of)))
    if upto.limit(1).count() == 0:
        return store.spark.createDataFrame([], "result string, n_rows bigint, value bigint, stamp timestamp")
    hot = hot_plates(log)
    recent = recent_motion(log, as_of, rules, hot=hot).persist(StorageLevel.MEMORY_AND_DISK)
    done = publish_refresh(recent, history_frames(log, as_of, rules, hot=hot), as_of, rules, store=store, snapshot_id=snapshot_id, hot=hot)
    recent.unpersist()
    return done


def publish_refresh(recent: DataFrame, history: dict[str, DataFrame], as_of, rules: Rules = LITERAL, *, store: ResultsStore,
                    snapshot_id: str | None = None, hot=None) -> DataFrame:
    """Publish all ten results into a new committed snapshot, from the motion of the last
    minutes and the lists of the whole history (``history_frames``)."""
    snapshot = store.new_snapshot(snapshot_id)
    previous = store.read_kpis()
    frames = live_frames(recent, as_of, rules, recent=recent)
    counts = store.spark.createDataFrame(frames["counts"].collect(), frames["counts"].schema)  # one row
    store.write_kpis(snapshot, kpi_rows(counts, previous))
    lists = {name: frames[name] for name in ("list_over_speed", "list_collisions_risk")}
    write_lists(store, snapshot, lists | history | driver_frames(recent, as_of, rules, hot=hot))
    frames["live"].unpersist()
    store.commit(snapshot)
    stamp = F.broadcast(counts.select(F.col("freshness").alias("stamp")))  # one row; NULL when nothing is live
    return store.summary(snapshot).drop("stamp").join(stamp, F.lit(True), "left").select("result", "n_rows", "value", "stamp")
