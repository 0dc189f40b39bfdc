"""Publishing, merging and paging."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadwatch.operators import dashboard as D
from roadwatch.plans import ingest as I
from roadwatch.plans import reports as RE
from roadwatch.sources.results import ResultsStore
from tests.helpers import AS_OF, at, make_log


def test_stamps_survive_an_empty_live_set(spark, scratch_dir):
    store = ResultsStore(spark, os.path.join(scratch_dir, "results"))
    log = make_log(spark, [("001", -5, 1), ("001", -4, 3)])
    RE.live_report(log, AS_OF, store=store)
    first = {r["name"]: r for r in store.read_kpis().collect()}
    assert first["n_cars"]["value"] == 1 and first["time_top_100"]["stamp"] is not None
    later = AS_OF.replace(hour=22)
    RE.live_report(log, later, store=store)
    second = {r["name"]: r for r in store.read_kpis().collect()}
    assert second["n_cars"]["value"] == 0
    assert all(second[n]["stamp"] == first[n]["stamp"] for n in first)


def test_refresh_publishes_nothing_without_readings(spark, scratch_dir):
    store = ResultsStore(spark, os.path.join(scratch_dir, "results"))
    log = make_log(spark, [("001", -5, 1)]).where(F.lit(False))
    assert RE.refresh_dashboard_results(log, AS_OF, store=store).count() == 0
    assert store.latest() is None


def test_refresh_lists_read_back_typed(spark, scratch_dir):
    store = ResultsStore(spark, os.path.join(scratch_dir, "results"))
    log = make_log(spark, [("007", -3, 1), ("007", -2, 30), ("007", -1, 60)])
    summary = {r["result"]: r for r in RE.refresh_dashboard_results(log, AS_OF, store=store).collect()}
    assert len(summary) == 10 and summary["n_cars"]["value"] == 1
    assert {r["stamp"] for r in summary.values()} == {at(-1).replace(tzinfo=None)}
    assert [r["plate"] for r in store.read_list("list_over_speed").collect()] == ["007"]


def test_merge_twice_changes_nothing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    base = make_log(spark, [("001", -5, 1), ("002", -4, 2)]).drop("arrival_seq", "ingest_time")
    new = make_log(spark, [("001", -5, 9), ("003", -3, 3)]).drop("arrival_seq", "ingest_time")
    I.merge_into_store(root, base)
    once = I.merge_into_store(root, new)
    twice = I.merge_into_store(root, new)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["plate"]: r["pos"] for r in once.collect()} == {"001": 9, "002": 2, "003": 3}


def test_paging(spark):
    df = spark.range(0, 45).select(F.col("id").cast("string").alias("plate"))
    pages = [[r["ord"] for r in D.page(df, F.col("plate"), p).collect()] for p in (1, 3)]
    assert sorted(pages[0]) == list(range(1, 21)) and sorted(pages[1]) == list(range(41, 46))


def test_road_file_from_text(spark, scratch_dir):
    from roadwatch.sources import roads as RD

    # made-up road lines for the test, with the usual defects
    text = "\n".join(
        [
            "BR-100 2 1 500 020 15 20 03 004 018 -02 001 12\r",
            "BR-101 1 1 300 012 10 10 01 000 012 -01 001 10  ",
            "BR-102  1 1 300 012 10 10 01 000 012 -01 001 10",
            "BR-103 1 1 3O0 012 10 10 01 000 012 -01 001 10",
            "",
            "BR-100 2 1 500 024 15 20 03 004 018 -02 001 12",
        ]
    )
    path = os.path.join(scratch_dir, "world.txt")
    with open(path, "w", newline="") as f:
        f.write(text)
    lines = RD.road_file_lines(spark, path)
    roads = {r["line_no"]: r for r in RD.read_roads(lines).collect()}
    assert sorted(roads) == [1, 2, 6] and roads[1]["speed_limit"] == 20 and roads[1]["car_acc_min"] == -2
    assert sorted(r["line_no"] for r in RD.road_rejects(lines).collect()) == [3, 4, 5]
    latest = {r["road_name"]: r["speed_limit"] for r in RD.latest_roads(RD.read_roads(lines)).collect()}
    assert latest == {"BR-100": 24, "BR-101": 12}


def test_text_reads_back_as_published(spark, scratch_dir):
    from roadwatch.sources.results import LIST_SCHEMAS, publish_table, read_table

    rows = [(" BR-1 ", 1.5, 2, None), ("", None, 0, 3.0), (None, None, 0, None), ('a "b", c', 0.0, 1, 1.0)]
    publish_table(spark.createDataFrame(rows, LIST_SCHEMAS["list_roads"]), scratch_dir + "/roads")
    back = read_table(spark, scratch_dir + "/roads", LIST_SCHEMAS["list_roads"]).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_reports_leave_each_others_results(spark, scratch_dir):
    from roadwatch.plans.reports import historical_report, live_report

    log = make_log(spark, [("AAA1A11", -3, 0), ("AAA1A11", -2, 5), ("BBB1B11", -1, 7)])
    store = ResultsStore(spark, scratch_dir + "/results")
    assert live_report(log, AS_OF, store=store).first()["n_vehicles"] == 2
    historical_report(log, AS_OF, store=store)
    stamps = store.read_kpis().where("stamp is not null").count()
    late = AS_OF + dt.timedelta(hours=1)
    assert live_report(log, late, store=store).first()["freshness"] is None
    assert stamps == 14 == store.read_kpis().where("stamp is not null").count()
    assert store.read_list("list_roads").count() == 1


def test_publishing_one_list_leaves_the_others(spark, scratch_dir):
    store = ResultsStore(spark, os.path.join(scratch_dir, "results"))
    log = make_log(spark, [("007", -3, 1), ("007", -2, 30), ("007", -1, 60)])
    RE.refresh_dashboard_results(log, AS_OF, store=store)
    roads = spark.createDataFrame([("BR-9", 1.5, 2, None)], "road string, mean_speed double, n_accidents long, avg_traversal_time double")
    newer = make_log(spark, [("007", -0.5, 90)])
    assert [r["road"] for r in RE.publish_list(store, "list_roads", roads, newer, AS_OF).collect()] == ["BR-9"]
    assert [r["plate"] for r in store.read_list("list_over_speed").collect()] == ["007"]
    kpis = {r["name"]: r for r in store.read_kpis().collect()}
    assert kpis["n_cars"]["value"] == 1 and len(kpis) == 14
    assert kpis["time_list_roads"]["stamp"] == at(-0.5).replace(tzinfo=None)
    assert kpis["time_top_100"]["stamp"] == at(-1).replace(tzinfo=None)


def test_only_days_with_late_changes_are_restated(spark, scratch_dir):
    from roadwatch.plans.restate import current_road_days, restate_road_days
    from roadwatch.sources.versions import committed

    day = 86_400
    log = make_log(spark, [("001", -2 * day, 1), ("001", -2 * day + 1, 12), ("002", -day, 1), ("001", -2 * day + 2, 34)])
    landed = F.when(F.col("arrival_seq") == 3, F.lit(AS_OF)).otherwise(F.col("event_time"))
    both = restate_road_days(log.withColumn("ingest_time", landed), scratch_dir).orderBy("day").collect()
    assert [(r["n_readings_closing"], r["n_readings_final"]) for r in both] == [(2, 3), (1, 1)]
    assert [round(r["mean_speed_final"], 6) for r in both[:1]] == [15.0]
    folders = committed(spark, os.path.join(scratch_dir, "days"), "v=")
    days = [sorted(d for d in os.listdir(os.path.join(scratch_dir, "days", f"v={v}")) if d.startswith("day=")) for v in folders]
    assert [len(d) for d in days] == [2, 1] and days[1] == days[0][:1]
    assert sorted(r["n_readings"] for r in current_road_days(spark, scratch_dir).collect()) == [1, 3]
