"""Old readings by day: live results stay the same, and old days stay closed."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from roadwatch import jobs as J
from roadwatch.operators import motion as M
from roadwatch.operators import safety as S
from roadwatch.plans import archive as A
from roadwatch.sources import days as D
from roadwatch.sources import kvstore as KV
from tests.helpers import AS_OF, at, make_log

DAY = 86_400


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def week(spark):
    """Vehicles that drive daily, rarely, once long ago, or for the first time today."""
    r = random.Random(4)
    rows = []
    for plate, days in {"daily": range(6), "rare": [0, 5], "gone": [5], "new": [0], "skips": [0, 2], "once": [0, 3]}.items():
        for d in days:
            n = 1 if plate == "once" and d else 30
            rows += [(plate, round(-d * DAY - r.uniform(0, 50), 2), r.randrange(300), r.randrange(2)) for _ in range(n)]
    return make_log(spark, rows)


def test_live_results_open_only_recent_days(spark, scratch_dir, week):
    late = (F.col("plate") == "skips") & (F.col("event_time") < at(-DAY)) & (F.col("pos") % 2 == 0)
    D.add_readings(week.where(~late), scratch_dir)
    first, today = (AS_OF - dt.timedelta(days=6)).date(), AS_OF.date()
    D.close_days(spark, scratch_dir, first, today - D.DAY)
    D.add_readings(week.where(late), scratch_dir)  # land days later, so the days since then are closed again
    D.close_days(spark, scratch_dir, today - 2 * D.DAY, today - D.DAY)
    for old in glob.glob(os.path.join(scratch_dir, "readings", "v=*", "day=*", "*.parquet")):
        if f"day={today}" not in old:
            with open(old, "wb") as f:
                f.write(b"this day must not be opened")
    log = D.live_log(spark, scratch_dir, AS_OF, 260)
    assert _rows(M.live_vehicles(log, AS_OF)) == _rows(M.live_vehicles(week, AS_OF))
    assert _rows(S.driving_status(log, AS_OF)) == _rows(S.driving_status(week, AS_OF))
    with pytest.raises(ValueError):
        D.live_log(spark, scratch_dir, AS_OF + 3 * D.DAY, 260)


def test_live_jobs_use_the_log_by_day(spark, scratch_dir, week):
    root = os.path.join(scratch_dir, "position_days")  # and no other table
    D.add_readings(week, root)
    D.close_days(spark, root, AS_OF.date() - D.DAY, AS_OF.date() - D.DAY)
    assert J.n_vehicles_job(spark, scratch_dir, as_of=AS_OF).first()[0] == 5
    assert _rows(J.live_vehicles_job(spark, scratch_dir, as_of=AS_OF)) == _rows(M.live_vehicles(week, AS_OF).select(*M.MOTION_COLUMNS))


def test_archived_store_keeps_live_results(spark, scratch_dir, week):
    odd = spark.createDataFrame([("lock:1", "3"), ("x 001", "BR-1 0 1 2 3"), ("1 ", "")], "key string, value string")
    kv = KV.encode_kv(J.upsert_readings(week)).unionByName(odd)
    written = A.archive_store(kv, scratch_dir, AS_OF)
    assert _rows(written.select("key", "value")) == _rows(kv)
    left, archived = A.remaining_store(spark, scratch_dir), A.archived_pairs(spark, scratch_dir)
    assert archived.count() > 100 and _rows(left.unionByName(archived.drop("archive_day"))) == _rows(kv)

    def status(pairs):
        return S.driving_status(KV.decode_kv(pairs).where("plate is not null").withColumn("arrival_seq", F.lit(0).cast("long")), AS_OF)

    assert _rows(status(left)) == _rows(status(kv))
    again = A.archive_store(left, scratch_dir, AS_OF)
    assert again.where("archive_day is not null").isEmpty() and _rows(A.archived_pairs(spark, scratch_dir)) == _rows(archived)
