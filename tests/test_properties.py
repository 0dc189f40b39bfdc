"""Properties: input order and partitioning change nothing; counts equal list sizes."""

import os

from pyspark.sql import functions as F

from roadwatch import jobs as J
from roadwatch.operators import motion as M
from roadwatch.operators import safety as S
from roadwatch.operators import stats as ST
from tests.helpers import AS_OF


def _log(spark):
    return J.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "position_log")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_input_order_and_partitions_do_not_matter(spark):
    log = _log(spark)
    shuffled = log.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    assert _rows(M.motion(log, AS_OF)) == _rows(M.motion(shuffled, AS_OF))
    assert _rows(S.driving_status(log, AS_OF)) == _rows(S.driving_status(shuffled, AS_OF))


def test_counts_equal_list_sizes(spark):
    log = _log(spark)
    live = M.live_vehicles(log, AS_OF)
    counts = ST.live_counts(S.flag_live_set(live)).collect()[0]
    flags = S.collision_flags(live)
    assert counts["n_collision_risks"] == S.collision_risks(flags).count()
    assert counts["n_over_speed"] == S.over_speed(flags).count()
    assert counts["n_vehicles"] == live.count()


def test_tail_motion_equals_full_history(spark):
    log = _log(spark)
    since = J.to_micros(AS_OF) - 300_000_000
    tail = M.motion_since(log, AS_OF, since)
    full = M.trailing(M.motion(log, AS_OF), AS_OF, 300)
    assert _rows(tail) == _rows(full)
