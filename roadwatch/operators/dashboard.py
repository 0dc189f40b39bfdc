"""What the monitoring page reads: typed polls, result ages, count series, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.columns import MICROS, micros, parse_epoch_seconds, parse_int, seconds_to_micros
from roadwatch.operators import timeline
from roadwatch.operators.ordering import broadcast_if_small, ordinal
from roadwatch.rules import LITERAL, Rules

SERIES_METRICS = ["n_cars", "n_over_speed", "n_collisions_risk"]


def read_result(polls: DataFrame) -> DataFrame:
    """Each poll with its stamp as a timestamp and its value as an integer (NULL when
    missing or unparsable)."""
    return polls.select(
        "poll_seq",
        "session_id",
        "polled_at",
        "metric",
        parse_epoch_seconds("stamp").alias("stamp"),
        parse_int("value", "bigint").alias("value"),
    )


def staleness(results: DataFrame) -> DataFrame:
    """Age in whole seconds of each polled result (half to even), 0 without a stamp."""
    age = (micros("polled_at") - micros("stamp")) / F.lit(float(MICROS))
    return results.select("poll_seq", F.coalesce(F.bround(age, 0), F.lit(0)).cast("long").alias("age_s"))


def kpi_history(results: DataFrame, rules: Rules = LITERAL) -> DataFrame:
    """Per session and count series, in poll order: polls whose stamp repeats the last
    kept one are skipped (NULL equal to NULL), and only the last ``history_points`` kept
    points remain.

    A poll repeats the last kept stamp exactly when it repeats the previous poll's, so
    this is a lag; the "last N" is a running count from the end. Both go through the
    segmented timeline helpers, so a very long session is split across tasks.
    """
    keys = ["session_id", "metric"]
    series = results.where(F.col("metric").isin(SERIES_METRICS)).select(*keys, "poll_seq", "stamp", "value")
    lagged = timeline.lag_within(series, keys, "poll_seq", ["poll_seq", "stamp"], depth=1)
    first = F.col("poll_seq_lag1").isNull()
    kept = lagged.where(first | ~F.col("stamp").eqNullSafe(F.col("stamp_lag1"))).select(
        *keys, "poll_seq", "stamp", "value", (-F.col("poll_seq")).alias("_rev")
    )
    counted = timeline.running_sum(kept, keys, "_rev", {"_from_end": F.lit(1)})
    return counted.where(F.col("_from_end") <= rules.history_points).select(
        "session_id", "metric", "poll_seq", "stamp", "value"
    )


def kpi_range(results: DataFrame, range_s: float | None = 10.0, rules: Rules = LITERAL) -> DataFrame:
    """The three count series per session over the trailing ``range_s`` seconds before
    the session's last poll (``None`` for all), one row per stamp with a column per
    series (NULL when that series has no point at the stamp; the latest point wins if a
    stamp recurs)."""
    points = kpi_history(results, rules).where(F.col("stamp").isNotNull())
    if range_s is not None:
        # One row per session: broadcast when the size check passes, so a session with most
        # of the polls is not one join task.
        last_poll = broadcast_if_small(results.groupBy("session_id").agg(F.max("polled_at").alias("_now")))
        points = points.join(last_poll, "session_id").where(
            micros("stamp") > micros("_now") - F.lit(seconds_to_micros(range_s))
        )
    return (
        points.groupBy("session_id", "stamp")
        .pivot("metric", SERIES_METRICS)
        .agg(F.max_by("value", "poll_seq"))
        .select("session_id", "stamp", *[F.col(m).cast("long").alias(m) for m in SERIES_METRICS])
    )


def report_view(over_speed: DataFrame) -> DataFrame:
    """The over-speed table as displayed."""
    return over_speed.select("plate", "speed", "collision_risk")


# The columns that the page shows of each published list.
DISPLAYED = {
    "list_over_speed": ["plate", "speed", "collision_risk"],
    "list_collisions_risk": ["plate", "speed"],
    "list_banned_cars": ["plate"],
    "list_dangerous_cars": ["plate"],
    "top_100": ["plate", "n_roads"],
    "list_roads": ["road", "mean_speed", "avg_traversal_time", "n_accidents"],
}


def display_pages(lists: dict[str, DataFrame], page_rows: int = 20) -> DataFrame:
    """All published lists as the page displays them, numbered within each list (by plate,
    by road, and the top vehicles by roads used) and cut into pages."""
    parts = [lists[name].select(F.lit(name).alias("result"), *columns) for name, columns in DISPLAYED.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    order = [F.col("result"), F.col("n_roads").desc_nulls_last(), F.col("road").asc_nulls_first(), F.col("plate").asc_nulls_first()]
    numbered = ordinal(rows, order, "_at")
    first = numbered.groupBy("result").agg(F.min("_at").alias("_first"))  # one row per list
    ord_ = F.col("_at") - F.col("_first")
    return numbered.join(F.broadcast(first), "result").select(
        "result", (F.floor(ord_ / page_rows) + 1).cast("int").alias("page"), (ord_ + 1).cast("int").alias("ord"), "plate", "road",
        "speed", "collision_risk", "n_roads", "mean_speed", "avg_traversal_time", "n_accidents",
    )


def preview(lists: dict[str, tuple[DataFrame, str, int | None]]) -> DataFrame:
    """First rows of each list as the page previews them: ``lists`` maps a result name to
    (rows, id column, row cap or None for all). Rows are ordered by the id column, NULL
    first; ``ord`` is the 1-based rank within the result."""
    parts = []
    for name, (rows, id_col, cap) in lists.items():
        ids = rows.select(F.col(id_col).cast("string").alias("id"))
        order = [F.col("id").asc_nulls_first()]
        if cap is not None:
            ranked = ids.orderBy(*order).limit(cap)
            ranked = ordinal(ranked, order)
        else:
            ranked = ordinal(ids, order)
        parts.append(ranked.select(F.lit(name).alias("result"), F.col("ord").cast("int").alias("ord"), "id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the poll views.
POLLS_CTE = r"""
WITH rr AS (SELECT poll_seq, session_id, polled_at, metric,
  CASE WHEN regexp_full_match(stamp, '[+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+')
    THEN make_timestamp(CAST(TRY_CAST(stamp AS DECIMAL(24,6)) * 1000000 AS BIGINT)) END AS stamp,
  CASE WHEN regexp_full_match(trim(value, E' \t\r\n'), '[+-]?[0-9]+') THEN TRY_CAST(trim(value, E' \t\r\n') AS BIGINT) END AS value
  FROM kpi_polls),
hk AS (SELECT session_id, metric, poll_seq, stamp, value,
  lag(poll_seq) OVER w AS seq1, lag(stamp) OVER w AS stamp1 FROM rr
  WHERE metric IN ('n_cars', 'n_over_speed', 'n_collisions_risk')
  WINDOW w AS (PARTITION BY session_id, metric ORDER BY poll_seq)),
kept AS (SELECT session_id, metric, poll_seq, stamp, value FROM hk
  WHERE seq1 IS NULL OR stamp IS DISTINCT FROM stamp1
  QUALIFY row_number() OVER (PARTITION BY session_id, metric ORDER BY poll_seq DESC) <= 1024)
"""
READ_RESULT_SQL = POLLS_CTE + "SELECT * FROM rr"
STALENESS_SQL = POLLS_CTE + (
    "SELECT poll_seq, CAST(coalesce(round_even((epoch_us(polled_at) - epoch_us(stamp)) / 1e6, 0), 0) AS BIGINT) "
    "AS age_s FROM rr"
)
KPI_HISTORY_SQL = POLLS_CTE + "SELECT * FROM kept"
KPI_RANGE_SQL = POLLS_CTE + r"""
, nowt AS (SELECT session_id, max(polled_at) AS now FROM kpi_polls GROUP BY session_id),
pts AS (SELECT k.* FROM kept k JOIN nowt USING (session_id)
  WHERE k.stamp IS NOT NULL AND epoch_us(k.stamp) > epoch_us(now) - 10000000)
SELECT session_id, stamp,
  arg_max(value, poll_seq) FILTER (WHERE metric = 'n_cars') AS n_cars,
  arg_max(value, poll_seq) FILTER (WHERE metric = 'n_over_speed') AS n_over_speed,
  arg_max(value, poll_seq) FILTER (WHERE metric = 'n_collisions_risk') AS n_collisions_risk
FROM pts GROUP BY session_id, stamp
"""


def dashboard_panels(store, results: DataFrame, as_of, rules: Rules = LITERAL) -> DataFrame:
    """What the page shows, one row per panel: the four counts and six tables from the
    newest published snapshot with their age at ``as_of`` (0 without a stamp), and the
    three chart series with the number of points each session's chart draws."""
    from roadwatch.functions.columns import to_micros

    now = F.lit(to_micros(as_of))
    summary = store.summary()
    age = F.coalesce(F.bround((now - micros("stamp")) / F.lit(float(MICROS)), 0), F.lit(0)).cast("long")
    panels = summary.select(
        F.col("result").alias("panel"),
        F.when(F.col("result").startswith("n_"), F.lit("count")).otherwise(F.lit("table")).alias("kind"),
        F.lit(None).cast("long").alias("session_id"),
        "n_rows",
        "value",
        age.alias("age_s"),
    )
    chart = kpi_range(results, 10.0, rules)
    charts = chart.unpivot(["session_id", "stamp"], SERIES_METRICS, "metric", "value").where(
        F.col("value").isNotNull()
    )
    series = charts.groupBy("session_id", "metric").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.max_by("value", "stamp").alias("value")
    )
    return panels.unionByName(
        series.select(
            F.col("metric").alias("panel"),
            F.lit("chart").alias("kind"),
            "session_id",
            "n_rows",
            F.col("value").cast("long").alias("value"),
            F.lit(None).cast("long").alias("age_s"),
        )
    )


def page(rows: DataFrame, order, page_no: int, rules: Rules = LITERAL, page_rows: int = 20) -> DataFrame:
    """One page of a displayed table (``page_no`` from 1) in ``order``, with ``ord``."""
    ranked = ordinal(rows, order if isinstance(order, (list, tuple)) else [order])
    lo = (page_no - 1) * page_rows
    return ranked.where((F.col("ord") > lo) & (F.col("ord") <= lo + page_rows))
