"""Ordered per-key computations that stay parallel when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. Telemetry
is skewed (a factory-default plate can carry a large share of all readings), so each
helper here first finds the hot keys, cuts each hot key's order range into segments
of about ``segmentRows`` rows, and computes per ``(key, segment)``. State that crosses
a segment boundary (the last rows, or a running total) is carried into the next
segment as a few "ghost" rows, so a segment's window sees exactly what a whole-key
window would.

A key is hot when it has more than ``segmentRows`` rows and more than a
``SHARES``-th of all rows, so there are always fewer than ``SHARES`` hot keys and their
table is small enough to broadcast, whatever the data size. Segment edges are quantiles
of the key's own order values: segments hold similar row counts even if some readings
carry a wrong clock. When no key is hot the helpers use a plain per-key window.

Tuning (session conf): ``roadwatch.timeline.segmentRows`` (default 1,000,000), the rows
that one task may always hold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.storage import checkpointed

SEGMENT_ROWS_CONF = "roadwatch.timeline.segmentRows"
DEFAULT_SEGMENT_ROWS = 1_000_000
SHARES = 1000


@dataclass(frozen=True)
class HotKeys:
    """The keys to split: ``frame`` holds ``_hk<i>`` (the columns named in ``keys``) and
    ``_cuts``, the ascending order values between segments, for ``count`` keys."""

    keys: tuple[str, ...]
    count: int
    frame: DataFrame | None = None


def hot_keys(df: DataFrame, keys: Sequence[str], order) -> HotKeys:
    """The keys of ``df`` that are too large for one task, with their segment edges.

    ``order`` is a column name or expression. Any table with the key's rows works as the
    source (say, the raw log rather than a derived table): segments only need to be a
    fixed, monotone function of (key, order) shared by every row of one computation, so
    callers compute this once and pass it to several steps. A small job counts the rows per
    key; only if some key is hot does a second one find the edges and keep them.
    """
    o = F.col(order) if isinstance(order, str) else order
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total, largest = sizes.agg(F.sum("_n"), F.max("_n")).first()
    allowed = int(df.sparkSession.conf.get(SEGMENT_ROWS_CONF, str(DEFAULT_SEGMENT_ROWS)))
    target = max(allowed, (total or 0) // SHARES)
    if (largest or 0) <= target:
        return HotKeys(tuple(keys), 0)
    names = [f"_hk{i}" for i in range(len(keys))]
    parts = F.least(F.ceil(F.col("_n") / F.lit(target)), F.lit(SHARES)).cast("int")
    heavy = sizes.where(F.col("_n") > target).select(*[F.col(k).alias(n) for k, n in zip(keys, names)], parts.alias("_parts"))
    quantiles = F.percentile_approx(o.cast("long"), [i / SHARES for i in range(1, SHARES)], 4 * SHARES)
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    edges = df.join(F.broadcast(heavy), same).groupBy(*names, "_parts").agg(quantiles.alias("_q"))
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("_parts") - 1),
        lambda i: F.get("_q", F.floor(i * F.lit(SHARES) / F.col("_parts")).cast("int") - 1),
    )
    # Written once: quantiles are estimates, and every row must see the same ones.
    frame = checkpointed(edges.select(*names, cuts.alias("_cuts")))
    return HotKeys(tuple(keys), frame.count(), frame)


def with_segments(df: DataFrame, order, hot: HotKeys) -> DataFrame:
    """Adds ``_seg`` (0 for ordinary keys) and ``_hot``. The segment is a monotone
    function of (key, order)."""
    if hot.count == 0:
        return df.withColumns({"_seg": F.lit(0).cast("long"), "_hot": F.lit(False)})
    o = F.col(order) if isinstance(order, str) else order
    joined = _with_cuts(df.withColumn("_at", o.cast("long")), hot)
    return joined.withColumns({"_seg": _segment(F.col("_at")), "_hot": F.col("_cuts").isNotNull()}).drop("_cuts", "_at")


def _with_cuts(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Adds ``_cuts``, the segment edges of a row's key, NULL for ordinary keys."""
    same = [F.col(k).eqNullSafe(F.col(f"_hk{i}")) for i, k in enumerate(hot.keys)]
    return df.join(F.broadcast(hot.frame), same, "left").drop(*[f"_hk{i}" for i in range(len(hot.keys))])


def _segment(at: Column) -> Column:
    """The segment that the order value ``at`` falls in, among the row's ``_cuts``."""
    inside = F.size(F.filter("_cuts", lambda cut: cut < at))
    return F.when(F.col("_cuts").isNotNull(), inside).otherwise(0).cast("long")


def hot_apart(df: DataFrame, hot: HotKeys, compute: Callable[[DataFrame, HotKeys], DataFrame]) -> DataFrame:
    """``compute(rows, hot)`` of all rows, for a computation that keeps to one key. Only the rows
    of hot keys go through the steps that split them; all others are computed without hot keys."""
    if hot.count == 0:
        return compute(df, hot)
    same = [F.col(k).eqNullSafe(F.col(f"_hk{i}")) for i, k in enumerate(hot.keys)]
    rest, busy = (df.join(F.broadcast(hot.frame), same, how) for how in ("left_anti", "left_semi"))
    return compute(rest, HotKeys(hot.keys, 0)).unionByName(compute(busy, hot))


def lag_within(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    depth: int = 2,
    *,
    name: str = "{col}_lag{k}",
    hot: HotKeys | None = None,
) -> DataFrame:
    """For every row, ``cols`` of the 1st..``depth``-th preceding row of the same key
    in ``order`` (which must be unique within a key). NULL where there is none."""
    payload = [order] + [c for c in cols if c != order]
    if hot is None:
        hot = hot_keys(df, keys, order)
    if hot.count == 0:
        w = Window.partitionBy(*keys).orderBy(order)
        return df.select(
            "*", *[F.lag(c, k).over(w).alias(name.format(col=c, k=k)) for c in cols for k in range(1, depth + 1)]
        )
    base = with_segments(df, order, hot).withColumn("_ghost", F.lit(False))

    # The last `depth` rows of every hot segment; a partial group limit keeps this small
    # before any shuffle.
    last_first = Window.partitionBy(*keys, "_seg").orderBy(F.col(order).desc())
    tails = (
        base.where("_hot")
        .select(*keys, "_seg", *payload)
        .withColumn("_r", F.row_number().over(last_first))
        .where(F.col("_r") <= depth)
    )
    # Along a key's tails, the rows right before a segment's earliest tail are the last
    # rows of all earlier segments: that is the carry into the segment.
    along = Window.partitionBy(*keys).orderBy("_seg", order)
    carried = tails.select(
        *keys,
        "_seg",
        F.lag("_seg").over(along).alias("_prev_seg"),
        *[F.lag(F.struct(*payload), k).over(along).alias(f"_c{k}") for k in range(1, depth + 1)],
    ).where(F.col("_prev_seg").isNull() | (F.col("_prev_seg") != F.col("_seg")))
    ghosts = (
        carried.select(*keys, "_seg", F.explode(F.array(*[f"_c{k}" for k in range(1, depth + 1)])).alias("_g"))
        .where(F.col("_g").isNotNull())
        .select(*keys, "_seg", "_g.*")
        .withColumn("_ghost", F.lit(True))
    )
    rows = base.unionByName(ghosts, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_seg").orderBy(order)
    lags = [
        F.lag(c, k).over(w).alias(name.format(col=c, k=k)) for c in cols for k in range(1, depth + 1)
    ]
    return rows.select("*", *lags).where(~F.col("_ghost")).drop("_seg", "_hot", "_ghost")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: dict[str, Column],
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Adds, for each name in ``values``, the inclusive running sum of that expression
    (NULL counting as 0) per key in ``order`` (unique within a key)."""
    names = list(values)
    src = df.withColumns({f"_v_{n}": F.coalesce(e.cast("long"), F.lit(0)) for n, e in values.items()})
    if hot is None:
        hot = hot_keys(src, keys, order)
    base = with_segments(src, order, hot).withColumn("_kind", F.lit(1))
    rows = base
    if hot.count:
        rows = base.unionByName(_prefix_ghosts(base.where("_hot"), keys, names), allowMissingColumns=True)
    w = (
        Window.partitionBy(*keys, "_seg")
        .orderBy("_kind", order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = [F.sum(f"_v_{n}").over(w).alias(n) for n in names]
    return (
        rows.select("*", *sums)
        .where(F.col("_kind") == 1)
        .drop("_seg", "_hot", "_kind", *[f"_v_{n}" for n in names])
    )


def sum_between(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: dict[str, Column],
    lower: int,
    upper: int,
    *,
    count_name: str = "n_between",
    hot: HotKeys | None = None,
) -> DataFrame:
    """For every row with order value ``o``: for each name in ``values``, the sum of that
    expression (NULL as 0) over rows of the same key with order in ``[o + lower,
    o + upper]``, and ``count_name``, the number of such rows.

    Each sum is the difference of two running totals, which take every row in once, so the
    cost is linear in the rows however dense a key is (a sliding frame would re-aggregate
    every frame). A row of a hot key also goes to the other segments whose rows it counts for.
    """
    if hot is None:
        hot = hot_keys(df, keys, order)
    o = F.col(order).cast("long")
    sums = {n: F.coalesce(e.cast("long"), F.lit(0)) for n, e in values.items()} | {count_name: F.lit(1).cast("long")}
    rows = df.withColumns({"_o": o} | {f"_v_{n}": v for n, v in sums.items()})
    parts = list(keys)
    if hot.count:
        rows = _with_cuts(rows, hot)
        own, reached = _segment(F.col("_o")), F.sequence(_segment(F.col("_o") - upper), _segment(F.col("_o") - lower))
        rows = rows.withColumn("_own", own).withColumn("_seg", F.explode(F.array_union(F.array("_own"), reached))).drop("_cuts")
        parts.append("_seg")
    w = Window.partitionBy(*parts).orderBy("_o")

    def between(name: str) -> Column:
        upto, before = (F.sum(f"_v_{name}").over(w.rangeBetween(Window.unboundedPreceding, end)) for end in (upper, lower - 1))
        return F.coalesce(upto, F.lit(0)) - F.coalesce(before, F.lit(0))

    rows = rows.select("*", *[between(n).alias(n) for n in sums])
    if hot.count:
        rows = rows.where(F.col("_seg") == F.col("_own"))
    return rows.select(*df.columns, *sums)


def _prefix_ghosts(hot_rows: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per hot segment holding the totals of all earlier segments of its key."""
    totals = hot_rows.groupBy(*keys, "_seg").agg(*[F.sum(f"_v_{n}").alias(f"_v_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    return (
        totals.select(*keys, "_seg", *[F.sum(f"_v_{n}").over(before).alias(f"_v_{n}") for n in names])
        .where(F.col(f"_v_{names[0]}").isNotNull())
        .withColumn("_kind", F.lit(0))
        .withColumn("_hot", F.lit(True))
    )


def neighbours_within(
    df: DataFrame,
    keys: Sequence[str],
    split,
    order: Sequence[str],
    cols: Sequence[str],
    *,
    lags: int = 1,
    leads: int = 0,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Lag and lead of ``cols`` per key in ``order`` (ascending, NULLs first; a total
    order within a key, in which the number ``split``, a column or expression, never
    falls). Adds ``<col>_lag<k>`` and ``<col>_lead<k>``.

    Hot keys are cut into ranges of ``split``; the last rows of earlier segments and the
    first rows of later ones are carried in as ghost rows, which sort into place by
    ``order`` itself, so every segment sees the neighbours a whole-key window would.
    """
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    names = [f"{c}_lag{k}" for c in cols for k in range(1, lags + 1)] + [
        f"{c}_lead{k}" for c in cols for k in range(1, leads + 1)
    ]

    def shifted(w):
        return [F.lag(c, k).over(w) for c in cols for k in range(1, lags + 1)] + [
            F.lead(c, k).over(w) for c in cols for k in range(1, leads + 1)
        ]

    if hot is None:
        hot = hot_keys(df, keys, split)
    if hot.count == 0:
        w = Window.partitionBy(*keys).orderBy(*asc)
        return df.select("*", *[e.alias(n) for e, n in zip(shifted(w), names)])
    payload = list(dict.fromkeys([*order, *cols]))
    base = with_segments(df, split, hot).withColumn("_ghost", F.lit(False))
    hot_rows = base.where("_hot").select(*keys, "_seg", *payload)
    along = Window.partitionBy(*keys).orderBy("_seg", *asc)
    ghosts = []
    for depth, last_first, shift in ((lags, desc, F.lag), (leads, asc, F.lead)):
        if depth == 0:
            continue
        edge = hot_rows.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_seg").orderBy(*last_first)))
        edge = edge.where(F.col("_r") <= depth)
        # Along the edges in key order, the rows next to a segment's outermost edge row are
        # the nearest rows of the neighbouring segments.
        outer = F.lag("_seg").over(along) if shift is F.lag else F.lead("_seg").over(along)
        carried = edge.select(
            *keys, "_seg", outer.alias("_other"),
            *[shift(F.struct(*payload), k).over(along).alias(f"_c{k}") for k in range(1, depth + 1)],
        ).where(F.col("_other").isNull() | (F.col("_other") != F.col("_seg")))
        ghosts.append(
            carried.select(*keys, "_seg", F.explode(F.array(*[f"_c{k}" for k in range(1, depth + 1)])).alias("_g"))
            .where(F.col("_g").isNotNull())
            .select(*keys, "_seg", "_g.*")
            .withColumn("_ghost", F.lit(True))
        )
    rows = base
    for g in ghosts:
        rows = rows.unionByName(g, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_seg").orderBy(*asc)
    return (
        rows.select("*", *[e.alias(n) for e, n in zip(shifted(w), names)])
        .where(~F.col("_ghost"))
        .drop("_seg", "_hot", "_ghost")
    )
