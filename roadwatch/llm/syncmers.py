"""Document fingerprints from closed syncmers.

A text is cut into pieces of up to six characters, starting anew at each word. A run of
``RUN`` pieces is an anchor when, among the shorter runs of ``INNER`` pieces inside it, the one
with the lowest hash is the first or the last. Whether a run is an anchor depends on the
run alone, so equal passages have equal anchors wherever they stand. The fingerprint keeps
the ``KEPT`` lowest anchor hashes, a fair sample of all, in ascending order. The likeness of two
fingerprints estimates the share of anchors that their texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import computed_once

PIECE = r"\S{1,6}"
RUN, INNER = 5, 2
KEPT = 64
DIGITS = 10  # hex digits of each hash


def with_fingerprint(rows: DataFrame, text: str, name: str = "fingerprint") -> DataFrame:
    """``rows`` and the fingerprint of the column ``text`` under ``name``: hex digits, ten
    for each anchor kept.

    Equal texts have equal fingerprints. A text shorter than a run has one anchor, the
    whole of it; a null text or one without any word has an empty fingerprint.
    """
    inner = RUN - INNER + 1
    made = computed_once(rows, _hashes=F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p)))
    short = F.xxhash64(F.concat_ws(",", F.col("_hashes").cast("array<string>")))
    made = computed_once(
        made,
        _inner=F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1))),
        _short=F.when(F.size("_hashes") < RUN, F.array(short)),
    )

    def anchor(first: Column, i: Column) -> Column:
        others = [F.get("_inner", i + k) for k in range(1, inner)]
        least = F.least(first, *others)
        return F.when((first == least) | (others[-1] == least), F.xxhash64(first, others[1], others[-1]))

    anchors = F.filter(
        F.transform(F.slice("_inner", 1, F.greatest(F.size("_inner") - RUN + 1, F.lit(0))), anchor), lambda a: a.isNotNull()
    )
    anchors = F.when(F.size("_hashes") == 0, F.array().cast("array<bigint>")).otherwise(F.coalesce("_short", anchors))
    lowest = F.slice(F.array_sort(F.array_distinct(F.transform(anchors, lambda a: F.shiftrightunsigned(a, 64 - 4 * DIGITS)))), 1, KEPT)
    digits = F.array_join(F.transform(lowest, lambda a: F.lpad(F.lower(F.hex(a)), DIGITS, "0")), "")
    return computed_once(made, **{name: digits}).drop("_hashes", "_inner", "_short")


def anchors_of(fingerprint: Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f"[0-9a-f]{{{DIGITS}}}"), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1 for two columns of ``anchors_of``: of the lowest anchors of both texts
    together, the share that both have. Two texts without words are alike."""
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))
