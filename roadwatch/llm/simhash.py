"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one document's shingle hashes voting on each. Two documents
are linked when their fingerprints differ in at most ``MAX_BITS`` bits. To find all such
pairs without comparing everything, a fingerprint is cut into two halves. If two
fingerprints differ in two bits or fewer, either their low halves differ in at most one
bit or their high halves are equal. So each fingerprint is indexed under its low half
with each single bit blanked out in turn, and under its high half as it is; equal keys
are joined and the distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import durable, prepare_workers, table, with_row_keys
from roadwatch.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer; zero when it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def simhash(text: Column, width: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return of(text)


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the distinct values of the one-column table
    ``prints`` that differ in one or two bits, each pair once."""
    indexed = prints.toDF("print").select("print", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("blank")).select(
        "print",
        "blank",
        F.expr("if(blank < 32, print & 4294967295 & ~shiftleft(1L, blank), shiftrightunsigned(print, 32))").alias("part"),
    )
    a, b = indexed.alias("a"), indexed.alias("b")
    differing = "(a.print ^ b.print)"
    low = f"({differing} & 4294967295)"
    # a pair can meet under several keys; it counts under one of them
    once = f"if(a.blank < 32, {low} = shiftleft(1L, a.blank) or ({low} = 0 and a.blank = 0), bit_count({low}) > 1)"
    return a.join(
        b,
        F.expr(f"a.part = b.part and a.blank = b.blank and a.print < b.print and bit_count({differing}) <= {MAX_BITS} and {once}"),
    ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest doc_id linked to it, directly or through others) and
    ``is_first`` (whether it is that document).

    Equal fingerprints are merged before anything is joined, so a text with any number
    of copies costs one index entry. A null or empty text has fingerprint zero and is
    linked like any other. A row without doc_id is grouped too but never names a group
    that has an identified document. Repeated rows stay repeated.
    """
    prepare_workers(docs.sparkSession)
    prints = durable(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("print")))
    nodes = durable(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_fingerprints(nodes.select("print")))
    member = linked.join(nodes, F.col("node") == F.col("print")).select("component", "print", "first_id")
    group = member.groupBy("component").agg(F.min("first_id").alias("group_id"))
    of_linked = member.join(group, "component").select("print", "group_id")
    component = nodes.join(of_linked, "print", "left").select("print", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(component, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("is_first"),
    )


def near_duplicates_job(spark, data_dir) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(table(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group in ``docs``: the one with the smallest doc_id, or
    any one where no row of the group has a doc_id or several have the smallest."""
    rows, key = with_row_keys(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    later = near_duplicates(rows.select(order.alias("doc_id"), "text")).where("not is_first").select(F.col("doc_id.key").alias("later_key"))
    return rows.join(later, rows[key] == later["later_key"], "left_anti").drop(key)
