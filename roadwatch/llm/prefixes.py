"""The prefixes that conversations share, as a trie.

Conversations become rows of ``WIDTH`` turn-id columns. One ROLLUP over these columns then
aggregates every prefix of every conversation at once. A longer conversation continues in
further rows, each keyed by the trie node that the row before it ends in, so these take part
in the same ROLLUP, however long a conversation is.

Sums over a whole subtree need no walk through the trie. Each conversation first learns how
much of it a conversation with a smaller id has too. What a subtree saves is the sum of that
over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import written
from roadwatch.llm.turns import in_passes, ordered_turns, runs

WIDTH = 8
_IDS = [f"t{i}" for i in range(1, WIDTH + 1)]
_BEFORE = [f"b{i}" for i in range(1, WIDTH + 1)]
_BLOCKS = ["conv_id", "above", "start", "n_bytes", "reach", "ends", *_IDS, *_BEFORE]
_SCHEMA = (
    "conv_id long, above binary, start long, n_bytes long, reach int, ends binary, "
    + ", ".join(f"{c} binary" for c in _IDS) + ", " + ", ".join(f"{c} long" for c in _BEFORE)
)

# Every prefix within a block; a block's first row but the root repeats the node above it.
PREFIXES_SQL = f"""
SELECT above, start, {", ".join(_IDS)}, {WIDTH} - bit_count(grouping_id()) AS level, count(*) AS n_convs,
  min(conv_id) AS conv_id, max(reach) AS reach, {", ".join(f"max({b}) AS {b}" for b in _BEFORE)}{{sums}}
FROM {{{{blocks}}}} GROUP BY above, start, ROLLUP({", ".join(_IDS)})
"""


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turn ids of each conversation in rows of ``WIDTH``. ``above`` is the node before the
    row's first turn and ``ends`` the node that the conversation ends in, if it does here."""
    done: list[tuple] = []
    key, above, start, n_bytes, ids, before = None, b"", 0, 0, [], []

    def close(more: bool) -> None:
        node = hashlib.md5(above + b"".join(ids)).digest() if ids else above
        blank = [None] * (WIDTH - len(ids))
        done.append((key, above, start, n_bytes, len(ids) + more, None if more else node, *ids, *blank, *before, *[0] * len(blank)))

    for of, begins, batch, rows in runs(batches, "conv_id"):
        if begins:
            if key is not None:
                close(False)
            key, above, start, n_bytes, ids, before = of, b"", 0, 0, [], []
        for turn, size in zip(batch["id"].array[rows], batch["size"].array[rows]):
            if turn is None:
                continue
            if len(ids) == WIDTH:
                close(True)
                above, start, ids, before = hashlib.md5(above + b"".join(ids)).digest(), start + WIDTH, [], []
            ids.append(bytes(turn))
            before.append(n_bytes)
            n_bytes += int(size)
        if len(done) >= 1000:
            yield pd.DataFrame(done, columns=_BLOCKS)
            done.clear()
    if key is not None:
        close(False)
        yield pd.DataFrame(done, columns=_BLOCKS)


def _nodes(blocks: DataFrame, sums: str = "") -> DataFrame:
    """The trie's nodes with their own and their parent's ``node`` id, and ``before``, the
    bytes of the turns above."""
    rows = blocks.sparkSession.sql(PREFIXES_SQL.format(sums=sums), blocks=blocks)
    real = (F.get(F.array(*_IDS), F.col("level") - 1).isNotNull()) | ((F.col("level") == 0) & (F.col("start") == 0))

    def node(level: Column) -> Column:
        return F.when(level == 0, F.col("above")).otherwise(F.unhex(F.md5(F.concat("above", *[F.when(level >= i, F.col(t)).otherwise(F.lit(b"")) for i, t in enumerate(_IDS, 1)]))))

    return rows.where(real).withColumns({
        "node": node(F.col("level")),
        "parent": F.when(F.col("level") > 0, node(F.col("level") - 1)),
        "depth": F.col("start") + F.col("level"),
        "before": F.coalesce(F.get(F.array(*_BEFORE), F.col("level") - 1), F.lit(0)),
    }).drop("above", "start", *_IDS, *_BEFORE)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of each node's ascending conv_ids as text, so that few rows are left."""
    for batch in batches:
        yield pd.DataFrame(
            [(node, int(b["conv_id"].iloc[r.start]), ",".join(map(str, b["conv_id"].to_numpy()[r].tolist()))) for node, _, b, r in runs([batch], "ends")],
            columns=["ends", "first", "ids"],
        )


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    done, sha, of = [], None, None
    for node, begins, batch, rows in runs(batches, "ends"):
        if begins:
            if sha:
                done.append((of, sha.hexdigest()))
            sha, of = hashlib.sha256(), node
        else:
            sha.update(b",")
        sha.update(",".join(batch["ids"].array[rows]).encode())
        if len(done) >= 1000:
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
            done = []
    if sha:
        yield pd.DataFrame([*done, (of, sha.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``conv_id`` is the smallest conversation that starts so and, with ``depth``, names the node;
    ``parent_conv_id`` does so for the sequence without its last turn. ``n_convs`` counts the
    conversations that start so, ``n_children`` the ways in which they go on, ``n_leaves`` the
    sequences at or below the node that no conversation goes on from. ``saved_tokens`` is what
    storing every sequence once saves there, in bytes of text. ``ends_sha256`` is the digest of
    the comma-joined ids, in ascending order, of the conversations that end there.

    ``conversations`` may name further conv_ids that have no turns. For order, nulls and
    repeated rows see ``turns.ordered_turns``; no conversation at all gives no row.
    """
    ids = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    rows = ordered_turns(turns).select("conv_id", "position", ids.alias("id"), F.octet_length("text").cast("long").alias("size"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.union(named.select("conv_id", F.lit(0).cast("long"), F.lit(None).cast("binary"), F.lit(0).cast("long")))
    blocks = written(in_passes(rows, "conv_id", "position", _blocks, _SCHEMA))

    # A conversation names the nodes that it reaches before all smaller ids: what comes
    # before the first of them, it shares with a smaller one.
    named = _nodes(blocks).groupBy("conv_id").agg(F.min("before").alias("shared"), F.max((F.col("reach") == F.col("level")).cast("long")).alias("leaf"))
    whole = blocks.groupBy("conv_id").agg(F.max("n_bytes").alias("n_bytes"))
    known = whole.join(named, "conv_id", "left").select("conv_id", F.coalesce("shared", "n_bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    nodes = written(_nodes(blocks.join(known, "conv_id"), ", sum(shared) AS shared, sum(leaf) AS n_leaves"))

    first = F.min("before").over(Window.partitionBy("conv_id"))
    nodes = nodes.withColumn("saved_tokens", F.col("shared") - first - (F.col("n_convs") - 1) * F.col("before"))
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    spread = blocks.where("ends is not null").select("ends", "conv_id").repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id")
    listed = spread.mapInPandas(_listed, "ends binary, first long, ids string")
    ends = in_passes(listed, "ends", "first", _hashed, "node binary, ends_sha256 string")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).join(children.select(F.col("node").alias("parent")), "parent", "left_semi")
    return nodes.join(children, "node", "left").join(ends, "node", "left").join(above, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
