"""Conversations with a broken structure, repaired by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, each at its cost.

For the choice of edits a conversation is only a short word: one letter a turn for its role
and fault. What the rest of a conversation costs depends on the end of that word alone. So
the distinct words of all conversations are sorted from their ends: words that end alike
become neighbours and share the nodes of one automaton, and each node gets its cost-to-go and
its best next edit once for every state of the grammar.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import written
from roadwatch.llm.turns import in_passes, ordered_turns, runs

WHITE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = ("su", "ua", "au")
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}  # keep, change the role, delete, insert an empty turn
TRUNCATED = 5  # more for a truncated turn that stays

# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant. From each, one role
# can be written besides the system turn at the start.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
AFTER = {"s": 1, "u": 2, "a": 3}
_SOUND = ((0, ""), (10, "I"), (5, "I"), (0, ""))  # cost and next edit at the end, by state

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, word string"


def _judged(rows: DataFrame) -> DataFrame:
    """The ordered turns with ``letter`` (s, u, a or x for another role; upper case if truncated;
    b if blank, d if a duplicate) and ``illegal``, whether the turn may not follow the one before."""
    rows = rows.withColumns({
        "initial": F.substring("role", 1, 1),
        "print": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")),
        "last": F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)),
    })
    pair = F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("position")), "initial")
    again = F.row_number().over(Window.partitionBy("conv_id", "print").orderBy("position")) > 1
    role = F.when(F.col("initial").isin(*AFTER), F.col("initial")).otherwise("x")
    letter = F.when(F.col("last") == "", "b").when(again, "d").when(F.col("last").isin(".", "!", "?"), role).otherwise(F.upper(role))
    numbered = F.col("turn").isNotNull().alias("numbered")
    return rows.select("conv_id", "position", numbered, F.coalesce("turn", F.lit(0)).alias("turn"), letter.alias("letter"), F.coalesce(~pair.isin(*LEGAL_PAIRS), F.lit(False)).alias("illegal"))


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation: its counts and its word, from the end to the start."""
    done, now = [], None

    def closed() -> tuple:
        word = "".join(now["word"])
        blank, duplicate = word.count("b"), word.count("d")
        gaps = now["high"] - now["low"] + 1 - now["turns"] if now["turns"] else 0
        return now["id"], gaps, blank, duplicate, sum(map(word.count, "SUAX")), now["illegal"], word.replace("b", "d")[::-1]

    for key, begins, batch, rows in runs(batches, "conv_id"):
        if begins:
            if now:
                done.append(closed())
            now = {"id": key, "word": [], "illegal": 0, "turns": 0, "low": None, "high": None}
        now["word"].append("".join(batch["letter"].array[rows]))
        now["illegal"] += int(batch["illegal"].to_numpy()[rows].sum())
        for turn in batch["turn"].to_numpy()[rows][batch["numbered"].to_numpy()[rows]].tolist():
            if turn != now["high"]:  # they come in ascending order
                now["low"] = turn if now["low"] is None else now["low"]
                now["high"], now["turns"] = turn, now["turns"] + 1
        if len(done) >= 1000:
            yield pd.DataFrame(done, columns=_names(REPORT))
            done = []
    if now:
        yield pd.DataFrame([*done, closed()], columns=_names(REPORT))


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


@lru_cache(maxsize=100_000)
def _node(letter: str, rest: tuple) -> tuple[tuple[int, str], ...]:
    """For each state: the cost of the cheapest way from a turn to the end, less the least of
    them, and its first edit. ``rest`` is the same for the turn after it. Edits of equal cost are
    told apart by their letter; two ways with the same first edit are the same way."""
    role, stays = letter.lower(), TRUNCATED if letter.isupper() else 0
    best = []
    for state in range(4):
        ways = [(COSTS["D"] + rest[state][0], "D")]
        if letter != "d":
            ways.append((COSTS["R"] + stays + rest[NEXT[state]][0], "R"))
            if AFTER.get(role) == NEXT[state] or (role == "s" and state == 0):
                ways.append((COSTS["K"] + stays + rest[AFTER[role]][0], "K"))
        best.append(min(ways))
    for _ in best:  # an inserted turn leads to another state before the same turn
        best = [min(b, (COSTS["I"] + best[NEXT[state]][0], "I")) for state, b in enumerate(best)]
    least = min(best)[0]
    return tuple((cost - least, edit) for cost, edit in best)


def cheapest_edits(word: str, nodes: list[tuple]) -> tuple[int, str]:
    """Cost and edits of the conversation with the reversed ``word``; ``nodes`` holds the
    automaton's node for each of its ends, the empty one first."""
    state, left, cost, edits = 0, len(word), 0, []
    while left or state in (1, 2):
        edit = nodes[left][state][1]
        edits.append(edit)
        cost += COSTS[edit]
        if edit == "I":
            state = NEXT[state]
            continue
        letter = word[left - 1]
        left -= 1
        if edit != "D":
            cost += TRUNCATED if letter.isupper() else 0
            state = NEXT[state] if edit == "R" else AFTER[letter.lower()]
    return cost, "".join(edits)


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    before, nodes = "", [_SOUND]
    for batch in batches:
        found = []
        for word in batch["word"]:
            shared = len(os.path.commonprefix([before, word]))
            del nodes[shared + 1 :]
            for letter in word[shared:]:
                nodes.append(_node(letter, nodes[-1]))
            before = word
            found.append((word, *cheapest_edits(word, nodes)))
        yield pd.DataFrame(found, columns=["word", "cost", "audit"])


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repaired turns. A conversation's first row brings its edits."""
    edits, state, at, key = "", 0, 0, None

    def inserted(out: list) -> None:
        nonlocal state, at
        while edits[at : at + 1] == "I":
            state, at = NEXT[state], at + 1
            out.append((key, at, ROLES[state], ""))

    for batch in batches:
        out = []
        for conv_id, role, text, audit in batch[["conv_id", "role", "text", "audit"]].itertuples(index=False):
            if audit is not None:
                edits, state, at, key = audit, 0, 0, conv_id
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    state = NEXT[state] if edit == "R" else AFTER[role[0]]
                    out.append((key, at, ROLES[state] if edit == "R" else role, text))
            inserted(out)
        yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its repaired turns.

    The report has a row for each conv_id of ``turns`` and of ``conversations``, which may name
    some without any turn: ``gaps`` (numbers missing between the least and greatest ``turn``),
    the number of ``blank``, ``duplicate`` and ``truncated`` turns (each turn by its first fault
    in this order) and of ``illegal`` neighbours, the ``cost`` of the cheapest repair and its
    ``audit``: K, R, D or I for each edit. Of equally cheap repairs, the least audit counts.

    The repaired turns are ``conv_id, position, role, text``. A conversation's rows stand in one
    partition in the order of ``position``, which may leave numbers out.

    For order, nulls and repeated rows see ``turns.ordered_turns``. Of a conversation only its
    word and audit, a character a turn each, are ever held whole.
    """
    rows = written(ordered_turns(turns))
    reports = written(in_passes(_judged(rows), "conv_id", "position", _reports, REPORT))
    words = reports.select("word").distinct().repartitionByRange("word").sortWithinPartitions("word")
    audits = words.mapInPandas(_audits, "word string, cost long, audit string")
    report = written(reports.join(audits, "word").drop("word"))
    heads = report.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    lines = rows.select("conv_id", "position", "role", "text", F.lit(None).cast("string").alias("audit"))
    repaired = in_passes(heads.union(lines), "conv_id", "position", _edited, "conv_id long, position long, role string, text string")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        report = named.join(report, "conv_id", "full").fillna(0).fillna("")
    return report, repaired


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    done, sha, of = [], None, None
    for key, begins, batch, rows in runs(batches, "conv_id"):
        lines = "\n".join(f"{r}:{t}" for r, t in zip(batch["role"].array[rows], batch["text"].array[rows]))
        if begins:
            if sha:
                done.append((of, sha.hexdigest()))
            sha, of = hashlib.sha256(), key
        else:
            sha.update(b"\n")
        sha.update(lines.encode("utf-8", "replace"))
        if len(done) >= 1000:
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
            done = []
    if sha:
        yield pd.DataFrame([*done, (of, sha.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_digests(report: DataFrame, repaired: DataFrame) -> DataFrame:
    """The report with ``repaired_sha256``, the digest of each repaired conversation's lines
    ``role:text``."""
    digests = repaired.mapInPandas(_digests, "conv_id long, repaired_sha256 string")
    return report.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
