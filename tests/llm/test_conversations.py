"""Conversation repair and the prefix trie against brute force."""

import hashlib
import heapq
import random
from collections import Counter, defaultdict

from roadwatch.llm.prefixes import WIDTH, prefix_trie
from roadwatch.llm.repair import repair, repair_digests

TURNS = "conv_id long, turn int, role string, text string, position string, word string"  # the last two clash with inner names
ASCII_WHITE = " \t\n\x0b\x0c\r"


def in_order(rows):
    """Turns by conversation, as the library orders them."""
    convs = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            convs[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(t if known else None, r, x) for known, t, r, x in sorted(turns)] for c, turns in convs.items()}


def cheapest(turns):
    """Cost, edits and lines of the best repair, by trying edits in the order of their cost."""
    judged, seen = [], set()
    for _, role, text in turns:
        body = text.rstrip(ASCII_WHITE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, settled = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if i == len(judged) and last in ("", "a"):
            return cost, audit, "\n".join(lines), [f for *_, f in judged]
        if (i, last) in settled:
            continue
        settled.add((i, last))
        for new, role in (("u", "user"), ("a", "assistant")):
            if new in follows[last]:
                heapq.heappush(heap, (cost + 5, audit + "I", i, new, (*lines, f"{role}:")))
        if i < len(judged):
            role, text, fault = judged[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, lines))
            more = 5 if fault == "truncated" else 0
            if fault in ("", "truncated"):
                if role[:1] and role[0] in follows[last]:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
                for new, name in (("u", "user"), ("a", "assistant")):
                    if new in follows[last]:
                        heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, new, (*lines, f"{name}:{text}")))
    raise AssertionError("no repair")


def report_of(turns):
    cost, audit, lines, faults = cheapest(turns)
    known = {t for t, *_ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(known) - min(known) + 1 - len(known) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(lines.encode()).hexdigest(),
    )


def reported(spark, rows, ids):
    frame = spark.createDataFrame([(*r, "x", "x") for r in rows], TURNS)
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return {r.conv_id: tuple(r[c] for c in columns) for r in repair_digests(*repair(frame, named)).collect()}


def test_repairs_equal_brute_force(spark):
    # made-up conversations, most of them broken
    r = random.Random(1)
    texts = ["Yes.", "No!", "cut off", " \t", "", None, "Why? ", "é.", "z" * 40_000]
    rows = [
        (c, r.choice([None, *range(6)]), r.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), r.choice(texts))
        for c in range(150) for _ in range(r.randrange(9))
    ]
    rows += [(900, t, "user" if t % 2 else "assistant", f"line {t}.") for t in range(25_000)]  # passes its task in several batches
    rows += [(None, 0, "user", "of no conversation.")]
    found = reported(spark, rows, [901, None])
    long = found.pop(900)
    expected = {c: report_of(turns) for c, turns in in_order(rows).items() if c != 900}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == expected | {901: empty}
    assert long[:7] == (0, 0, 0, 0, 0, 4, "D" + "K" * 24_998 + "D")


def test_no_conversation_needs_no_repair(spark):
    assert reported(spark, [], []) == {}
    assert reported(spark, [], [3])[3][5:7] == (0, "")


def trie_of(convs):
    """Every node of the trie, by walking over all prefixes."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    children = Counter(node[:-1] for node in members if node)
    return {
        (min(ids), len(node)): (
            min(members[node[:-1]]) if node else None, len(ids), children[node], sum(not children[n] for n in below[node]),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n),
            hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def found_trie(spark, rows, ids=()):
    frame = spark.createDataFrame([(*r, "x", "x") for r in rows], TURNS)
    nodes = prefix_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    found = {(n.conv_id, n.depth): (n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens, n.ends_sha256) for n in nodes}
    assert len(found) == len(nodes)
    return found


def test_trie_equals_brute_force(spark):
    r = random.Random(2)
    rows = []
    for c in range(120):  # few different turns, so that many beginnings are shared, some over several blocks
        for t in range(r.choice([1, 2, WIDTH - 1, WIDTH, WIDTH + 1, 2 * WIDTH, 3 * WIDTH])):
            same = t < r.choice([0, 5, WIDTH, 30])
            rows.append((c, t, "user", "é" * t if same else r.choice(["a", "bb", "", None])))
    rows += [(c, None, None, None) for c in (200, 201)] + [(None, 1, "user", "of no conversation")]
    convs = {c: [(role, text) for _, role, text in turns] for c, turns in in_order(rows).items()}
    assert found_trie(spark, rows, [300, 301, 5]) == trie_of(convs | {300: [], 301: []})


def test_trie_of_few_conversations(spark):
    assert found_trie(spark, []) == {}
    assert found_trie(spark, [], [7, 4]) == trie_of({4: [], 7: []})
    assert found_trie(spark, [(1, 0, "user", "hi")] * 2) == trie_of({1: [("user", "hi")] * 2})


def test_conversations_named_apart_from_their_turns_count_once(spark):
    # made-up turns: enough text for several partitions, while the ids alone fill only one
    text = "concat_ws('', transform(sequence(1, 40), i -> sha2(string(id * 100 + i), 512))) AS text"
    turns = spark.range(3000).repartition(4).selectExpr("id AS conv_id", "0 AS turn", "'user' AS role", text)
    root = prefix_trie(turns, turns.select("conv_id")).where("depth = 0").first()
    assert (root.n_convs, root.n_children, root.n_leaves) == (3000, 3000, 3000)
    assert root.ends_sha256 == hashlib.sha256(b"").hexdigest()
