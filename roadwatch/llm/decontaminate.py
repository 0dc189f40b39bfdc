"""Benchmark passages inside documents, found by counting shared character q-grams.

If a document holds a benchmark item of ``m`` characters changed by at most ``e`` edits,
the two share at least ``m + 1 - q - q * e`` q-grams, and these lie on at most ``e + 1``
neighbouring diagonals (position in the document minus position in the item). So q-gram
matches are counted per item in overlapping bands of diagonals. Only regions that reach
the bound are aligned, within the band, to measure their true number of edits.

The benchmark is read in blocks of bounded size. One block's q-gram index is sent to
the executors and every document is searched against it; a larger benchmark means more
passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import prepare_workers, table, with_row_keys

Q = 8
EDIT_RATE = 0.1
BLOCK_CHARS = 2_000_000
SHIFT = 1 << 20  # keeps diagonals positive
LEAKS = "doc_id long, item_id long, start_char long, end_char long, edits int"


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q = 8 characters from each position on."""
    h = codes.astype(np.uint64) + np.uint64(1)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        h = h[:-step] * np.uint64(factor) + h[step:]
        h ^= h >> np.uint64(29)
    return h


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


class ItemIndex:
    """The q-grams of a block of benchmark items: sorted hashes with their places."""

    def __init__(self, items: list[tuple[int, str]]):
        kept = [(i, p) for i, t in items if len(p := plain(t)) >= Q]
        self.ids = [i for i, _ in kept]
        self.texts = [p for _, p in kept]
        size = np.array([len(p) for p in self.texts], dtype=np.int64)
        self.budget = np.minimum((size * EDIT_RATE).astype(np.int64), (size - Q) // Q)
        self.least = size + 1 - Q - Q * self.budget
        found = [grams(_codes(p)) for p in self.texts]
        h = np.concatenate(found) if found else np.empty(0, np.uint64)
        order = np.argsort(h, kind="stable")
        self.item = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in found])[order] if found else np.empty(0, np.int64)
        self.hashes, self.first, self.times = np.unique(h[order], return_index=True, return_counts=True)
        self.grams = found
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.hashes >> np.uint64(42)] = True
        slots = np.bincount((self.hashes >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        self.slot = (np.cumsum(slots) - slots).astype(np.int32)
        self.deepest = int(slots.max())

    def regions(self, h: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal of the band) wherever the count reaches the item's bound,
        for the q-gram hashes ``h`` of a text."""
        places = np.flatnonzero(self.seen[h >> np.uint64(42)])
        if not len(places) or not len(self.hashes):
            return []
        wanted = h[places]
        entry, near = np.full(len(places), -1), self.slot[wanted >> np.uint64(44)]
        for step in range(self.deepest):
            place = np.minimum(near + step, len(self.hashes) - 1)
            np.copyto(entry, place, where=self.hashes[place] == wanted)
        places, entry = places[entry >= 0], entry[entry >= 0]
        times = self.times[entry]
        last = np.cumsum(times)
        each = np.arange(last[-1] if len(last) else 0) + np.repeat(self.first[entry] - last + times, times)
        item = self.item[each]
        diagonal = np.repeat(places, times) - self.at[each] + SHIFT
        width = self.budget[item] + 1
        bands, counts = np.unique((item << 40) + diagonal // width, return_counts=True)
        both = counts.copy()  # a band and the next one, so that every run of `width` diagonals is covered
        following = np.flatnonzero(np.diff(bands) == 1)
        both[following] += counts[following + 1]
        good = bands[both >= self.least[bands >> 40]]
        return [(int(b >> 40), int((b & ((1 << 40) - 1)) * (self.budget[b >> 40] + 1)) - SHIFT) for b in good]

    def may_hold(self, item: int, h: np.ndarray) -> bool:
        """Whether the item's q-grams that are missing from the region ``h`` can be the
        work of its edit budget: one edit changes at most Q neighbouring q-grams."""
        missing = np.flatnonzero(~np.isin(self.grams[item], h)).tolist()
        edits, covered = 0, -1
        for place in missing:
            if place > covered:
                edits, covered = edits + 1, place + Q - 1
        return edits <= self.budget[item]


def align(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """The best placing of ``item`` in ``region``: (edits, start, end), or None beyond
    ``most`` edits. The item may start and end anywhere in the region, whose length
    limits the band: it exceeds the item by a few edit budgets only."""
    n = len(region)
    across = np.arange(n + 1)
    cost, start = np.zeros(n + 1, dtype=np.int64), across.copy()
    for i, c in enumerate(item, 1):
        diagonal, down = cost[:-1] + (region != c), cost[1:] + 1
        use = diagonal <= down
        new = np.concatenate(([i], np.where(use, diagonal, down)))
        begun = np.concatenate(([0], np.where(use, start[:-1], start[1:])))
        level = new - across
        best = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == best, across, 0))
        cost, start = best + across, begun[source]
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


def leaks_in(texts: list[str | None], index: ItemIndex) -> list[tuple[int, int, int, int, int]]:
    """(position in ``texts``, item_id, start, end, edits) of each benchmark item found.
    Starts and ends count the characters of the text in plain form."""
    parts = [plain(t) for t in texts]
    whole = "\n".join(parts)  # plain texts and items have no line break, so no q-gram matches across texts
    begin = np.cumsum([0] + [len(p) + 1 for p in parts])
    codes = _codes(whole)
    if len(codes) < Q:
        return []
    h = grams(codes)
    found = {}
    for item, diagonal in index.regions(h):
        wanted, budget = index.texts[item], int(index.budget[item])
        low, high = max(0, diagonal - budget), min(len(whole), diagonal + 3 * budget + 2 + len(wanted))
        if not index.may_hold(item, h[low:high]):
            continue
        for k in range(int(np.searchsorted(begin, low, side="right")) - 1, int(np.searchsorted(begin, high))):
            a, b = max(low, int(begin[k])), min(high, int(begin[k + 1]) - 1)
            if b - a < len(wanted) - budget:
                continue
            exact = whole.find(wanted, a, b)
            placed = (0, exact - a, exact - a + len(wanted)) if exact >= 0 else align(_codes(wanted), codes[a:b], budget)
            if placed:
                edits, start, end = placed[0], a + placed[1] - int(begin[k]), a + placed[2] - int(begin[k])
                key = (k, item, end // len(wanted))
                if key not in found or edits < found[key][4]:
                    found[key] = (k, index.ids[item], start, end, edits)
    return list(dict.fromkeys(found.values()))


def _in_portions(texts: list[str | None], chars: int = 300_000) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in runs of about ``chars`` characters, each with the place of its first."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > chars:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(t or "")
    if start < len(texts):
        yield start, texts[start:]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark item found in a document: ``doc_id, item_id, start_char,
    end_char, edits``. Clean documents have no row.

    Case and white space are ignored, and one edit in ten characters is allowed. Items
    under 8 characters and null texts match nothing. Repeated items and documents give
    repeated rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select("doc_id", "text")
    out = None
    for items in _blocks(benchmark.where("text is not null").select("item_id", "text")):
        index = spark.sparkContext.broadcast(ItemIndex(items))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
                found = [
                    (ids[first + k], *leak)
                    for first, portion in _in_portions(texts)
                    for k, *leak in leaks_in(portion, index.value)
                ]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "start_char", "end_char", "edits"], dtype=object)

        part = rows.mapInPandas(search, LEAKS)
        out = part if out is None else out.union(part)
    return spark.createDataFrame([], LEAKS) if out is None else out


def benchmark_leaks_job(spark, data_dir) -> DataFrame:
    """Every benchmark item that occurs in a document, with its place and edits."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    rows, key = with_row_keys(docs)
    leaked = benchmark_leaks(rows.select(F.col(key).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked_key")).distinct()
    return rows.join(leaked, rows[key] == leaked["leaked_key"], "left_anti").drop(key)
