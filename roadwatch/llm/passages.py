"""Passages that repeat across documents, found by hashing every run of ``LEAST_WORDS`` words.

A word belongs to a repeated passage when some run of ``LEAST_WORDS`` words around it also
stands in another document. Most runs cannot: of the first ``WINDOW`` positions of a run,
the one whose next ``GRAM`` words hash lowest is its anchor, and equal runs have equal
anchors. So anchors are compared first, and only runs whose anchor words occur in several
documents are hashed whole and compared across the cluster. Repeated runs of one document
that overlap or touch are joined. Repeats inside one document alone do not count.

Exact copies of a document are handled as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import BROADCAST_BYTES, durable, prepare_workers, table, written

LEAST_WORDS = 50
WHITE = r"(?U)[\s\x1c-\x1f]+"  # what Python splits words at
GRAM = 8
HASH_BYTES = 32  # what a hash takes in a broadcast table
WINDOW = 32


def _run_hashes(one: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each position on, given each word's own."""
    h = np.zeros(len(one) - n + 1, dtype=np.uint64)
    for i in range(n):
        h = h * np.uint64(0x9E3779B97F4A7C15) + one[i : len(one) - n + 1 + i]
    return h ^ (h >> np.uint64(31))


def anchored(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the run of ``LEAST_WORDS`` words from each position on: the position of its
    anchor and the hash of the run; and the hash of the ``GRAM`` words from each position on."""
    if len(words) < LEAST_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))
    grams, runs = _run_hashes(one, GRAM), _run_hashes(one, LEAST_WORDS)
    spans = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)[: len(runs)]
    at = np.concatenate([spans[i : i + 65536].argmin(axis=1) + i + np.arange(len(spans[i : i + 65536])) for i in range(0, len(spans), 65536)])
    return at, runs.view(np.int64), grams.view(np.int64)


def _positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 200):
            part = batch.iloc[i : i + 200]
            found = []
            for text in part["text"]:
                at, _, grams = anchored((text or "").split())
                found.append((np.unique(at), grams[np.unique(at)]))
            yield pd.DataFrame(
                {
                    "copy_key": np.repeat(part["copy_key"].to_numpy(), [len(a) for a, _ in found]),
                    "position": np.concatenate([a for a, _ in found]),
                    "gram": np.concatenate([g for _, g in found]),
                }
            )


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs of each document whose anchor is one of its ``positions``."""
    for batch in batches:
        for key, text, positions in batch[["copy_key", "text", "positions"]].itertuples(index=False):
            at, runs, _ = anchored(text.split())
            first = np.flatnonzero(np.isin(at, positions))
            yield pd.DataFrame({"copy_key": [key] * len(first), "first_word": first, "run": runs[first]})


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """The rows whose hash ``name`` several documents have. Most hashes are in one document only,
    so the others are often few enough to be sent to the rows instead of the rows to them."""
    both = durable(rows.groupBy(name).agg(F.min("copy_key").alias("a"), F.max("copy_key").alias("b")).where("a <> b").select(name))
    if both.count() * HASH_BYTES <= BROADCAST_BYTES:
        both = F.broadcast(both)
    return rows.join(both, name, "left_semi")


def _matches(runs: DataFrame) -> DataFrame:
    """``copy_key, first_word, end_word`` of the runs that several documents have."""
    return _shared(runs, "run").select("copy_key", "first_word", (F.col("first_word") + LEAST_WORDS).alias("end_word"))


def _joined(matches: DataFrame) -> DataFrame:
    """Matches of a document that overlap or touch, as one span each."""
    before = Window.partitionBy("copy_key").orderBy("first_word").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("copy_key").orderBy("first_word").rowsBetween(Window.unboundedPreceding, 0)
    starts = matches.withColumn("opens", (F.col("first_word") > F.coalesce(F.max("end_word").over(before), F.lit(-1))).cast("int"))
    return (
        starts.withColumn("span", F.sum("opens").over(upto)).groupBy("copy_key", "span")
        .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document with text that other documents hold too: ``doc_id``,
    ``passages`` (array of ``first_word, end_word``, end exclusive) and
    ``repeated_words``.

    A passage counts from ``LEAST_WORDS`` words that one other document holds in a row,
    split at white space. Such passages that overlap or touch are given as one. Documents without such a passage, and null or shorter texts, have no row.
    Rows repeating a doc_id count as copies of each other.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("text is not null")
    key = F.xxhash64("text").alias("copy_key")
    n_words = F.size(F.filter(F.split("text", WHITE), lambda w: w != "")).alias("n_words")
    copies = written(texts.select("doc_id", key, n_words))
    groups = copies.groupBy("copy_key").agg(F.count("*").alias("n_copies"), F.first("n_words").alias("n_words"))
    positions = written(texts.select(key, "text").mapInPandas(_positions, "copy_key long, position int, gram long"))
    wanted = _shared(positions, "gram").groupBy("copy_key").agg(F.collect_set("position").alias("positions"))
    one_each = copies.groupBy("copy_key").agg(F.min("doc_id").alias("of_doc"))
    wanted = wanted.join(one_each, "copy_key")
    same = texts["doc_id"].eqNullSafe(wanted["of_doc"]) & (F.xxhash64(texts["text"]) == wanted["copy_key"])
    found = texts.join(wanted, same).select("copy_key", "text", "positions")
    # rows that repeat a document, or copies that all lack an id, come repeatedly
    runs = written(found.dropDuplicates(["copy_key"]).mapInPandas(_runs, "copy_key long, first_word int, run long"))
    whole = groups.where((F.col("n_copies") > 1) & (F.col("n_words") >= LEAST_WORDS)).select(
        "copy_key", F.lit(0).alias("first_word"), F.col("n_words").alias("end_word")
    )
    partly = _joined(_matches(runs)).select("copy_key", "first_word", "end_word").join(whole, "copy_key", "left_anti")
    spans = whole.union(partly).groupBy("copy_key").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias("passages"),
        F.sum(F.col("end_word") - F.col("first_word")).alias("repeated_words"),
    )
    return copies.join(spans, "copy_key").select("doc_id", "passages", "repeated_words")


def repeated_passages_job(spark, data_dir) -> DataFrame:
    """Every document that shares a long passage with another, with the places."""
    return repeated_passages(table(spark, data_dir, "documents"))
