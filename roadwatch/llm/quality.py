"""A document quality score from histogram gradient-boosted trees.

Each text is described by a few statistics of its characters, words and lines. The trees
are trained on a bounded sample of labelled documents, over features cut into
``BINS`` bins. The trained trees are flattened into arrays, and whole batches of
documents walk down all levels at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import prepare_workers, table

TRAINING_ROWS = 20_000  # most labelled documents used for training
FOLDS = 5  # documents whose crc32 of the id falls in fold 0 are never trained on
THRESHOLD = 0.3
BINS, DEPTH, TREES, RATE, LEAF_ROWS, SMOOTHING = 64, 4, 60, 0.15, 20, 1.0

MARKS = b"!#$%&*|<>{}[]/\\=_~^@\"';:()-+?.,"
FEATURES = 20 + len(MARKS)


def statistics(text: str | None) -> np.ndarray:
    """The features of one text. An empty or null text has zeros throughout."""
    out = np.zeros(FEATURES)
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return out
    count = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size, n = len(raw), len(words)
    length = np.fromiter(map(len, words), dtype=np.int64, count=n)
    lines = [x for x in raw.split(b"\n") if x]
    share = count[count > 0] / size
    letters = max(1, int(count[65:91].sum() + count[97:123].sum()))
    out[:20] = (
        np.log1p(size), np.log1p(n), length.mean(), length.std(), length.max(), (length <= 3).mean(),
        len(set(words)) / n, len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)), len(lines),
        count[65:91].sum() / letters, count[48:58].sum() / size, count[128:].sum() / size, count[:32].sum() / size,
        count[32] / size, -(share * np.log(share)).sum(), sum(len(set(words[i : i + 200])) for i in range(0, n, 200)) / n,
        (count[46] + count[33] + count[63]) / n, count[44] / n, float(lines[-1][-1:] in (b".", b"!", b"?")),
    )
    out[20:] = count[np.frombuffer(MARKS, dtype=np.uint8)] / n
    return out


class Trees:
    """Complete binary trees as arrays: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        self.base = 0.0
        self.feature = np.zeros((0, 2**DEPTH - 1), dtype=np.int64)
        self.cut = np.zeros((0, 2**DEPTH - 1), dtype=np.int64)
        self.leaf = np.zeros((0, 2**DEPTH))

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(self.edges)], axis=1)

    def leaves(self, binned: np.ndarray, tree: int) -> np.ndarray:
        node, rows = np.zeros(len(binned), dtype=np.int64), np.arange(len(binned))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (binned[rows, self.feature[tree, node]] > self.cut[tree, node])
        return node - (2**DEPTH - 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        binned = self.bins(x)
        total = np.full(len(x), self.base)
        for tree in range(len(self.leaf)):
            total += self.leaf[tree, self.leaves(binned, tree)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit the trees to features ``x`` and 0/1 labels ``y``. Without rows of both labels
    the score is the share of label 1 (a half when there are no rows)."""
    trees = Trees([np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for f in range(FEATURES)])
    share = (y.sum() + 0.5) / (len(y) + 1)
    trees.base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return trees
    binned = trees.bins(x)
    total = np.full(len(y), trees.base)
    offset = np.arange(FEATURES) * BINS
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = p - y, p * (1 - p)
        feature, cut = np.zeros(2**DEPTH - 1, dtype=np.int64), np.full(2**DEPTH - 1, BINS)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * FEATURES * BINS + offset + binned).ravel()
            left = [
                np.bincount(at, np.repeat(v, FEATURES), width * FEATURES * BINS).reshape(width, FEATURES, BINS).cumsum(axis=2)
                for v in (slope, bend, np.ones(len(y)))
            ]
            g, h, n = (v[:, :, -1:] for v in left)
            gain = left[0] ** 2 / (left[1] + SMOOTHING) + (g - left[0]) ** 2 / (h - left[1] + SMOOTHING) - g**2 / (h + SMOOTHING)
            gain[(left[2] < LEAF_ROWS) | (n - left[2] < LEAF_ROWS)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            useful = gain.reshape(width, -1).max(axis=1) > 1e-9
            feature[first : first + width] = best // BINS
            cut[first : first + width] = np.where(useful, best % BINS, BINS)  # no row lies above the last bin
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node])
        leaf = node - (2**DEPTH - 1)
        g, h = np.bincount(leaf, slope, 2**DEPTH), np.bincount(leaf, bend, 2**DEPTH)
        values = -RATE * g / (h + SMOOTHING)
        trees.feature, trees.cut = np.vstack((trees.feature, feature)), np.vstack((trees.cut, cut))
        trees.leaf = np.vstack((trees.leaf, values))
        total += values[leaf]
    return trees


def fold(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Trees:
    """Train on at most ``TRAINING_ROWS`` labelled documents outside fold 0, chosen by a
    hash of their ids. Rows without an id or a label are not used."""
    spark = docs.sparkSession
    prepare_workers(spark)
    chosen = (
        labels.where("doc_id is not null and quality is not null").where(fold() != 0)
        .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_ROWS)
    )

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    texts = docs.select("doc_id", "text")  # other columns may be named like those of the labels
    known = texts.join(F.broadcast(chosen), texts["doc_id"] == F.col("labelled_id")).select(
        "labelled_id", "label", features(texts["text"]).alias("x")
    ).dropDuplicates(["labelled_id"])
    rows = sorted((r[0], r[1], tuple(r[2])) for r in known.collect())
    return train(np.array([r[2] for r in rows]).reshape(-1, FEATURES), np.array([r[1] for r in rows]))


def quality_score(docs: DataFrame, labels: DataFrame):
    """A column: the probability that a document has quality 1, from its text alone. A
    null text is scored as an empty one."""
    trees = docs.sparkSession.sparkContext.broadcast(train_on_labels(docs, labels))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([statistics(t) for t in texts]).reshape(-1, FEATURES)
            yield pd.Series(trees.value.score(x))

    return score(docs["text"])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted``."""
    scored = docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), quality_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores_job(spark, data_dir) -> DataFrame:
    """The quality score of every document."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score below the threshold."""
    return docs.where(quality_score(docs, labels) >= THRESHOLD)
