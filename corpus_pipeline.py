"""A text corpus made ready for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps. ``run``
writes every stage's result as Parquet before the next one reads it, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm.bpe import RANKS_FILE, encoded
from roadwatch.llm.common import table, written
from roadwatch.llm.decontaminate import without_leaks
from roadwatch.llm.pii import with_surrogates
from roadwatch.llm.quality import good_documents
from roadwatch.llm.simhash import one_of_each_group


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return with_surrogates(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids, after a check that they decode to the text."""
    ids = encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return ids.selectExpr("* except (decoded)", "decoded = encode(coalesce(text, ''), 'UTF-8') as round_trip")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
