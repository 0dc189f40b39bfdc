"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.storage import shared_folder

# A table is sent whole to every executor only up to this many bytes.
BROADCAST_BYTES = 64 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with more columns, which later steps read instead of computing them again
    for each use, as the optimizer would have it for plain columns."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def durable(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that a lost executor
    costs no more than the current step. The folder is the session's
    ``spark.checkpoint.dir``; only a single-machine session may leave it unset."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``durable``, for larger tables: a compressed Parquet table in a new folder
    there. It stays until the folder's owner clears it, as the result may read it."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/roadwatch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame) -> tuple[DataFrame, str]:
    """The rows written with a further column that numbers each of them, and its name: ids can
    be null or repeated, so they cannot tell which row is meant."""
    name = f"row_{uuid.uuid4().hex}"
    return written(df.withColumn(name, F.monotonically_increasing_id())), name


_shipped: set[str] = set()  # applications whose executors have this package


def prepare_workers(spark: SparkSession, rows: int = 1000) -> None:
    """Make this package importable in the executors' Python workers, installed there or
    not, and bound the rows that one Arrow batch brings them: texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        root = Path(__file__).resolve().parents[1]
        archive = os.path.join(tempfile.mkdtemp(prefix="roadwatch-package-"), "roadwatch.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for source in sorted(root.rglob("*.py")):
                z.write(source, source.relative_to(root.parent))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)
