"""Append-only versioned folders.

Writers never replace or delete existing output: every write goes to a new folder
``<root>/<prefix><id>`` and readers take the newest one that Spark committed (it holds
a ``_SUCCESS`` marker). Ids sort in creation order.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_id() -> str:
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of the committed child folders of ``root``, sorted."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name[len(prefix):])
    return sorted(out)


def children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names after ``prefix`` of all child folders of ``root`` (committed or not)."""
    _, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()[len(prefix):]
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def write_new(df: DataFrame, root: str, fmt: str = "parquet", prefix: str = "v=", version: str | None = None, **options) -> str:
    """Write ``df`` as a new version under ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{prefix}{version or new_id()}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def latest(spark: SparkSession, root: str, prefix: str = "v=") -> str | None:
    """Path of the newest committed version under ``root``, or None."""
    names = committed(spark, root, prefix)
    return f"{root.rstrip('/')}/{prefix}{names[-1]}" if names else None
