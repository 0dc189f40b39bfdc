"""Helpers to check a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["position_log", "position_history", "feed_messages", "kv_store", "kpi_polls", "world_file"]


def duckdb_rows(sql: str, data_dir: str, timestamp_cols=()) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    wrapped = ", ".join(
        f"epoch_us({c}) AS {c}" if c in timestamp_cols else c for c in cols
    )
    return [tuple(r) for r in con.sql(f"SELECT {wrapped} FROM ({sql})").fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[tuple], list[str]]:
    ts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    out = df.select(*[F.unix_micros(F.col(c).cast("timestamp")).alias(c) if c in ts else F.col(c) for c in df.columns])
    return [tuple(r) for r in out.collect()], ts


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df: DataFrame, sql: str, data_dir: str) -> tuple[int, int, list]:
    """Rows of the Spark result and the SQL, sorted, with the first differing pairs."""
    got, ts = spark_rows(df)
    want = duckdb_rows(sql, data_dir, ts)
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    diffs = []
    for g, w in zip(got_s, want_s):
        if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w)):
            diffs.append((g, w))
            if len(diffs) >= 5:
                break
    return len(got), len(want), diffs


def assert_matches(df: DataFrame, sql: str, data_dir: str) -> None:
    n_got, n_want, diffs = compare(df, sql, data_dir)
    assert n_got == n_want, f"{n_got} rows from Spark, {n_want} from SQL"
    assert not diffs, f"differences (spark, sql): {diffs}"
