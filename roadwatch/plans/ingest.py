"""Batch ingest of the raw feed into the reading store, and merges into a stored store.

The store is a Parquet table of typed readings, one row per ``(plate, event_time)``.
Rejected messages go to a quarantine table with their reason. Every write is a new
version folder (see ``sources.versions``) and readers take the newest, so re-running an
ingest gives the same store and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.sources.feed import parse_feed
from roadwatch.sources.kvstore import decode_kv
from roadwatch.sources.versions import children, committed, write_new

STORE_COLUMNS = ["event_time", "road", "plate", "lane", "pos", "road_length", "speed_limit"]


def latest_per_reading(rows: DataFrame, order: str) -> DataFrame:
    """One row per (plate, event_time): the one with the greatest ``order``. A grouped
    ``max_by`` with map-side partial aggregation, so repeated copies collapse early."""
    others = [c for c in rows.columns if c not in ("plate", "event_time")]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return rows.groupBy("plate", "event_time").agg(latest.alias("_r")).select("plate", "event_time", "_r.*")


def ingest_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(store rows, quarantine rows) of a feed: valid messages deduplicated with the last
    arrival winning, and the rejected messages with their reason."""
    parsed = parse_feed(feed)
    valid = parsed.where(F.col("reason").isNull()).select("arrival_seq", *STORE_COLUMNS)
    store = latest_per_reading(valid, "arrival_seq").select(*STORE_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("arrival_seq", "data", "reason")
    return store, quarantine


def ingest_position_feed(feed: DataFrame, store_root: str, quarantine_root: str) -> DataFrame:
    """Parse, validate, quarantine, deduplicate and write a new store version; returns
    the store as written."""
    store, quarantine = ingest_feed(feed)
    write_new(quarantine, quarantine_root)
    path = write_new(store, store_root)
    return feed.sparkSession.read.parquet(path).select(*STORE_COLUMNS)


def merge_readings(store: DataFrame, new: DataFrame) -> DataFrame:
    """One row per (plate, event_time) in either input; where both have it, ``new`` wins."""
    tagged = store.select(*STORE_COLUMNS, F.lit(0).alias("_src")).unionByName(
        new.select(*STORE_COLUMNS, F.lit(1).alias("_src"))
    )
    return latest_per_reading(tagged, "_src").select(*STORE_COLUMNS)


def store_from_kv(kv: DataFrame) -> DataFrame:
    """Typed store rows of a key/value dump: decodable time and plate, other NULLs kept.
    Where two keys spell the same plate and time differently, the greater key wins."""
    rows = decode_kv(kv).where(F.col("event_time").isNotNull() & F.col("plate").isNotNull())
    return latest_per_reading(rows, "key").select(*STORE_COLUMNS)


def merge_into_store(store_root: str, new: DataFrame) -> DataFrame:
    """Merge ``new`` into the versioned store under ``store_root``: reads the newest
    committed version, writes the merge as the next one and returns it. A version is
    never rewritten while it is read, and merging the same batch twice changes no row."""
    spark = new.sparkSession
    current = latest_version(spark, store_root)
    base = spark.read.parquet(f"{store_root}/v={current}") if current is not None else None
    merged = new.select(*STORE_COLUMNS) if base is None else merge_readings(base, new)
    taken = [int(v) for v in children(spark, store_root, "v=") if v.isdigit()]
    nxt = max(taken) + 1 if taken else 0
    path = write_new(merged, store_root, version=str(nxt))
    return spark.read.parquet(path).select(*STORE_COLUMNS)


def latest_version(spark, store_root: str) -> int | None:
    """Newest committed numbered version under ``store_root`` (a listing, no data read)."""
    versions = [int(v) for v in committed(spark, store_root, "v=") if v.isdigit()]
    return max(versions) if versions else None
