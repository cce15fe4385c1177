"""Removing repeated records: producer re-sends and replayed feed batches.

Payloads are grouped by their SHA-256 digest rather than by the bytes
themselves, so a shuffle moves 64 characters per record instead of the whole
payload; equal digests are taken as equal bytes (a collision of SHA-256 is
not expected in practice).  All groupings are aggregations that combine
map-side, so a payload or id repeated very many times never gathers its rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def payload_digest(value: Column) -> Column:
    """Hex SHA-256 of the payload bytes (null for a null payload)."""
    return F.sha2(value, 256)


def first_arrivals(topic: DataFrame) -> DataFrame:
    """One row per distinct payload: its earliest copy and the number of copies.

    The earliest copy has the smallest ``timestamp``, then ``partition``, then
    ``offset``.  Null payloads are left out.
    """
    rec = F.struct("timestamp", "partition", "offset")
    grouped = (topic.filter(F.col("value").isNotNull())
               .groupBy(payload_digest(F.col("value")).alias("_digest"))
               .agg(F.min(rec).alias("_first"), F.count(F.lit(1)).alias("copies")))
    return grouped.select(F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                          F.col("_first.timestamp").alias("timestamp"), "copies")


def first_rows(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row smallest by ``order`` (ties: any one)."""
    value = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(key).agg(F.min_by(value, rank).alias("_v"))
    return picked.select(key, *[F.col("_v")[c].alias(c) for c in columns])


def without_recent_copies(records: DataFrame, within_seconds: int = 600,
                          bucket_seconds: int | None = None) -> DataFrame:
    """Drop a record when an identical payload arrived at most ``within_seconds`` before it.

    A copy with an equal timestamp and a smaller ``(partition, offset)`` also
    counts as earlier.  Copies further apart each stay.  Each record needs
    only its immediate predecessor among the copies of its payload, which is
    found per ``(digest, time bucket)`` with the bucket's carry-in from the
    previous bucket (see :mod:`firewx.operators.sequences`), so a payload
    sent very many times is still spread over many tasks.
    """
    from firewx.operators.sequences import with_predecessor

    bucket_seconds = bucket_seconds or max(within_seconds, 1)
    staged = (records.withColumn("_digest", payload_digest(F.col("value")))
              .withColumn("_ts", F.unix_micros(F.col("timestamp")))
              .withColumn("_sec", F.floor(F.col("_ts") / F.lit(1_000_000)).cast("long")))
    seq = with_predecessor(staged, "_digest", ["_sec", "_ts", "partition", "offset"], ["_ts"], "_sec",
                           bucket_seconds, prefix="_prev")
    keep = F.col("_prevexists").isNull() | ~F.col("_prevexists") | \
        ((F.col("_ts") - F.col("_prev_ts")) > F.lit(within_seconds * 1_000_000))
    return seq.filter(keep).drop("_digest", "_ts", "_sec", "_prevexists", "_prev_ts")


__all__ = ["payload_digest", "first_arrivals", "first_rows", "without_recent_copies", "Window"]
