"""Checks on the topic before downstream loads rely on it."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firewx.schema import OBSERVATION_FIELDS


def offset_report(topic: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range, distinct offsets, gaps and repeats."""
    per = topic.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("distinct"),
    )
    return per.select(
        "partition", "records", "first_offset", "last_offset", "distinct",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct")).alias("missing"),
        (F.col("records") - F.col("distinct")).alias("repeats"),
    )


class IncompleteTopic(ValueError):
    """Raised when a topic partition has missing or repeated offsets."""


def require_complete(report: DataFrame) -> DataFrame:
    """Fail when any partition of an :func:`offset_report` has gaps or repeats.

    The report has one row per topic partition, so collecting the failing rows
    is bounded by the partition count.
    """
    bad = report.filter((F.col("missing") > 0) | (F.col("repeats") > 0)).collect()
    if bad:
        detail = ", ".join(f"partition {r.partition}: {r.missing} missing, {r.repeats} repeated" for r in bad)
        raise IncompleteTopic(detail)
    return report


def arrival_lag(decoded: DataFrame) -> DataFrame:
    """Seconds between observation time ``dt`` and broker arrival, per record with a ``dt``."""
    dt = F.col("data.dt")
    return decoded.filter(dt.isNotNull()).select(
        "partition", "offset", dt.alias("dt"),
        (F.unix_seconds(F.col("timestamp")) - dt.cast("long")).alias("lag_s"))


_FIELD_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("is_null", T.BooleanType()),
]))


@F.pandas_udf(_FIELD_SCHEMA)
def _top_level_fields(values: pd.Series) -> pd.Series:
    """Top-level field names of each JSON-object payload, with whether the last value is null.

    Payloads that are not UTF-8 text of one JSON object give null.  A small
    per-record helper: Spark's JSON functions report the first of repeated
    keys, while the audit needs the last.
    """
    def fields(payload):
        if payload is None:
            return None
        try:
            pairs = json.loads(bytes(payload).decode("utf-8"), object_pairs_hook=lambda kv: ("obj", kv))
        except (UnicodeDecodeError, ValueError, RecursionError):
            return None
        if not (isinstance(pairs, tuple) and pairs and pairs[0] == "obj"):
            return None
        last = {}
        for k, v in pairs[1]:
            # Half a surrogate pair is no character and can't be stored; it is shown as a question mark.
            last[k.encode("utf-8", "replace").decode("utf-8")] = v is None
        return [{"field": k, "is_null": n} for k, n in last.items()]

    return values.map(fields)


def field_audit(topic: DataFrame) -> DataFrame:
    """Per top-level field name: payloads carrying it, payloads where it is null, and whether it is known."""
    exploded = topic.select(F.explode(_top_level_fields(F.col("value"))).alias("f"))
    counts = exploded.groupBy(F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum(F.col("f.is_null").cast("long")).alias("nulls"),
    )
    return counts.withColumn("known", F.col("field").isin(OBSERVATION_FIELDS))
