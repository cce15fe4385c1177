"""Shared building blocks of the jobs: decoded and scored topic records.

Every topic job starts from the same two steps, so they are defined once:
decode the payload (one ``from_json`` per record) and score the decoded
readings.  Both are narrow projections; they add no shuffle and run on batch
and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewx.operators import scoring
from firewx.sources import codec

#: Envelope columns carried through the topic jobs to identify and order records.
RECORD_KEYS = ["partition", "offset", "timestamp"]


def decoded(topic: DataFrame, keep: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """``keep`` plus ``malformed`` and ``data`` (the observation struct, null when not decoded)."""
    return codec.decode_records(topic.select(*keep, "value"), keep=list(keep))


def scored(topic: DataFrame, keep: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Decoded and scored records.

    Columns: ``keep``, ``id``, ``dt``, ``name`` (decoded, unchanged), then every
    score column (``ffmc`` ... ``fwi``, ``fwi_level``).  Malformed and null
    payloads are kept with null fields and null scores.
    """
    dec = decoded(topic, keep)
    return scoring.score_observations(
        dec, keep=list(keep), prefix="data",
        extra=[F.col("data.id").alias("id"), F.col("data.dt").alias("dt"),
               F.col("data.name").alias("name")])


def levels(topic: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The level feed: ``keep``, ``name`` and ``fwi_level`` for every record."""
    return scored(topic, keep).select(*keep, "name", "fwi_level")


def alerts(topic: DataFrame, keep: Sequence[str] = ("partition", "offset"),
           alert_levels: Sequence[str] | None = None) -> DataFrame:
    """The alert feed: rows of the level feed whose level raises an alert."""
    lv = levels(topic, keep)
    return scoring.alerts(lv) if alert_levels is None else scoring.alerts(lv, alert_levels)


def utc_day(epoch_seconds: str) -> F.Column:
    """UTC calendar date of an epoch-seconds column (null stays null), whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(epoch_seconds).cast("long") / F.lit(86400)).cast("int"))
