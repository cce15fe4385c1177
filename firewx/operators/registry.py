"""Station registry: current versions, validity intervals and the as-of lookup.

The registry is exported whole, repeatedly; the exports hold every version of
every station, in no order, sometimes twice.  A version is identified by
``(station_id, updated_at)``; distinct rows that tie on it resolve to the one
with the smallest name, then the smallest country (nulls last).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

_VALUE_COLUMNS = ["name", "country", "lon", "lat", "timezone", "elevation_m"]


def _tie_key() -> Column:
    # Smallest name, then smallest country with nulls last; every part non-null.
    return F.struct(F.col("name"), F.col("country").isNull(), F.coalesce(F.col("country"), F.lit("")),
                    F.col("lon"), F.col("lat"), F.col("timezone"), F.col("elevation_m"))


def versions(stations: DataFrame) -> DataFrame:
    """One row per ``(station_id, updated_at)``; exact repeats and ties resolved.

    An aggregation, so it combines map-side before the shuffle.
    """
    values = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    picked = stations.groupBy("station_id", "updated_at").agg(F.min_by(values, _tie_key()).alias("_v"))
    return picked.select("station_id", *[F.col("_v")[c].alias(c) for c in _VALUE_COLUMNS], "updated_at")


def current(stations: DataFrame) -> DataFrame:
    """The current row per station: its latest version, ties resolved as in :func:`versions`."""
    values = F.struct(*[F.col(c) for c in _VALUE_COLUMNS + ["updated_at"]])
    order = F.struct(-F.unix_micros(F.col("updated_at")), _tie_key())
    picked = stations.groupBy("station_id").agg(F.min_by(values, order).alias("_v"))
    return picked.select("station_id", *[F.col("_v")[c].alias(c) for c in _VALUE_COLUMNS + ["updated_at"]])


def history(stations: DataFrame) -> DataFrame:
    """Validity intervals per version: ``[valid_from, valid_to)``, with ``is_current``.

    ``valid_to`` is the next version's ``updated_at`` (null for the latest).
    The window orders only the versions of one station, which stay few.
    """
    v = versions(stations)
    w = Window.partitionBy("station_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return v.select("station_id", *_VALUE_COLUMNS, F.col("updated_at").alias("valid_from"),
                    nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


def version_at(facts: DataFrame, stations: DataFrame, station_col: str, instant: Column,
               columns: list[str]) -> DataFrame:
    """Join each fact row with the station version in effect at ``instant``.

    The version is the one with the greatest ``updated_at`` at or before the
    instant.  Facts join the validity intervals of :func:`history` on the
    station id, so each fact meets only its own station's versions and keeps
    at most one; facts without a version get nulls.  Spark picks the join
    strategy at run time (adaptive execution broadcasts the interval table
    only when its measured size is small, and splits skewed station keys).
    """
    h = history(stations).select(
        F.col("station_id").alias("_sid"), F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"), *[F.col(c).alias(f"_s_{c}") for c in columns])
    f = facts.withColumn("_at", instant)
    cond = ((F.col(station_col).cast("long") == F.col("_sid"))
            & (F.col("_from") <= F.col("_at"))
            & (F.col("_to").isNull() | (F.col("_at") < F.col("_to"))))
    joined = f.join(h, cond, "left")
    out = joined
    for c in columns:
        out = out.withColumnRenamed(f"_s_{c}", f"station_{c}")
    return out.drop("_sid", "_from", "_to", "_at")


@F.pandas_udf(BooleanType())
def _other_name(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two names differ by more than surrounding spaces, case and the way accents are written."""
    def plain(name: str | None) -> str | None:
        return None if name is None else unicodedata.normalize("NFC", name.strip(" ").lower())

    return pd.Series([x is not None and y is not None and plain(x) != plain(y) for x, y in zip(a, b)], dtype=bool)


def conflicts(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Where stations report another position, name or country than the registry has for them.

    ``reports`` holds ``id, dt, name, country, lon, lat``; those without id or time take no part.  Each is compared with the
    registry version in effect at its time.  A value missing on either side is no difference.  Returns
    a row per station and version with a difference, and per station with reports that no
    version covers: ``station_id, version_from, records, moved, renamed, recoded``.
    """
    reports = reports.where(F.col("id").isNotNull() & F.col("dt").isNotNull())
    at = version_at(reports, stations, "id", F.timestamp_seconds(F.col("dt").cast("long")),
                    ["valid_from", "name", "country", "lon", "lat"])
    differs = lambda c: F.coalesce(F.col(c) != F.col(f"station_{c}"), F.lit(False))
    count = lambda c: F.sum(c.cast("long"))
    # Few names remain per station and version, so few are compared outside the JVM.
    named = at.groupBy("id", "station_valid_from", "name", "station_name").agg(
        F.count("*").alias("records"), count(differs("lon") | differs("lat")).alias("moved"), count(differs("country")).alias("recoded"))
    named = named.withColumn("renamed", F.when(_other_name("name", "station_name"), F.col("records")).otherwise(0))
    totals = named.groupBy(F.col("id").alias("station_id"), F.col("station_valid_from").alias("version_from")).agg(
        *[F.sum(c).alias(c) for c in ("records", "moved", "renamed", "recoded")])
    return totals.where(F.col("version_from").isNull() | (F.col("moved") + F.col("renamed") + F.col("recoded") > 0))
