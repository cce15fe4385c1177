"""Daily danger reports over the stored topic: the standard index per station, and a map between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.operators import daily_index, danger_grid, scoring
from firewx.plans import records, tables
from firewx.session import materialize


def standard_daily_fwi(spark: SparkSession, base: str) -> DataFrame:
    """The standard fire weather index per station and local day, its moisture codes carried from day to day.

    Of the records of one station and time, the one that arrived last counts.
    """
    dec = records.decoded(tables.topic(spark, base)).where("data.id is not null and data.dt is not null")
    values = F.struct(F.col("data.timezone"), scoring.temp("data"), scoring.humidity("data"),
                      scoring.wind_speed("data"), scoring.rain_1h("data").alias("rain_1h"))
    last = dec.groupBy(F.col("data.id").alias("station_id"), F.col("data.dt").alias("dt")).agg(
        F.max_by(values, F.struct("timestamp", "partition", "offset")).alias("v"))
    rows = last.select("station_id", "dt", "v.timezone", "v.temp", "v.humidity", F.col("v.speed").alias("wind_speed"), "v.rain_1h")
    return daily_index.standard_index(daily_index.noon_readings(materialize(rows, "station-times")))


def danger_map(spark: SparkSession, base: str, km: float = 500.0, degrees: float = 1.0) -> DataFrame:
    """Fire danger per UTC day and grid cell within ``km`` of a station, from the stations' daily peaks."""
    dec = records.decoded(tables.topic(spark, base))
    scored = scoring.score_observations(dec, keep=records.RECORD_KEYS, prefix="data", extra=[
        F.col(f"data.{path}").alias(name) for path, name in (("id", "id"), ("dt", "dt"), ("coord.lon", "lon"), ("coord.lat", "lat"))])
    return danger_grid.danger_map(scored, km, degrees)
