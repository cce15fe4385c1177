"""Jobs that find sensors in trouble: silent stations and readings far outside a station's usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.operators import registry
from firewx.plans import records, tables, topic_jobs
from firewx.session import materialize


def station_staleness(spark: SparkSession, base: str, limit_seconds: int = 86400) -> DataFrame:
    """Stations whose latest observation lies more than ``limit_seconds`` before the end of the topic.

    The end is the latest observation of all, also of records without a station.
    Registered stations that never reported are listed with null times.
    """
    dec = records.decoded(tables.topic(spark, base), ["partition", "offset"])
    # One row per station, written so that the payloads are decoded once for both uses.
    last = materialize(dec.groupBy(F.col("data.id").cast("long").alias("station_id"))
                       .agg(F.max("data.dt").alias("last_dt")).where("last_dt is not null"), "last-seen")
    end = last.agg(F.max("last_dt")).first()[0]
    names = registry.current(tables.stations(spark, base)).where("station_id is not null").select(
        "station_id", F.col("name").alias("station_name"))
    silent = (F.lit(end) - F.col("last_dt")).cast("long")
    return (last.where("station_id is not null").join(names, "station_id", "full")
            .select("station_id", "station_name", "last_dt", silent.alias("silent_s"))
            .where(F.col("last_dt").isNull() | (F.col("silent_s") > limit_seconds)))


def suspect_readings(spark: SparkSession, base: str, factor: float = 10.0) -> DataFrame:
    """Temperatures that are NaN or far from their station's median, with the danger level they caused.

    Far is more than ``factor`` times the station's median distance from its median.  Medians are
    exact and count equal temperatures before the shuffle, so a busy station sends few rows.
    """
    temp = F.col("temp").cast("double")
    rows = materialize(topic_jobs.scored_readings(tables.topic(spark, base)).where("id is not null and temp is not null")
                       .select("partition", "offset", F.col("id").alias("station_id"), "temp", "fwi_level"), "temperatures")
    usual = rows.where(~F.isnan("temp"))
    medians = usual.groupBy("station_id").agg(F.median(temp).alias("median_temp"))
    distance = F.abs(temp - F.col("median_temp"))
    spreads = usual.join(medians, "station_id").groupBy("station_id", "median_temp").agg(F.median(distance).alias("spread"))
    return (rows.join(spreads, "station_id", "left")
            .where(F.isnan("temp") | (distance > factor * F.col("spread")))
            .select("partition", "offset", "station_id", "temp", "median_temp", "spread", "fwi_level"))
