"""Loading the stored tables a job reads, from a folder of Parquet tables.

``base`` is a folder holding ``weather_topic.parquet`` (stored topic
records), ``observations.parquet`` (the decoded observation feed),
``landed_lines.parquet`` (lines of dropped JSON-lines files) and
``stations.parquet`` (registry exports).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOPIC = "weather_topic"
OBSERVATIONS = "observations"
LANDED_LINES = "landed_lines"
STATIONS = "stations"


def path(base: str, table: str) -> str:
    return os.path.join(base, f"{table}.parquet")


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(path(base, table))


def topic(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, TOPIC)


def observations(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, OBSERVATIONS)


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, LANDED_LINES)


def stations(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, STATIONS)
