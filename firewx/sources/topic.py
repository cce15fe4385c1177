"""The observation topic: subscribing, replaying stored records and publishing.

The live source is Spark's Kafka connector (``spark-sql-kafka-0-10`` for the
installed Scala version must be on the classpath).  Stored topic records
(the same seven envelope columns, written as Parquet) are read as a table or
replayed as a file stream; every downstream step only needs a ``value``
column, so any of these sources can feed the same jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.schema import TOPIC_SCHEMA

ENVELOPE = [f.name for f in TOPIC_SCHEMA.fields]


def subscribe(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "latest",
              options: dict[str, str] | None = None) -> DataFrame:
    """Stream the records of ``topic`` with their seven envelope columns.

    ``starting_offsets`` defaults to ``latest``: only records arriving after the
    first start are read; a restart resumes from the checkpoint.  Extra
    connector ``options`` (``minPartitions``, ``maxOffsetsPerTrigger``,
    security settings) pass through unchanged.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_range(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest",
               ending_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Read a bounded range of the topic as a batch DataFrame (backfills, audits)."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Stored topic records (Parquet with the envelope columns) as a batch table."""
    return spark.read.parquet(path)


def payloads(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Only the payload bytes of each record (plus ``keep`` columns to identify it)."""
    keep = keep if keep is not None else ["partition", "offset"]
    return df.select(*keep, F.col("value").cast("binary").alias("value"))


def messages(df: DataFrame, value: Column, keep: list[str] | None = None) -> DataFrame:
    """Unkeyed topic messages: ``keep``, a null ``key`` and the given ``value`` bytes."""
    keep = keep or []
    return df.select(*keep, F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"))


def publish(df: DataFrame, brokers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write a batch of messages (``key``, ``value``) to ``topic``."""
    writer = (df.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_stream(df: DataFrame, brokers: str, topic: str, checkpoint: str,
                   options: dict[str, str] | None = None, trigger: dict | None = None):
    """Start a streaming query that writes messages (``key``, ``value``) to ``topic``."""
    writer = (df.select("key", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
