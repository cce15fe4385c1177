"""One scored observation history out of all three places that observations arrive in.

The live topic, landed files and the stored feed overlap: the same station and time may be
in each, several times and with other values.  The entry that arrived last wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.operators import scoring
from firewx.plans import landing_jobs, records, tables
from firewx.session import new_work_dir
from firewx.sources.merged_table import MergedTable

#: Where entries come from; of entries that arrive at once the first source wins.
SOURCES = ("topic", "files", "feed")
_VALUES = ("name", "temp", "rain_1h", "wind_speed")


def _entries(df: DataFrame, source: str, arrived: str, place: tuple[Column, Column, Column], prefix: str | None) -> DataFrame:
    """Entries with a station and time, the readings that scores need, and when and where they arrived."""
    field = lambda name: F.col(f"{prefix}.{name}" if prefix else name)
    text, major, minor = place
    order = F.struct(F.col(arrived).alias("arrived"), F.lit(-SOURCES.index(source)).alias("source"),
                     text.cast("string").alias("text"), major.cast("long").alias("major"), minor.cast("long").alias("minor"))
    return df.where(field("id").isNotNull() & field("dt").isNotNull()).select(
        field("id").alias("station_id"), field("dt").alias("dt"), order.alias("arrival"), field("name").alias("name"),
        scoring.temp(prefix).alias("temp"), scoring.rain_1h(prefix).alias("rain_1h"), scoring.wind_speed(prefix).alias("wind_speed"),
        *[F.lit(s == source).alias(f"in_{s}") for s in SOURCES])


def merge_entries(entries: DataFrame) -> DataFrame:
    """One row per station and time: the values that arrived last, and which sources hold any.

    Should entries that arrived as one have different values, the greatest ones count, nulls being the least.
    """
    merged = entries.groupBy("station_id", "dt").agg(
        F.max(F.struct("arrival", *_VALUES)).alias("_v"), *[F.max(f"in_{s}").alias(f"in_{s}") for s in SOURCES])
    return merged.select("station_id", "dt", *[F.col("_v")[c].alias(c) for c in ("arrival", *_VALUES)], *[f"in_{s}" for s in SOURCES])


def entries(spark: SparkSession, base: str) -> DataFrame:
    """The entries of all three sources in ``base``; a file that landed twice under one name counts once."""
    none = F.lit(None)
    topic = records.decoded(tables.topic(spark, base))
    lines = landing_jobs.decode_lines(landing_jobs.distinct_lines(tables.landed_lines(spark, base)))
    return (_entries(topic, "topic", "timestamp", (none, F.col("partition"), F.col("offset")), "data")
            .union(_entries(lines, "files", "landed_at", (F.col("file_name"), F.col("line_no"), none), "data"))
            .union(_entries(tables.observations(spark, base), "feed", "ingested_at", (none, F.col("batch_id"), F.col("obs_id")), None)))


def unified_observation_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The scored history table in ``folder`` after merging everything in ``base`` into it.

    Without a ``folder`` a new table is made.  Merging the same input again writes nothing, and later loads
    may bring any part of the sources: what is already there stays unless a newer entry arrives.
    """
    table = MergedTable(folder or new_work_dir(spark, "history"), merge_entries)
    found = entries(spark, base)
    table.merge_in(found)
    now = table.read(spark)
    now = merge_entries(found) if now is None else now
    source = F.element_at(F.array(*[F.lit(s) for s in SOURCES]), 1 - F.col("arrival.source")).alias("source")
    flags = [f"in_{s}" for s in SOURCES]
    rain = F.create_map(F.lit("1h"), "rain_1h")
    scored = scoring.score_observations(
        now.withColumns({"main": F.struct("temp"), "rain": rain, "wind": F.struct(F.col("wind_speed").alias("speed"))}),
        keep=["station_id", "dt"], extra=[source, *map(F.col, [*_VALUES, *flags])])
    return scored.select("station_id", "dt", "source", *_VALUES, "fwi", "fwi_level", *flags)
