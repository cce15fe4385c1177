"""A live danger board per country, kept up to date as records stream in.

The board counts stations by their latest level.  When a station reports anew, the
count it was in goes down by one and the new one goes up, so a micro-batch touches only the stations it
mentions and never counts all of them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.operators import registry, sequences
from firewx.plans import records, tables
from firewx.schema import ALERT_LEVELS
from firewx.sources.merged_table import MergedTable
from firewx.streaming import jobs, runner


def _latest(rows: DataFrame) -> DataFrame:
    return jobs.merge_latest_level(rows, ["country"])


def _summed(rows: DataFrame) -> DataFrame:
    """Stations and latest time per country and level, out of changes to them."""
    return rows.groupBy("country", "fwi_level").agg(F.sum("stations").alias("stations"), F.max("latest_dt").alias("latest_dt"))


def board(counts: DataFrame, levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """The board out of stations per country and level: a row for each country with a station."""
    held, level, n = F.col("stations") > 0, F.col("fwi_level"), F.col("stations")
    none = F.lit(0).cast("long")
    worst = F.max_by("fwi_level", F.when(held, sequences.level_rank(level)))
    return counts.groupBy("country").agg(
        F.sum(n).alias("stations"), F.sum(F.when(level.isin(list(levels)), n).otherwise(none)).alias("alerting"),
        F.sum(F.when(level.isNull(), n).otherwise(none)).alias("unscored"), worst.alias("worst_level"),
        F.max("latest_dt").alias("latest_dt")).where("stations > 0")


def run_board(topic: DataFrame, stations: DataFrame, folder: str, checkpoint: str, sink: str | None = None,
              trigger: dict | None = None, levels: Sequence[str] = ALERT_LEVELS) -> MergedTable:
    """Stream ``topic`` into the board below ``folder`` and return the table of its counts.

    ``stations`` gives each station's country; a station keeps the country it was counted
    in until it reports again.  After every micro-batch the board is also handed to ``sink``, if one is named:
    ``console``, or a file format that gets a folder ``board/batch_id=n`` per micro-batch.  A batch that runs again
    replaces what it wrote, so a restart loses and repeats nothing.
    """
    latest, counts = MergedTable(f"{folder}/latest", _latest), MergedTable(f"{folder}/counts", _summed)
    countries = registry.current(stations).select("station_id", "country")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = jobs.merge_latest_level(batch).join(countries, "station_id", "left")
        before = latest.rows(spark, batch_id)
        known = new.withColumn("old", F.lit(False))
        if before is not None:
            old = _latest(before.join(new.select("station_id"), "station_id", "left_semi"))
            known = known.unionByName(old.withColumn("old", F.lit(True)))
        known = known.persist()
        try:
            now, old = _latest(known), known.where("old")
            change = lambda df, n: df.select("country", "fwi_level", F.lit(n).cast("long").alias("stations"), F.col("dt").alias("latest_dt"))
            latest.write(now, batch_id)
            counts.write(_summed(change(now, 1).union(change(old, -1))), batch_id)
        finally:
            known.unpersist()
        if sink:
            writer = board(counts.read(spark, batch_id + 1), levels).write.format(sink)
            writer.mode("append").save() if sink == "console" else writer.mode("overwrite").save(f"{folder}/board/batch_id={batch_id}")

    rows = jobs.station_levels(topic)
    runner.run(rows.writeStream.foreachBatch(write), checkpoint, trigger)
    return counts


def stream_country_board(spark: SparkSession, base: str, source: DataFrame | None = None, folder: str | None = None,
                         checkpoint: str | None = None, sink: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The danger board per country after streaming the topic: stations, alerts and the worst current level."""
    folder, checkpoint = runner.places(spark, "country-board", folder, checkpoint)
    src = source if source is not None else runner.topic_table(spark, base)
    counts = run_board(src, tables.stations(spark, base), folder, checkpoint, sink, trigger).read(spark)
    if counts is None:  # no record has arrived yet
        counts = spark.createDataFrame([], "country string, fwi_level string, stations long, latest_dt int")
    return board(counts)
