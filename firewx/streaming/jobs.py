"""Streaming jobs over the observation topic and the landing folder.

Each job is a function of a streaming source and its sink/checkpoint
folders, built from the same ``DataFrame -> DataFrame`` steps as the batch
jobs (:mod:`firewx.plans.records`), so a streaming feed equals the batch
result over the same records.  The ``(spark, base)`` forms replay the stored
topic in ``base`` as a file stream, run the job until every stored record is
processed, and return the written feed as a DataFrame.

Live use swaps the source for :func:`firewx.sources.topic.subscribe` and the
trigger for a processing-time trigger; nothing else changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.operators import scoring
from firewx.plans import landing_jobs, records, topic_jobs
from firewx.schema import ALERT_LEVELS
from firewx.sources import codec
from firewx.sources.merged_table import MergedTable
from firewx.streaming import landing, runner, stateful

OBSERVATION_KEYS = ["partition", "offset"]
#: Sink formats that leave a table to read; others, such as ``console``, return no rows.
FILE_SINKS = ("parquet", "orc")


def _topic(spark: SparkSession, base: str, source: DataFrame | None) -> DataFrame:
    return source if source is not None else runner.topic_table(spark, base)


# ---------------------------------------------------------------- stream steps

def observation_feed(topic: DataFrame) -> DataFrame:
    """Every record decoded into its 13 observation columns; bad records stay as all-null rows."""
    dec = records.decoded(topic, OBSERVATION_KEYS)
    return codec.expand(dec.drop("malformed"), "data", keep=OBSERVATION_KEYS)


def level_feed(topic: DataFrame) -> DataFrame:
    """Station name and danger level of every record."""
    return records.levels(topic, OBSERVATION_KEYS)


def alert_feed(topic: DataFrame, alert_levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Records whose level is one of ``alert_levels``."""
    return records.alerts(topic, OBSERVATION_KEYS, alert_levels)


def event_time(dt: str = "dt") -> F.Column:
    """Observation time as a timestamp, from epoch seconds."""
    return F.timestamp_seconds(F.col(dt).cast("long"))


def alert_events(topic: DataFrame, alert_levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Alert records with a station and an observation time: ``station_id, dt, event_time``."""
    s = records.scored(topic, OBSERVATION_KEYS)
    a = scoring.alerts(s.select("id", "dt", "fwi_level"), alert_levels)
    return (a.filter(F.col("id").isNotNull() & F.col("dt").isNotNull())
            .select(F.col("id").alias("station_id"), "dt", event_time().alias("event_time")))


# ------------------------------------------------------- append-only feeds

def _append(spark: SparkSession, df: DataFrame, label: str, folder: str | None, checkpoint: str | None,
            trigger: dict | None, sink: str = "parquet") -> DataFrame:
    folder, checkpoint = runner.places(spark, label, folder, checkpoint)
    runner.append_to_folder(df, folder, checkpoint, trigger, sink=sink)
    if sink in FILE_SINKS:
        return spark.read.schema(df.schema).format(sink).load(folder)
    return spark.createDataFrame([], df.schema)  # nothing to read back


def topic_scan(spark: SparkSession, base: str, source: DataFrame | None = None,
               folder: str | None = None, checkpoint: str | None = None, trigger: dict | None = None,
               sink: str = "parquet") -> DataFrame:
    """Every topic record delivered unchanged, seven envelope columns, written to a folder."""
    src = _topic(spark, base, source)
    return _append(spark, src, "topic-scan", folder, checkpoint, trigger, sink)


def stream_observations(spark: SparkSession, base: str, source: DataFrame | None = None,
                        folder: str | None = None, checkpoint: str | None = None, trigger: dict | None = None,
                        sink: str = "parquet") -> DataFrame:
    """The full observation feed, bad records included, written once per record."""
    feed = observation_feed(_topic(spark, base, source))
    return _append(spark, feed, "observations", folder, checkpoint, trigger, sink)


def stream_levels(spark: SparkSession, base: str, source: DataFrame | None = None,
                  folder: str | None = None, checkpoint: str | None = None, trigger: dict | None = None,
                  sink: str = "parquet") -> DataFrame:
    """The level feed: station name and level of every record."""
    feed = level_feed(_topic(spark, base, source))
    return _append(spark, feed, "levels", folder, checkpoint, trigger, sink)


def stream_alerts(spark: SparkSession, base: str, alert_levels: Sequence[str] = ALERT_LEVELS,
                  source: DataFrame | None = None,
                  folder: str | None = None, checkpoint: str | None = None, trigger: dict | None = None,
                  sink: str = "parquet") -> DataFrame:
    """The alert feed: each alerting record exactly once."""
    feed = alert_feed(_topic(spark, base, source), alert_levels)
    return _append(spark, feed, "alerts", folder, checkpoint, trigger, sink)


def stream_alerts_deduped(spark: SparkSession, base: str, within_seconds: int = 600,
                          alert_levels: Sequence[str] = ALERT_LEVELS, source: DataFrame | None = None,
                          folder: str | None = None, checkpoint: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """The alert feed without producer re-sends that follow an identical payload within ``within_seconds``."""
    src = _topic(spark, base, source).select("partition", "offset", "timestamp", "value")
    folder, checkpoint = runner.places(spark, "alerts-deduped", folder, checkpoint)
    stateful.run_deduped_alerts(src, folder, checkpoint, within_seconds, alert_levels, trigger)
    return runner.read_batches(spark, f"{folder}/alerts").drop(runner.BATCH_COL)


# ---------------------------------------------------------- multi-feed job

FEEDS = ("observations", "levels", "alerts")


def fanout_decode(batch: DataFrame) -> DataFrame:
    """The one decode of a micro-batch shared by the three feeds."""
    return records.decoded(batch, OBSERVATION_KEYS)


def fanout_feeds(dec: DataFrame, alert_levels: Sequence[str] = ALERT_LEVELS) -> dict[str, DataFrame]:
    """The three feeds of one decoded micro-batch."""
    keep = OBSERVATION_KEYS
    scored = scoring.score_observations(dec, keep=keep, prefix="data",
                                        extra=[F.col("data.name").alias("name")])
    levels = scored.select(*keep, "name", "fwi_level")
    return {
        "observations": codec.expand(dec.drop("malformed"), "data", keep=keep),
        "levels": levels,
        "alerts": scoring.alerts(levels, alert_levels),
    }


def run_fanout(topic: DataFrame, folders: dict[str, str], checkpoint: str, trigger: dict | None = None,
               alert_levels: Sequence[str] = ALERT_LEVELS) -> None:
    """One query, one checkpoint: read and decode each micro-batch once and write all three feeds.

    The decoded micro-batch is cached for the three writes and released after
    them.  A failing feed fails the micro-batch and stops the query; on
    restart the batch is replayed and every feed's output for it replaced.
    """
    def build(dec: DataFrame) -> dict[str, DataFrame]:
        return fanout_feeds(dec, alert_levels)

    writer = topic.writeStream.foreachBatch(runner.feeds_writer(folders, build, fanout_decode))
    runner.run(writer, checkpoint, trigger)


def stream_fanout(spark: SparkSession, base: str, alert_levels: Sequence[str] = ALERT_LEVELS,
                  source: DataFrame | None = None, folder: str | None = None,
                  checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the three-feed job and list ``feed, partition, offset`` of every row it wrote."""
    root, ckpt = runner.places(spark, "fanout", folder, checkpoint)
    folders = {feed: f"{root}/{feed}" for feed in FEEDS}
    run_fanout(_topic(spark, base, source), folders, ckpt, trigger, alert_levels)
    parts = [spark.read.parquet(folders[feed]).select(F.lit(feed).alias("feed"), "partition", "offset")
             for feed in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- stop and restart

def incremental_levels(spark: SparkSession, source: DataFrame, folder: str, checkpoint: str,
                       first_run_batches: int = 2, trigger: dict | None = None) -> DataFrame:
    """Run the level feed in two runs over one checkpoint: stop after some micro-batches, then resume.

    Stateless micro-batches through the exactly-once file sink: the second run
    reads only records after the last committed batch, and a batch replayed
    after the stop replaces nothing twice.  Returns the union of both runs.
    """
    feed = level_feed(source)
    writer = feed.writeStream.format("parquet").option("path", folder).outputMode("append")
    runner.run_batches(writer, checkpoint, first_run_batches, trigger)
    writer = feed.writeStream.format("parquet").option("path", folder).outputMode("append")
    runner.run(writer, checkpoint, trigger)
    return spark.read.parquet(folder)


# ---------------------------------------------------- windowed aggregations

def _update_table(spark: SparkSession, agg: DataFrame, key: Sequence[str], columns: Sequence[str],
                  label: str, folder: str | None,
                  checkpoint: str | None, trigger: dict | None) -> DataFrame:
    """Run an update-mode aggregation into a keyed table and return the merged table."""
    folder, ckpt = runner.places(spark, label, folder, checkpoint)
    table = MergedTable(folder, lambda rows: runner.latest_per_key(rows, key, columns))
    runner.run(agg.writeStream.outputMode("update").foreachBatch(table.write), ckpt, trigger)
    return _read(spark, table, agg)


def sliding_counts(alerts: DataFrame, length: str = "1 hour", slide: str = "15 minutes",
                   watermark: str | None = None) -> DataFrame:
    """Alerts per station over sliding windows of event time (``alert_events`` input).

    Without ``watermark`` every record counts, however late, and window state
    is kept indefinitely; with it, windows older than the watermark are
    dropped from state and later records for them ignored.
    """
    if watermark:
        alerts = alerts.withWatermark("event_time", watermark)
    g = alerts.groupBy("station_id", F.window("event_time", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("alerts"))
    return g.select("station_id", F.col("w.start").alias("window_start"), "alerts")


def sliding_alert_counts(spark: SparkSession, base: str, length: str = "1 hour", slide: str = "15 minutes",
                         source: DataFrame | None = None, folder: str | None = None,
                         checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Alert counts per station over one-hour windows sliding every fifteen minutes, as a keyed table."""
    agg = sliding_counts(alert_events(_topic(spark, base, source)), length, slide)
    return _update_table(spark, agg, ["station_id", "window_start"], ["alerts"], "sliding", folder, checkpoint, trigger)


def hourly_level_counts(topic: DataFrame) -> DataFrame:
    """Scored records per hour of event time and level; records without time or level left out."""
    s = records.scored(topic, OBSERVATION_KEYS)
    usable = s.filter(F.col("dt").isNotNull() & F.col("fwi_level").isNotNull())
    g = usable.groupBy(F.window(event_time(), "1 hour").alias("w"), "fwi_level").agg(
        F.count(F.lit(1)).alias("records"))
    return g.select(F.col("w.start").alias("window_start"), "fwi_level", "records")


def level_counts_by_hour(spark: SparkSession, base: str, source: DataFrame | None = None, folder: str | None = None,
                         checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Record counts per event hour and level, as a keyed table updated as windows change."""
    agg = hourly_level_counts(_topic(spark, base, source))
    return _update_table(spark, agg, ["window_start", "fwi_level"], ["records"], "hourly-levels", folder, checkpoint, trigger)


def watermarked_counts(alerts: DataFrame, length: str = "1 hour", lateness: str = "2 hours") -> DataFrame:
    """Hourly alert counts per station, each window emitted once, when the watermark closes it.

    The watermark trails the greatest event time seen by ``lateness``; records
    for a window already closed are dropped, and so is the window's state.
    """
    g = (alerts.withWatermark("event_time", lateness)
         .groupBy("station_id", F.window("event_time", length).alias("w"))
         .agg(F.count(F.lit(1)).alias("alerts")))
    return g.select("station_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "alerts")


def watermarked_alert_counts(spark: SparkSession, base: str, length: str = "1 hour",
                             lateness: str = "2 hours", source: DataFrame | None = None, folder: str | None = None,
                             checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Closed hourly alert windows per station (append mode: a window is final when written)."""
    agg = watermarked_counts(alert_events(_topic(spark, base, source)), length, lateness)
    return _append(spark, agg, "watermarked", folder, checkpoint, trigger)


# ------------------------------------------------------------ keyed tables

def _merge_table(spark: SparkSession, rows: DataFrame, merge, label: str, folder: str | None,
                 checkpoint: str | None, trigger: dict | None) -> DataFrame:
    """Write each micro-batch's per-key partial rows (idempotently) and return the merged table."""
    folder, ckpt = runner.places(spark, label, folder, checkpoint)
    table = MergedTable(folder, merge)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(merge(batch), batch_id)

    runner.run(rows.writeStream.foreachBatch(write), ckpt, trigger)
    return _read(spark, table, rows)


def _read(spark: SparkSession, table: MergedTable, like: DataFrame) -> DataFrame:
    """The merged table, empty if no record has arrived yet."""
    now = table.read(spark)
    return table.merge(spark.createDataFrame([], like.schema).withColumn(runner.BATCH_COL, F.lit(0))) if now is None else now


def _event_rows(topic: DataFrame) -> DataFrame:
    """Scored readings of one topic with the arrival order used by the upserts."""
    s = topic_jobs.scored_readings(topic)
    return s.filter(F.col("id").isNotNull() & F.col("dt").isNotNull()).select(
        F.col("id").alias("station_id"), "dt", "timestamp", "partition", "offset", "name", "temp", "rain_1h",
        "wind_speed", "fwi", "fwi_level", F.lit(1).cast("long").alias("versions"))


def merge_by_event(rows: DataFrame) -> DataFrame:
    """Per ``(station_id, dt)``: the latest arrival's values and the number of versions.

    Associative, so it merges raw rows of one micro-batch and the partial
    rows of many batches alike.
    """
    cols = ["timestamp", "partition", "offset", "name", "temp", "rain_1h", "wind_speed", "fwi", "fwi_level"]
    order = F.struct("timestamp", "partition", "offset")
    g = rows.groupBy("station_id", "dt").agg(F.max_by(F.struct(*cols), order).alias("_v"),
                                             F.sum("versions").alias("versions"))
    return g.select("station_id", "dt", *[F.col("_v")[c].alias(c) for c in cols], "versions")


def upsert_observations_by_event(spark: SparkSession, base: str, source: DataFrame | None = None, folder: str | None = None,
                                 checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The event-keyed observation table after streaming the whole topic through the upsert."""
    table = _merge_table(spark, _event_rows(_topic(spark, base, source)), merge_by_event, "upsert", folder, checkpoint, trigger)
    return table.select("station_id", "dt", "partition", "offset", "name", "temp", "rain_1h", "wind_speed",
                        "fwi", "fwi_level", "versions")


def station_levels(topic: DataFrame) -> DataFrame:
    """Scored records with a station and time, with what orders them."""
    s = records.scored(topic, ["partition", "offset", "timestamp"])
    return s.filter(F.col("id").isNotNull() & F.col("dt").isNotNull()).select(
        F.col("id").alias("station_id"), "dt", "timestamp", "partition", "offset", "name", "fwi_level")


def merge_latest_level(rows: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Per station: the row with the greatest ``dt`` (ties: earliest arrival, then partition, offset), with ``more`` of its columns."""
    cols = ["dt", "timestamp", "partition", "offset", "name", "fwi_level", *more]
    order = F.struct(F.col("dt"), -F.unix_micros("timestamp"), -F.col("partition"), -F.col("offset"))
    g = rows.groupBy("station_id").agg(F.max_by(F.struct(*cols), order).alias("_v"))
    return g.select("station_id", *[F.col("_v")[c].alias(c) for c in cols])


def latest_level_per_station(spark: SparkSession, base: str, source: DataFrame | None = None, folder: str | None = None,
                             checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Each station's latest observation and level, upserted as records stream in."""
    rows = station_levels(_topic(spark, base, source))
    table = _merge_table(spark, rows, merge_latest_level, "latest-level", folder, checkpoint, trigger)
    return table.select("station_id", "dt", "partition", "offset", "name", "fwi_level")


# --------------------------------------------------------- stateful episodes

def stream_alert_episodes(spark: SparkSession, base: str, idle_seconds: int = 21_600,
                          source: DataFrame | None = None, folder: str | None = None,
                          checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Closed alert episodes per station, opened and closed as records arrive."""
    rows = station_levels(_topic(spark, base, source)).where("fwi_level is not null").drop("name")
    folder, checkpoint = runner.places(spark, "episodes", folder, checkpoint)
    stateful.run_episodes(rows, folder, checkpoint, idle_seconds, trigger=trigger)
    return runner.read_batches(spark, f"{folder}/episodes").drop(runner.BATCH_COL)


# ------------------------------------------------------------ landing folder

def ingest_landed_files(spark: SparkSession, pattern: str, file_name=None, folder: str | None = None,
                        checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Ingest landing-folder files matching ``pattern`` into the observation table and a quarantine.

    With the same folder and checkpoint a later run reads only files that are new.
    Returns the ingested lines with their flag and a few decoded fields; the
    full table (13 observation fields) is under ``<folder>/table`` and the
    undecodable lines under ``<folder>/quarantine``.
    """
    lines = landing.landed_files(spark, pattern, file_name)
    folder, checkpoint = runner.places(spark, "landing", folder, checkpoint)
    landing.run_ingest(lines, f"{folder}/table", f"{folder}/quarantine", checkpoint, trigger)
    table = spark.read.parquet(f"{folder}/table")
    return table.select("file_name", "line_no", "malformed", "id", "name", "dt", F.col("main.temp").alias("temp"))


def file_stream_alerts(spark: SparkSession, pattern: str, file_name=None,
                       alert_levels: Sequence[str] = ALERT_LEVELS, folder: str | None = None,
                       checkpoint: str | None = None, trigger: dict | None = None, sink: str = "parquet") -> DataFrame:
    """Fire alerts from landing-folder files matching ``pattern``, as a file stream."""
    feed = landing_jobs.line_alerts(landing.landed_files(spark, pattern, file_name), alert_levels)
    return _append(spark, feed, "file-alerts", folder, checkpoint, trigger, sink)
