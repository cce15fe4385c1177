"""Batch jobs over the stored observation topic.

Each job takes a session and the folder holding the stored tables and returns
a DataFrame; nothing is collected.  Scans read only the envelope columns a job
needs, decoding and scoring stay one narrow stage per record, and the jobs
that group (per station, day, partition or payload) aggregate map-side before
their single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firewx.functions import indices
from firewx.operators import audit, dedupe, nearby, registry, scoring, sequences
from firewx.plans import records, tables
from firewx.schema import ALERT_LEVELS
from firewx.session import materialize
from firewx.sources import codec, topic as topic_io


def payload_extract(spark: SparkSession, base: str) -> DataFrame:
    """Only the payload bytes of each record; partition and offset identify it."""
    return topic_io.payloads(tables.topic(spark, base))


def decode_observations(spark: SparkSession, base: str) -> DataFrame:
    """Every record decoded: ``partition, offset, malformed`` and the observation struct ``data``."""
    return records.decoded(tables.topic(spark, base), ["partition", "offset"])


def expand_struct(spark: SparkSession, base: str) -> DataFrame:
    """Every record's observation as its 13 top-level columns, nested values left nested."""
    dec = records.decoded(tables.topic(spark, base), ["partition", "offset"])
    return codec.expand(dec.drop("malformed"), "data", keep=["partition", "offset"])


def decode_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its ``malformed`` flag and two decoded fields; bad payloads stay as rows."""
    dec = records.decoded(tables.topic(spark, base), ["partition", "offset"])
    return dec.select("partition", "offset", "malformed", F.col("data.main.temp").alias("temp"),
                      F.col("data.name").alias("name"))


def quarantine_bad_payloads(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Records whose payload cannot be decoded, with their raw bytes, written to a quarantine table.

    ``folder`` is where the table goes, by default a new folder below the shared work folder.  One that holds a table already is an
    error, so that no earlier quarantine is lost.
    """
    t = tables.topic(spark, base).select("partition", "offset", "timestamp", "value")
    dec = codec.decode_records(t, keep=["partition", "offset", "timestamp", "value"])
    return materialize(dec.filter(F.col("malformed")).select("partition", "offset", "timestamp", "value"), "quarantine", folder)


def fire_alerts(spark: SparkSession, base: str, alert_levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Records whose observation is at High fire danger or worse: ``partition, offset, name, fwi_level``."""
    return records.alerts(tables.topic(spark, base), alert_levels=alert_levels)


def level_feed(spark: SparkSession, base: str) -> DataFrame:
    """Station name and danger level of every record (batch form of the level feed)."""
    return records.levels(tables.topic(spark, base))


def publish_alerts(spark: SparkSession, base: str, alert_levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Alert messages: unkeyed, value = UTF-8 JSON ``{"name": ..., "fwi_level": ...}`` (null name kept).

    The result is what :func:`firewx.sources.topic.publish` (batch) or
    :func:`firewx.sources.topic.publish_stream` writes to the alert topic.
    """
    alerts = fire_alerts(spark, base, alert_levels)
    body = F.to_json(F.struct("name", "fwi_level"), {"ignoreNullFields": "false"})
    return topic_io.messages(alerts, body, keep=["partition", "offset"])


def arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from observation time to broker arrival, per record with a decoded ``dt``."""
    return audit.arrival_lag(records.decoded(tables.topic(spark, base)))


def offset_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: counts, offset range, gaps and repeats (payloads are not read)."""
    return audit.offset_report(tables.topic(spark, base).select("partition", "offset"))


def payload_field_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per top-level payload field: payloads carrying it, payloads with it null, and whether it is known."""
    return audit.field_audit(tables.topic(spark, base).select("value"))


def dedupe_redelivered(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct payload at its first arrival, with the number of copies."""
    return dedupe.first_arrivals(tables.topic(spark, base).select("partition", "offset", "timestamp", "value"))


def alerts_deduped(spark: SparkSession, base: str, within_seconds: int = 600,
                   alert_levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Alert feed without producer re-sends arriving within ``within_seconds`` of an identical payload."""
    t = tables.topic(spark, base).select("partition", "offset", "timestamp", "value")
    kept = dedupe.without_recent_copies(t, within_seconds)
    return records.alerts(kept, alert_levels=alert_levels)


def backfill_rows(topic: DataFrame) -> DataFrame:
    """Rows of the scored observation table: every record with event date, ids and score."""
    s = records.scored(topic, ["partition", "offset"])
    return s.select("partition", "offset", records.utc_day("dt").alias("event_date"), "id", "name", "dt",
                    "fwi", "fwi_level")


def write_backfill(rows: DataFrame, path: str) -> None:
    """Write the scored table partitioned by ``event_date``; a rerun replaces it, never doubles it.

    Rows of a date are brought together for few files, and a date with very many
    rows, or very many rows without a date, is still split over tasks.
    """
    (rows.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date")
     .parquet(path))


def backfill_observation_table(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Load the whole topic into a scored table partitioned by event date and return the table.

    ``path`` is the table's folder; by default a fresh folder under the
    session's checkpoint folder.
    """
    from firewx.session import new_work_dir

    path = path or new_work_dir(spark, "backfill")
    write_backfill(backfill_rows(tables.topic(spark, base)), path)
    out = spark.read.parquet(path)
    return out.select("partition", "offset", "event_date", "id", "name", "dt", "fwi", "fwi_level")


def _alert_records(spark: SparkSession, base: str, alert_levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    s = records.scored(tables.topic(spark, base), ["partition", "offset"])
    return scoring.alerts(s.select("partition", "offset", "id", "dt", "name", "fwi_level"), alert_levels)


def alerts_by_station_day(spark: SparkSession, base: str) -> DataFrame:
    """Fire alerts per station and UTC day of observation, split by level."""
    a = _alert_records(spark, base).filter(F.col("id").isNotNull() & F.col("dt").isNotNull())
    lv = F.col("fwi_level")
    grouped = a.groupBy(F.col("id").alias("station_id"), records.utc_day("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(lv == "High", 1)).alias("high"),
        F.count(F.when(lv == "Very-High", 1)).alias("very_high"),
        F.count(F.when(lv == "Extreme", 1)).alias("extreme"),
    )
    return grouped


def top_alert_stations(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` stations with the most alerts (ties: smaller id first), ranked from 1.

    Counting is one map-side-combined aggregation; the top rows are taken
    with a bounded per-partition heap (``TakeOrderedAndProject``), so only
    ``top`` rows per partition reach the final step.
    """
    a = _alert_records(spark, base).filter(F.col("id").isNotNull())
    counts = a.groupBy(F.col("id").alias("station_id")).agg(F.count(F.lit(1)).alias("alerts"))
    best = counts.orderBy(F.col("alerts").desc(), F.col("station_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("station_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "station_id", "alerts")


def station_daily_peak(spark: SparkSession, base: str) -> DataFrame:
    """Per station and UTC day: records with a usable index, the highest index and its level."""
    s = records.scored(tables.topic(spark, base), ["partition", "offset"])
    usable = s.filter(F.col("id").isNotNull() & F.col("dt").isNotNull()
                      & F.col("fwi").isNotNull() & ~F.isnan("fwi"))
    grouped = usable.groupBy(F.col("id").alias("station_id"), records.utc_day("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.max("fwi").alias("max_fwi"))
    return grouped.withColumn("peak_level", indices.fwi_level("max_fwi"))


def _sequence_input(spark: SparkSession, base: str) -> DataFrame:
    """Narrow ordered-record rows of every record with a station and time, decoded and scored once.

    The sequence operators read their input several times (records and
    their per-bucket summaries), so the decoded rows are materialized:
    six small columns are written once instead of decoding every payload in
    each branch.
    """
    s = records.scored(tables.topic(spark, base), ["partition", "offset", "timestamp"])
    return materialize(s.filter(F.col("id").isNotNull() & F.col("dt").isNotNull()).select(
        F.col("id").alias("station_id"), "dt", "timestamp", "partition", "offset", "fwi_level"), "sequence-input")


def alert_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Records where a station enters alert, with the level of the record before."""
    rec = _sequence_input(spark, base).filter(F.col("fwi_level").isNotNull())
    return sequences.transitions(rec)


def level_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of danger level at a station, with its direction (escalation ``up``, relief ``down``).

    Records with a station, time and level take part, ordered per station by
    observation time, then arrival; unlike :func:`alert_transitions` every
    band change counts, so a dashboard can follow escalation and relief.
    """
    rec = _sequence_input(spark, base).filter(F.col("fwi_level").isNotNull())
    return sequences.level_changes(rec)


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each station's maximal runs of consecutive alerting records, with start, end, length and peak."""
    rec = _sequence_input(spark, base).filter(F.col("fwi_level").isNotNull())
    return sequences.episodes(rec)


def station_sessions(spark: SparkSession, base: str, gap_seconds: int = 7200) -> DataFrame:
    """Each station's reporting sessions, split where event time jumps by more than ``gap_seconds``."""
    rec = _sequence_input(spark, base).select("station_id", "dt", "fwi_level")
    return sequences.sessions(rec, gap_seconds)


def alerts_with_station(spark: SparkSession, base: str) -> DataFrame:
    """Each fire alert with the registry version of its station in effect at observation time."""
    return _alerts_at_station(spark, base).drop("dt")


def _alerts_at_station(spark: SparkSession, base: str) -> DataFrame:
    """:func:`alerts_with_station` plus the observation time ``dt``."""
    a = _alert_records(spark, base)
    joined = registry.version_at(a, tables.stations(spark, base), "id", F.timestamp_seconds(F.col("dt").cast("long")),
                                 ["name", "country", "lon", "lat"])
    return joined.select("partition", "offset", F.col("id").alias("station_id"), "fwi_level",
                         F.col("station_name"), F.col("station_country").alias("country"),
                         F.col("station_lon").alias("lon"), F.col("station_lat").alias("lat"), "dt")


def country_daily_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Fire alerts per country (from the station version in effect) and UTC day."""
    a = _alerts_at_station(spark, base).filter(F.col("dt").isNotNull())
    return a.groupBy("country", records.utc_day("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("station_id").alias("stations"))


def alert_corroboration(spark: SparkSession, base: str, km: float = 500.0, seconds: int = 10_800) -> DataFrame:
    """Each fire alert with a position, and how many stations near it in place and time reported and alerted too."""
    dec = records.decoded(tables.topic(spark, base), ["partition", "offset"])
    scored = scoring.score_observations(dec, keep=["partition", "offset"], prefix="data", extra=[
        F.col(f"data.{path}").alias(name) for path, name in (("id", "id"), ("dt", "dt"), ("coord.lon", "lon"), ("coord.lat", "lat"))])
    rows = scored.select("partition", "offset", "id", "dt", "lon", "lat", "fwi_level").where("id is not null and dt is not null")
    return nearby.corroboration(materialize(rows, "placed-records"), km, seconds)


def registry_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose reports contradict the registry version in effect, or that no version covers."""
    dec = records.decoded(tables.topic(spark, base), [])
    reports = dec.select(*[F.col(f"data.{path}").alias(name) for path, name in (
        ("id", "id"), ("dt", "dt"), ("name", "name"), ("sys.country", "country"), ("coord.lon", "lon"), ("coord.lat", "lat"))])
    return registry.conflicts(reports, tables.stations(spark, base))


def alert_stations_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct alerting stations per UTC day (HyperLogLog++, error ``rsd``)."""
    a = _alert_records(spark, base).filter(F.col("id").isNotNull() & F.col("dt").isNotNull())
    return a.groupBy(records.utc_day("dt").alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("stations"))


def latest_by_event_rows(scored_rows: DataFrame) -> DataFrame:
    """Collapse scored rows to one per ``(id, dt)``, the latest arrival winning."""
    cols = ["partition", "offset", "name", "temp", "rain_1h", "wind_speed", "fwi", "fwi_level"]
    order = F.struct("timestamp", "partition", "offset")
    g = (scored_rows.filter(F.col("id").isNotNull() & F.col("dt").isNotNull())
         .groupBy(F.col("id").alias("station_id"), "dt")
         .agg(F.max_by(F.struct(*cols), order).alias("_v"), F.count(F.lit(1)).alias("versions")))
    return g.select("station_id", "dt", *[F.col("_v")[c].alias(c) for c in cols], "versions")


def upserted_by_event(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the event-keyed observation table: one row per station and event time."""
    return latest_by_event_rows(scored_readings(tables.topic(spark, base)))


def scored_readings(topic: DataFrame) -> DataFrame:
    """Decoded, scored records with the raw scoring inputs (temp, rain_1h unfilled, wind_speed)."""
    keep = ["partition", "offset", "timestamp"]
    dec = records.decoded(topic, keep)
    return scoring.score_observations(
        dec, keep=keep, prefix="data",
        extra=[F.col("data.id").alias("id"), F.col("data.dt").alias("dt"), F.col("data.name").alias("name"),
               scoring.temp("data").alias("temp"), scoring.rain_1h("data").alias("rain_1h"),
               scoring.wind_speed("data").alias("wind_speed")])
