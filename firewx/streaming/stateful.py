"""Streaming operators that remember: alert episodes and re-send suppression.

Both work on whole micro-batches with windows and aggregations, together with what earlier ones left:
one row per station for episodes, and the recent alerts for re-sends.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewx.operators import dedupe, scoring, sequences
from firewx.plans import records
from firewx.schema import ALERT_LEVELS
from firewx.sources.merged_table import MergedTable
from firewx.streaming import runner

# ------------------------------------------------------------------ episodes

#: What a station is remembered by: its last record in order, when it was last heard, and the episode open there.
_STATION = [*sequences.RECORD_ORDER, "fwi_level", "heard", "start_dt", "start_partition", "start_offset", "records"]


def _episode_step(known: DataFrame, idle_seconds: int, levels: Sequence[str]) -> DataFrame:
    """The runs of alerts among ``known``, columns :data:`_STATION` and ``new``, with what closed them if anything did.

    A station without an alert has one row with a null run.
    """
    order = F.struct(*sequences.RECORD_ORDER)
    stations = known.groupBy("station_id").agg(F.max(order).alias("latest"), F.max("heard").alias("heard"), F.max("new").alias("new"))
    runs = sequences.alert_runs(known, levels).groupBy("station_id", "_run").agg(
        F.min(F.struct("start_dt", "start_partition", "start_offset")).alias("first"), F.max("dt").alias("end_dt"),
        F.sum("records").alias("records"), F.max_by("fwi_level", sequences.level_rank(F.col("fwi_level"))).alias("peak_level"),
        F.max(order).alias("last"))
    now = known.agg(F.max("heard")).first()[0]
    silent = F.col("heard") < F.lit(now) - F.make_dt_interval(secs=F.lit(idle_seconds)) if now else F.lit(False)
    followed = ~F.col("last").eqNullSafe(F.col("latest"))
    closed = F.when(F.col("last").isNotNull(), F.when(followed, "level").when(silent, "idle"))
    return stations.join(runs, "station_id", "left").withColumn("closed_by", closed)


def run_episodes(rows: DataFrame, folder: str, checkpoint: str, idle_seconds: int = 21_600,
                 levels: Sequence[str] = ALERT_LEVELS, trigger: dict | None = None) -> None:
    """Write the closed alert episodes of a stream of scored records to ``<folder>/episodes``, each once.

    ``rows`` holds ``station_id, dt, timestamp, partition, offset, fwi_level``.  An episode closes when a record that
    does not alert follows it (``closed_by = 'level'``), or when nothing has arrived from its station for ``idle_seconds`` while
    others went on (``'idle'``).  One that is still open is not written yet.

    A station's records of a micro-batch are ordered by ``dt``, then arrival, together with the last one known from
    before, which stands for the episode open there.  No record is dropped for being late: one that comes after a
    later observation counts in the micro-batch it arrives in, and episodes already written stay as they are.

    Between micro-batches only one row per station is kept, below ``<folder>/stations``.  A busy station's records are dealt
    to tasks by time.  A micro-batch that runs again replaces what it wrote.
    """
    table = MergedTable(f"{folder}/stations", lambda rows: runner.latest_per_key(rows, ["station_id"], _STATION))

    def write(batch: DataFrame, batch_id: int) -> None:
        own = {"heard": "timestamp", "start_dt": "dt", "start_partition": "partition", "start_offset": "offset"}
        known = batch.select("*", *[F.col(c).alias(name) for name, c in own.items()], F.lit(1).cast("long").alias("records"), F.lit(True).alias("new"))
        before = table.read(batch.sparkSession, batch_id)
        if before is not None:
            known = known.unionByName(before.withColumn("new", F.lit(False)))
        known = known.persist()
        runs = _episode_step(known, idle_seconds, levels).persist()
        try:
            runner.write_batch(runs.where("closed_by is not null").select(
                "station_id", "first.start_partition", "first.start_offset", "first.start_dt", "end_dt", "records", "peak_level", "closed_by"),
                f"{folder}/episodes", batch_id)
            # An episode still open goes on from the station's last record; after a closed one that record starts nothing.
            still_open = F.when(F.col("last").isNotNull() & F.col("closed_by").isNull(), F.struct("peak_level", "first", "records"))
            changed = F.max(F.col("new") | F.coalesce(F.col("closed_by") == "idle", F.lit(False)))
            stations = runs.groupBy("station_id", "latest", "heard").agg(F.max(still_open).alias("open"), changed.alias("changed"))
            table.write(stations.where("changed").select(
                "station_id", "latest.*", F.col("open.peak_level").alias("fwi_level"), "heard", "open.first.*", "open.records"), batch_id)
        finally:
            runs.unpersist()
            known.unpersist()

    runner.run(rows.writeStream.foreachBatch(write), checkpoint, trigger)


# ------------------------------------------------------------ re-send filter

def run_deduped_alerts(topic: DataFrame, folder: str, checkpoint: str, within_seconds: int = 600,
                       alert_levels: Sequence[str] = ALERT_LEVELS, trigger: dict | None = None) -> None:
    """Write the alert feed of a topic stream without re-sends of a payload within ``within_seconds``.

    Each micro-batch is compared with itself and with the alerts of earlier
    ones that arrived near its own times.  Those lie in ``<folder>/seen``, so no record is
    dropped for being late, and a payload sent very many times is spread over tasks.  The
    feed is in ``<folder>/alerts``.  A batch that is run again replaces what it wrote.
    """
    feed, seen = f"{folder}/alerts", f"{folder}/seen"
    keys = ["partition", "offset", "timestamp", "value"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Equal payloads score alike, so only alerts need comparing, by the digests of their payloads.
        digest = dedupe.payload_digest(F.col("value")).cast("binary")
        scored = records.scored(batch.withColumn("digest", digest), ["partition", "offset", "timestamp", "digest"])
        new = scoring.alerts(scored.where("digest is not null"), alert_levels).select(
            "partition", "offset", "timestamp", F.col("digest").alias("value"), "name", "fwi_level")
        new = new.persist()
        try:
            both = new.withColumn("new", F.lit(True))
            first, last = new.agg(F.min("timestamp"), F.max("timestamp")).first()
            if batch_id and first is not None:
                near = F.col("timestamp").between(first - timedelta(seconds=within_seconds), last)
                old = spark.read.parquet(seen).where((F.col(runner.BATCH_COL) < batch_id) & near).select(keys)
                both = both.unionByName(old.withColumn("new", F.lit(False)), allowMissingColumns=True)
            kept = dedupe.without_recent_copies(both, within_seconds).where("new")
            runner.write_batch(kept.select("partition", "offset", "name", "fwi_level"), feed, batch_id)
            runner.write_batch(new.select(keys), seen, batch_id)
        finally:
            new.unpersist()

    runner.run(topic.writeStream.foreachBatch(write), checkpoint, trigger)
