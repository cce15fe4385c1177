"""Running streaming jobs: sources, exactly-once sinks and keyed tables.

Three sink shapes cover every feed of the package:

* **Append feeds** (observations, levels, alerts) use Spark's Parquet file
  sink.  Its commit log (``_spark_metadata``) makes every micro-batch land
  exactly once, across failures and restarts; a reader of the folder only
  sees committed files.
* **Multi-feed jobs** write from ``foreachBatch``.  Each feed of micro-batch
  ``n`` goes to ``<feed>/batch_id=n`` with overwrite, so replaying a batch
  after a failure replaces its output instead of adding to it.
* **Keyed tables** (upserts, windowed counts in update mode) are merged tables
  (:mod:`firewx.sources.merged_table`): each micro-batch adds its rows for the keys
  it touched, and reading keeps, per key, the row of the latest batch or merges
  partial rows.

The checkpoint folder of a query must be on shared storage; by default it is
a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firewx.schema import TOPIC_SCHEMA
from firewx.session import new_work_dir

#: Run until every record available at start is processed, then stop.
AVAILABLE_NOW = {"availableNow": True}
BATCH_COL = "batch_id"


def stored_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records (Parquet files with the envelope columns) arriving in ``folder``, as a stream.

    ``folder`` may be a pattern.  The live equivalent is
    :func:`firewx.sources.topic.subscribe`; both give the same seven columns, so
    every job below runs on either.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def topic_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored topic in ``base`` as a stream, whether it is one file or a folder of part files."""
    # A stream lists folders; written as a pattern, the name also matches a single file.
    return stored_topic(spark, f"{base}/weather_topic.parque[t]")


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint and trigger (default: every available record, then stop)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> None:
    """Start a query and wait for it; a failed query raises here."""
    start(writer, checkpoint, trigger).awaitTermination()


def run_batches(writer: DataStreamWriter, checkpoint: str, batches: int, trigger: dict | None = None,
                poll_seconds: float = 0.2, timeout_seconds: float = 600.0) -> None:
    """Run a query until it has committed at least ``batches`` micro-batches (or finished), then stop it.

    Used to stop a job part-way; restarting it with the same checkpoint
    resumes after the last committed batch.
    """
    q = start(writer, checkpoint, trigger)
    deadline = time.monotonic() + timeout_seconds
    try:
        while q.isActive and time.monotonic() < deadline:
            done = [p for p in q.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= batches:
                break
            time.sleep(poll_seconds)
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def append(df: DataFrame, checkpoint: str, sink: str = "parquet", trigger: dict | None = None,
           partition_by: Sequence[str] = (), **options: str) -> None:
    """Append a stream to a sink of the format ``sink`` (``console`` included) and wait for it."""
    writer = df.writeStream.format(sink).options(**options).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run(writer, checkpoint, trigger)


def append_to_folder(df: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                     partition_by: Sequence[str] = (), sink: str = "parquet") -> None:
    """Append a stream to a folder through the exactly-once file sink and wait for it."""
    append(df, checkpoint, sink, trigger, partition_by, path=folder)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COL}={batch_id}")


def feeds_writer(folders: dict[str, str], build: Callable[[DataFrame], dict[str, DataFrame]],
                 stage: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing several feeds from one micro-batch.

    ``stage`` (decoding, say) runs once per micro-batch and its result is
    cached while ``build`` turns it into one DataFrame per feed, so the batch
    is read and decoded once however many feeds use it.  Any feed failing
    fails the batch, and with it the query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        staged = (stage(batch) if stage else batch).persist()
        try:
            for feed, out in build(staged).items():
                write_batch(out, folders[feed], batch_id)
        finally:
            staged.unpersist()

    return write


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All rows of a folder written by :func:`write_batch`, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def latest_per_key(rows: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The merge of a keyed table: per key, the row written by the latest batch."""
    g = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), F.col(BATCH_COL)).alias("_v"))
    return g.select(*key, *[F.col("_v")[c].alias(c) for c in columns])


def places(spark: SparkSession, label: str, folder: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The output and checkpoint folders of a job: the given pair, or fresh ones if neither is given.

    A checkpoint knows which records its folder holds.  With only one of the two a job
    would skip records or repeat them, so that is an error.
    """
    if (folder is None) != (checkpoint is None):
        raise ValueError("an output folder and its checkpoint belong together: give both or neither")
    return (folder, checkpoint) if folder else work(spark, label)


def work(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh ``(output folder, checkpoint folder)`` pair below the shared work folder."""
    root = new_work_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"
