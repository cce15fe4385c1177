"""JSON-lines files dropped into a landing folder, read as a file stream.

Each new file is read whole, once (the file source records every path it
has read in the query's checkpoint, so a restart never reads a file twice),
and split into numbered lines.  A file is the unit of work: one task per
file, with no shuffle.  The lines then go through the same decode, quarantine
and alert steps as the batch jobs in :mod:`firewx.plans.landing_jobs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.plans import landing_jobs
from firewx.sources import codec
from firewx.streaming import runner


def landed_files(spark: SparkSession, pattern: str, file_name: Column | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files matching ``pattern`` (a path glob), as they land.

    Columns: ``file_name`` (the file's path unless ``file_name`` gives another
    expression over ``_metadata``), 1-based ``line_no``, ``line`` (without its
    newline) and ``landed_at`` (the file's modification time).
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(pattern)
    name = file_name if file_name is not None else F.col("_metadata.file_path")
    staged = files.select(name.alias("file_name"),
                          F.col("_metadata.file_modification_time").alias("landed_at"),
                          F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    return staged.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at")


def run_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
               trigger: dict | None = None) -> None:
    """Decode landed lines into the observation table and write undecodable lines to the quarantine.

    One query: each micro-batch is decoded once and both outputs are
    written for it, replaced if the batch is replayed.
    """
    def build(dec: DataFrame) -> dict[str, DataFrame]:
        return {
            "table": codec.expand(dec, "data", keep=["file_name", "line_no", "malformed"]),
            "quarantine": dec.filter(F.col("malformed")).select("file_name", "line_no", "line", "landed_at"),
        }

    writer = lines.writeStream.foreachBatch(
        runner.feeds_writer({"table": table, "quarantine": quarantine}, build, landing_jobs.decode_lines))
    runner.run(writer, checkpoint, trigger)
