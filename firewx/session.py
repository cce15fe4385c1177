"""Session settings and the shared work folder.

Streaming checkpoints, sink folders and lineage cuts live under the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; it is read from the session and never replaced.  Only when it
is unset (a local run or a test) does :func:`work_root` pick a fresh local
folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings a job of this package expects; all are plain Spark settings.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "firewx", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Returns ``spark.checkpoint.dir`` when the session names one (or the
    folder set with ``setCheckpointDir``).  Otherwise a new local folder is
    created and registered as the checkpoint folder; on a cluster, whose
    machines do not share local folders, that is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir is not set: on a cluster it has to name a folder that all machines share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firewx-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below :func:`work_root` for one run."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str = "stage", folder: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table, in the new ``folder`` or under the shared work folder, and read it back.

    Used where a plan reads the same expensive intermediate result more than
    once (a self-join of per-key summaries, for example): Spark does not keep
    intermediate results between branches, so without this each branch would
    repeat the scan and decode.  A written table is computed in a single
    pass, is columnar and compressed, cuts the lineage (losing an executor
    later never recomputes it) and lives in ``spark.checkpoint.dir``, which on
    a cluster is shared storage.
    """
    path = folder or new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
