"""Per-station sequences: predecessors, alert transitions, episodes and sessions.

Ordering every record of a station in one window partition would put a busy
station (one may carry a large share of all records) into a single task.
Instead, records are ordered within *time buckets* of a station — window
partitions keyed by ``(station, bucket)``, so a hot station spreads over as
many tasks as it has buckets — and the first record of each bucket takes its
predecessor from a small per-bucket summary: the last record of the station's
previous non-empty bucket.  The summary is aggregated map-side (one row per
station and bucket) before it is shuffled, and only that summary is ordered
per station.

The bucket width (seconds of event time) bounds the work of one window
partition; it is a parameter with a default of one hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firewx.schema import ALERT_LEVELS

DEFAULT_BUCKET_SECONDS = 3600


def _order_key(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_predecessor(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                     time_col: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     prefix: str = "prev_", keep_bucket: bool = False) -> DataFrame:
    """Add, for each row, the ``carry`` columns of the previous row of its ``key``.

    Rows are ordered by ``order`` within each ``key``; ``order`` must start with
    ``time_col`` (an integer of seconds), which defines the buckets.  The
    first row of a key gets nulls, as does ``prev_exists`` false.  With
    ``keep_bucket`` the ``_bucket`` column stays: the rows are still
    partitioned by ``(key, _bucket)``, so a following window on the same
    buckets needs no new shuffle.
    """
    bucket = F.floor(F.col(time_col) / F.lit(bucket_seconds)).cast("long")
    base = df.withColumn("_bucket", bucket).withColumn("_ord", _order_key(order))
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    w = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c) for c in order])
    within = (base.withColumn("_prev_in", F.lag(packed).over(w))
              .withColumn("_first_in", F.lag(F.lit(1)).over(w).isNull()))
    # The summary is derived from the windowed rows: they are already
    # partitioned by (key, bucket), so it needs no shuffle of its own and the
    # input is scanned and decoded once.
    summary = (within.groupBy(key, "_bucket")
               .agg(F.max_by(packed, F.col("_ord")).alias("_last")))
    summary = summary.withColumn(
        "_carry_in", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_carry_in")
    joined = within.join(summary, on=[key, "_bucket"], how="left")
    prev = F.when(F.col("_first_in"), F.col("_carry_in")).otherwise(F.col("_prev_in"))
    out = joined.withColumn("_prev", prev)
    out = out.withColumn(f"{prefix}exists", F.col("_prev").isNotNull())
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.col("_prev")[c])
    out = out.drop("_ord", "_prev_in", "_first_in", "_carry_in", "_prev")
    return out if keep_bucket else out.drop("_bucket")


def _is_alert(level: Column, levels: Sequence[str]) -> Column:
    return F.coalesce(level.isin(list(levels)), F.lit(False))


RECORD_ORDER = ["dt", "timestamp", "partition", "offset"]


def transitions(records: DataFrame, levels: Sequence[str] = ALERT_LEVELS,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Records that enter alert: alerting, with no alerting predecessor at the station.

    ``records`` holds ``station_id, dt, timestamp, partition, offset,
    fwi_level`` with non-null station, time and level.
    """
    seq = with_predecessor(records, "station_id", RECORD_ORDER, ["fwi_level"], "dt", bucket_seconds)
    entering = _is_alert(F.col("fwi_level"), levels) & ~_is_alert(F.col("prev_fwi_level"), levels)
    return seq.filter(entering).select(
        "partition", "offset", "station_id", "dt", "fwi_level", F.col("prev_fwi_level").alias("prev_level"))


#: Every danger level with its rank, lowest first, for escalation reports.
ALL_LEVEL_RANK = {"Low": 0, "Moderate": 1, "High": 2, "Very-High": 3, "Extreme": 4}


def level_rank(level: Column) -> Column:
    """The rank of a danger level, 0 for the lowest; null for none."""
    out = F.when(F.lit(False), F.lit(None).cast("int"))
    for name, rank in ALL_LEVEL_RANK.items():
        out = out.when(level == F.lit(name), F.lit(rank))
    return out


def level_changes(records: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Records whose level differs from the station's previous record: escalations and reliefs.

    ``records`` is as for :func:`transitions`.  The first record of a station
    is not a change.  ``direction`` is ``up`` when the level rises, ``down``
    when it falls.
    """
    seq = with_predecessor(records, "station_id", RECORD_ORDER, ["fwi_level"], "dt", bucket_seconds)
    changed = F.col("prev_exists") & (F.col("fwi_level") != F.col("prev_fwi_level"))
    direction = F.when(level_rank(F.col("fwi_level")) > level_rank(F.col("prev_fwi_level")), F.lit("up")) \
        .otherwise(F.lit("down"))
    return seq.filter(changed).select(
        "partition", "offset", "station_id", "dt", F.col("prev_fwi_level").alias("prev_level"),
        "fwi_level", direction.alias("direction"))


def alert_runs(records: DataFrame, levels: Sequence[str] = ALERT_LEVELS,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The alerting records, each with the first one of its run of consecutive alerts (``_run``: ``p, o, dt``).

    A record that enters alert starts a run; the others belong to the latest start
    before them.  Starts are found with :func:`with_predecessor`; the label is a running maximum inside each
    bucket, carried over buckets through the per-bucket summary, so no window
    spans a whole station.
    """
    seq = with_predecessor(records, "station_id", RECORD_ORDER, ["fwi_level"], "dt", bucket_seconds,
                           keep_bucket=True)
    alert = _is_alert(F.col("fwi_level"), levels)
    prev_alert = _is_alert(F.col("prev_fwi_level"), levels)
    seq = seq.withColumn("_alert", alert).withColumn("_start", alert & ~prev_alert)
    order_key = _order_key(RECORD_ORDER)
    # Start marker: the ordering key of a starting record; an alerting record's
    # run start is the greatest marker at or before it, provided no non-alert
    # record lies in between (a non-alert record resets with a "break" marker).
    marker = F.when(F.col("_start"), F.struct(order_key.alias("k"), F.lit(True).alias("open"),
                                             F.col("partition").alias("p"), F.col("offset").alias("o"),
                                             F.col("dt").alias("dt"))) \
        .when(~F.col("_alert"), F.struct(order_key.alias("k"), F.lit(False).alias("open"),
                                         F.lit(None).cast("int").alias("p"),
                                         F.lit(None).cast("long").alias("o"),
                                         F.lit(None).cast("int").alias("dt")))
    seq = seq.withColumn("_marker", marker)
    w = (Window.partitionBy("station_id", "_bucket").orderBy(*RECORD_ORDER)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seq = seq.withColumn("_run_in", F.max("_marker").over(w))
    summary = (seq.groupBy("station_id", "_bucket").agg(F.max("_marker").alias("_last_marker")))
    summary = summary.withColumn(
        "_carry", F.max("_last_marker").over(
            Window.partitionBy("station_id").orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1))
    ).select("station_id", "_bucket", "_carry")
    labelled = seq.filter(F.col("_alert")).join(summary, ["station_id", "_bucket"], "left")
    return labelled.withColumn("_run", F.coalesce(F.col("_run_in"), F.col("_carry")))


def episodes(records: DataFrame, levels: Sequence[str] = ALERT_LEVELS,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive alerting records per station, aggregated map-side first."""
    labelled = alert_runs(records, levels, bucket_seconds)
    rank = F.when(F.col("fwi_level") == "Extreme", 3).when(F.col("fwi_level") == "Very-High", 2) \
        .when(F.col("fwi_level") == "High", 1).otherwise(0)
    grouped = labelled.groupBy("station_id", F.col("_run.p").alias("start_partition"),
                               F.col("_run.o").alias("start_offset")).agg(
        F.min("_run.dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).alias("records"),
        F.max(rank).alias("_peak"),
    )
    peak = F.when(F.col("_peak") == 3, "Extreme").when(F.col("_peak") == 2, "Very-High") \
        .when(F.col("_peak") == 1, "High")
    return grouped.select("station_id", "start_partition", "start_offset", "start_dt", "end_dt",
                          "records", peak.alias("peak_level"))


def sessions(records: DataFrame, gap_seconds: int = 7200, levels: Sequence[str] = ALERT_LEVELS,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions of each station: a new one starts where ``dt`` jumps by more than ``gap_seconds``.

    ``records`` holds ``station_id, dt, fwi_level`` (level may be null).  Same
    technique as :func:`episodes`: session starts come from predecessors, each
    record's session is the latest start at or before it.
    """
    seq = with_predecessor(records, "station_id", ["dt"], ["dt"], "dt", bucket_seconds, keep_bucket=True)
    start = ~F.col("prev_exists") | ((F.col("dt") - F.col("prev_dt")) > F.lit(gap_seconds))
    seq = seq.withColumn("_marker", F.when(start, F.col("dt")))
    # By range: of rows with one ``dt`` any can carry the marker, and all belong to the session it starts.
    w = (Window.partitionBy("station_id", "_bucket").orderBy("dt")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    seq = seq.withColumn("_sess_in", F.max("_marker").over(w))
    summary = seq.groupBy("station_id", "_bucket").agg(F.max("_marker").alias("_last"))
    summary = summary.withColumn(
        "_carry", F.max("_last").over(Window.partitionBy("station_id").orderBy("_bucket")
                                      .rowsBetween(Window.unboundedPreceding, -1))
    ).select("station_id", "_bucket", "_carry")
    labelled = seq.join(summary, ["station_id", "_bucket"], "left") \
        .withColumn("_session", F.coalesce("_sess_in", "_carry"))
    return labelled.groupBy("station_id", F.col("_session").alias("start_dt")).agg(
        F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).alias("records"),
        F.sum(_is_alert(F.col("fwi_level"), levels).cast("long")).alias("alerts"),
    )
