"""Batch jobs over the stored observation feed (13 decoded columns per row).

Each sub-index job reads only the nested fields it needs (``main.temp``,
``wind.speed``, ``rain``), which the Parquet scan prunes to; every job is a
narrow projection that keeps the input's row count, apart from the feed
de-duplication and the per-station percentiles, which are single
aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.functions import indices
from firewx.operators import dedupe, rain_threshold, scoring
from firewx.plans import tables
from firewx.sources import codec, topic as topic_io


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return tables.observations(spark, base)


def _scored(spark: SparkSession, base: str, extra=()) -> DataFrame:
    return scoring.score_observations(_obs(spark, base), keep=["obs_id"], extra=list(extra))


def nested_inputs(spark: SparkSession, base: str) -> DataFrame:
    """``main.temp``, ``main.humidity`` and ``wind.speed`` read out of the nested fields, unchanged."""
    return scoring.nested_inputs(_obs(spark, base), keep=["obs_id"])


def rain_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The rain under the exact key ``1h`` as a float column (null when absent)."""
    return _obs(spark, base).select("obs_id", scoring.rain_1h().alias("rain_1h"))


def rain_default(spark: SparkSession, base: str) -> DataFrame:
    """``rain_1h`` with null and NaN taken as 0; temperature and wind passed through unfilled."""
    return scoring.with_rain(_obs(spark, base), keep=["obs_id"]).select("obs_id", "rain_1h", "temp", "wind_speed")


def wind_kmh(spark: SparkSession, base: str) -> DataFrame:
    """Wind speed in km/h, computed in double."""
    return _obs(spark, base).select("obs_id", indices.wind_kmh(scoring.wind_speed()).alias("wind_kmh"))


def effective_rain(spark: SparkSession, base: str) -> DataFrame:
    """Rain excess over 0.5, 1.5 and 2.8 mm (missing rain counts as none)."""
    return _scored(spark, base).select("obs_id", "x05", "x15", "x28")


def ffmc(spark: SparkSession, base: str) -> DataFrame:
    """Fine fuel moisture code per observation."""
    return _scored(spark, base).select("obs_id", "ffmc")


def dmc(spark: SparkSession, base: str) -> DataFrame:
    """Duff moisture code per observation."""
    return _scored(spark, base).select("obs_id", "dmc")


def dc(spark: SparkSession, base: str) -> DataFrame:
    """Drought code per observation."""
    return _scored(spark, base).select("obs_id", "dc")


def isi(spark: SparkSession, base: str) -> DataFrame:
    """Initial spread index per observation."""
    return _scored(spark, base).select("obs_id", "isi")


def bui(spark: SparkSession, base: str) -> DataFrame:
    """Buildup index per observation."""
    return _scored(spark, base).select("obs_id", "bui")


def fwi(spark: SparkSession, base: str) -> DataFrame:
    """Fire weather index per observation."""
    return _scored(spark, base).select("obs_id", "fwi")


def fwi_level(spark: SparkSession, base: str) -> DataFrame:
    """Fire weather index and its danger level per observation."""
    return _scored(spark, base).select("obs_id", "fwi", "fwi_level")


def score_observations(spark: SparkSession, base: str) -> DataFrame:
    """All sub-indices, the index and the level of every stored observation."""
    return _scored(spark, base).select("obs_id", "ffmc", "dmc", "dc", "isi", "bui", "fwi", "fwi_level")


def score_struct(spark: SparkSession, base: str) -> DataFrame:
    """The score as one never-null struct of the float index and its level."""
    s = _scored(spark, base)
    return s.select("obs_id", indices.score_struct("fwi", "fwi_level").alias("fwi_data"))


def danger_levels(spark: SparkSession, base: str) -> DataFrame:
    """Station name (unchanged) and danger level of every stored observation."""
    return scoring.levels(_obs(spark, base), keep=["obs_id"])


def encode_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Each observation encoded back into one JSON object text that decodes to the same fields."""
    obs = _obs(spark, base)
    return codec.encode_json(obs, codec.observation_struct(obs), keep=["obs_id"])


def publish_observations(spark: SparkSession, base: str) -> DataFrame:
    """Unkeyed topic messages, one per stored observation, with the JSON of :func:`encode_roundtrip`.

    Writing them is :func:`firewx.sources.topic.publish` or
    :func:`firewx.sources.topic.publish_stream` with the target topic.
    """
    enc = encode_roundtrip(spark, base)
    return topic_io.messages(enc, F.col("json"), keep=["obs_id"])


def feed_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One row per ``obs_id``: the copy written first (earliest ``ingested_at``, then ``batch_id``)."""
    obs = _obs(spark, base).select("obs_id", "batch_id", "ingested_at", "id", "name", "dt")
    return dedupe.first_rows(obs, "obs_id", ["ingested_at", "batch_id"], ["batch_id", "ingested_at", "id", "name", "dt"])


def fwi_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per station: exact count of index values and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches map-side, so a station with a large share of all rows costs
    sketch size, not row count, in the shuffle; the rank error is at most
    ``rows / accuracy``.
    """
    s = _scored(spark, base, extra=[F.col("id").alias("station_id")])
    usable = s.filter(F.col("station_id").isNotNull() & F.col("fwi").isNotNull() & ~F.isnan("fwi"))
    return usable.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("fwi", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"),
    ).select("station_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def alert_rain_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Per observation with temperature and wind: the least hourly rain that alerts, and its current level."""
    s = _scored(spark, base, extra=[scoring.temp().alias("temp"), scoring.wind_speed().alias("wind_speed")])
    usable = s.filter(F.col("temp").isNotNull() & F.col("wind_speed").isNotNull())
    out = rain_threshold.rain_thresholds(usable.select("obs_id", "temp", "wind_speed", "fwi_level"),
                                         keep=["obs_id", "fwi_level"])
    return out.select("obs_id", "threshold_mm", F.col("fwi_level").alias("current_level"))
