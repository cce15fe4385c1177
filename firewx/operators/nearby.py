"""Which stations near an alert reported around the same time, and which of them were in alert too.

The stations around an alert grow with the network, so pairs of an alert and a station must not be moved between tasks.  Instead:

* A station's records become spans of time: an alert within a span has one of the records near enough in time.  Spans of
  one place do not overlap, so a station counts once by counting spans, and a busy station has no more of them than a quiet one.
* Places lie in cubes of space twice as wide as the distance limit, and times in slices.  A span is copied to the few cubes and
  slices that it reaches, across the 180° meridian and the poles too, so all that an alert needs is in one task, which counts it there.
* A cube with very many alerts in one slice is dealt out over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firewx.schema import ALERT_LEVELS

EARTH_KM = 6371.0
#: Places of a cube and slice that one task compares with others, about.
CROWD = 20_000
_PLACE = ["id", "lon", "lat"]
_TASK = ["cube", "slice", "deal"]


def placed(lon: Column, lat: Column) -> Column:
    """Whether a position is on the globe; NaN is not."""
    return F.coalesce(lon.between(-180, 180) & lat.between(-90, 90), F.lit(False))


def distance_km(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Great-circle distance between two positions in degrees, by the haversine formula."""
    rad = lambda c: F.radians(F.col(c).cast("double"))
    half = lambda x: F.pow(F.sin(x / 2), 2)
    h = half(rad(other_lat) - rad(lat)) + F.cos(rad(lat)) * F.cos(rad(other_lat)) * half(rad(other_lon) - rad(lon))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _in_space() -> list[Column]:
    """The position as a point in space, in km from the centre of the earth."""
    lon, lat = F.radians(F.col("lon").cast("double")), F.radians(F.col("lat").cast("double"))
    return [EARTH_KM * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def near_places(places: DataFrame, others: DataFrame, km: float, crowd: int = CROWD) -> DataFrame:
    """Pairs of ``places`` with ``others`` of another id and the same ``slice`` that are at most ``km`` apart.

    Both have ``id, lon, lat, slice`` and more columns, whose names differ.  Returns the columns of ``places``, ``other_id``, the
    further ones of ``others``, and ``cube, slice, deal``: all pairs of one of the ``places`` agree on these and are in one task.
    """
    width = max(2 * km, 1.0)
    # A straight line is no longer than the way over ground; the metre more is for rounding.
    line, reach = 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2)), km + 0.001
    cell = lambda x: F.floor(x / width)
    asked = places.select("*", *[c.alias(a) for a, c in zip("xyz", _in_space())])
    asked = asked.withColumn("cube", F.struct(*[cell(F.col(a)).alias(a) for a in "xyz"]))
    held = others.select(F.col("id").alias("other_id"), *[c for c in others.columns if c not in _PLACE],
                         *[c.alias(f"other_{a}") for a, c in zip("xyz", _in_space())])
    for a in "xyz":
        held = held.withColumn(f"to_{a}", F.explode(F.sequence(cell(F.col(f"other_{a}") - reach), cell(F.col(f"other_{a}") + reach))))
    held = held.withColumn("cube", F.struct(*[F.col(f"to_{a}").alias(a) for a in "xyz"])).drop(*[f"to_{a}" for a in "xyz"])

    # Few: each has more than ``crowd`` of the places.
    crowded = F.broadcast(asked.groupBy("cube", "slice").agg(F.ceil(F.count("*") / crowd).alias("deals")).where("deals > 1"))
    deals = F.coalesce("deals", F.lit(1).cast("long"))
    asked = asked.join(crowded, ["cube", "slice"], "left").withColumn("deal", F.pmod(F.xxhash64(*places.columns), deals)).drop("deals")
    held = held.join(crowded, ["cube", "slice"], "left").withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), deals - 1))).drop("deals")
    square = lambda a: (F.col(a) - F.col(f"other_{a}")) * (F.col(a) - F.col(f"other_{a}"))
    near = (F.col("id") != F.col("other_id")) & (square("x") + square("y") + square("z") <= line * line)
    return asked.join(held.hint("merge"), _TASK).where(near).drop(*"xyz", *[f"other_{a}" for a in "xyz"])


def _spans(records: DataFrame, alert: Column, seconds: int, length: int) -> DataFrame:
    """When a station at a place has a record at most ``seconds`` away: ``id, lon, lat, alerting, slice, since, until, moved``.

    Spans with ``alerting`` are those of its alerts alone.  Spans of a place and slice do not overlap.  ``moved`` tells that the station has
    another place in the slice, whose spans may overlap.
    """
    # Records of one bucket are so near each other that no time between them is further than ``seconds`` from both.
    bucket = F.floor(F.col("dt") / (2 * seconds + 1))
    kinds = F.when(alert, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    heard = records.select(*_PLACE, F.col("dt").cast("long").alias("dt"), F.explode(kinds).alias("alerting")).groupBy(
        *_PLACE, "alerting", bucket.alias("bucket")).agg((F.min("dt") - seconds).alias("since"), (F.max("dt") + seconds).alias("until"))
    heard = heard.drop("bucket").withColumn("slice", F.explode(F.sequence(F.floor(F.col("since") / length), F.floor(F.col("until") / length))))

    station = Window.partitionBy("id", "alerting", "slice")
    place = Window.partitionBy("id", "alerting", "slice", "lon", "lat").orderBy("since")
    at = F.struct("lon", "lat")
    heard = heard.withColumn("moved", F.min(at).over(station) != F.max(at).over(station))
    heard = heard.withColumn("apart", F.coalesce(F.col("since") > F.lag("until").over(place), F.lit(True)).cast("int"))
    heard = heard.withColumn("span", F.sum("apart").over(place))
    return heard.groupBy("id", "alerting", "slice", "lon", "lat", "span").agg(
        F.min("since").alias("since"), F.max("until").alias("until"), F.first("moved").alias("moved")).drop("span")


def corroboration(records: DataFrame, km: float = 500.0, seconds: int = 10_800,
                  levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Every alert among ``records`` with the other stations near it in place and time.

    ``records`` holds ``partition, offset, id, dt, lon, lat, fwi_level`` and is read more than once.  Those without an id, a time or a position
    on the globe take no part.  ``reporting`` counts the other stations with a scored record at most
    ``km`` and ``seconds`` away, earlier or later; ``alerting`` counts those with an alerting one.
    """
    records = records.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & F.col("fwi_level").isNotNull()
                            & placed(F.col("lon"), F.col("lat")))
    alert = F.col("fwi_level").isin(list(levels))
    length = 4 * (2 * seconds + 1)
    alerts = records.where(alert)
    moments = alerts.select(*_PLACE, "dt").distinct().withColumn("slice", F.floor(F.col("dt") / length))
    met = near_places(moments, _spans(records, alert, seconds, length), km).where(F.col("dt").between(F.col("since"), F.col("until")))

    # Grouped by task too, so that nothing is moved.  Only stations that moved can be met twice; they are counted by id.
    moment = [*_TASK, *_PLACE, "dt"]
    mover = F.when(F.col("moved"), F.col("other_id"))
    stations = met.groupBy(*moment, mover.alias("mover")).agg(
        F.count_if(~F.col("alerting")).alias("reporting"), F.count_if("alerting").alias("alerting"))
    once = lambda c: F.sum(F.when(F.col("mover").isNull(), F.col(c)).otherwise(F.least(F.col(c), F.lit(1)))).alias(c)
    counts = stations.groupBy(*moment).agg(once("reporting"), once("alerting")).drop(*_TASK)
    none = F.lit(0).cast("long")
    return alerts.join(counts, [*_PLACE, "dt"], "left").select(
        "partition", "offset", F.col("id").alias("station_id"), "dt", "fwi_level",
        F.coalesce("reporting", none).alias("reporting"), F.coalesce("alerting", none).alias("alerting"))
