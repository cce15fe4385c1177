"""Fire danger on a grid over the globe, estimated from the stations around each cell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewx.functions import indices
from firewx.operators.nearby import EARTH_KM, distance_km, placed
from firewx.plans.records import utc_day


def daily_peaks(records: DataFrame) -> DataFrame:
    """Each station's record with the greatest index of a UTC day: ``day, lon, lat, fwi``.

    ``records`` holds ``partition, offset, timestamp, id, dt, lon, lat, fwi``; those without an id, a time, a position on the
    globe or a finite index take no part.  Of equal ones the first observed counts, then the first to arrive.
    """
    finite = F.abs("fwi") < float("inf")
    order = F.struct("fwi", -F.col("dt").cast("long"), -F.unix_micros("timestamp"), -F.col("partition"), -F.col("offset"))
    rows = records.where(F.col("id").isNotNull() & F.col("dt").isNotNull() & placed(F.col("lon"), F.col("lat")) & finite)
    peaks = rows.groupBy("id", utc_day("dt").alias("day")).agg(F.max_by(F.struct("lon", "lat", "fwi"), order).alias("peak"))
    return peaks.select("day", "peak.*")


def reached_cells(places: DataFrame, km: float, degrees: float) -> DataFrame:
    """``places`` (``lon, lat`` and more) once for each grid cell whose centre is at most ``km`` away.

    Adds ``cell_lon, cell_lat``, the centre, and its distance ``km``.  Only cells in reach are made: for each row of
    cells, the longitudes that the circle around the place covers, across the 180° meridian and the poles.
    """
    across, down = round(360 / degrees), round(180 / degrees)
    angle = km / EARTH_KM
    rad = lambda c: F.radians(F.col(c).cast("double"))
    row_of = lambda lat: F.floor((lat + 90) / degrees)
    reach = F.lit(math.degrees(angle))
    rows = F.sequence(F.greatest(row_of(F.col("lat") - reach) - 1, F.lit(0)), F.least(row_of(F.col("lat") + reach) + 1, F.lit(down - 1)))
    out = places.withColumn("_row", F.explode(rows)).withColumn("cell_lat", (F.col("_row") + 0.5) * degrees - 90)
    # The longitude at which the circle crosses the row; outside -1 to 1 it covers all of the row or nothing.
    a, b = rad("lat"), rad("cell_lat")
    crossing = F.try_divide(F.cos(F.lit(min(angle, math.pi))) - F.sin(a) * F.sin(b), F.cos(a) * F.cos(b))
    half = F.degrees(F.acos(F.greatest(F.least(F.coalesce(crossing, F.lit(-1.0)), F.lit(1.0)), F.lit(-1.0))))
    out = out.withColumn("_half", half).withColumn("_first", F.floor((F.col("lon") - F.col("_half") + 180) / degrees) - 1)
    last = F.floor((F.col("lon") + F.col("_half") + 180) / degrees) + 1
    columns = F.sequence(F.col("_first"), F.least(last, F.col("_first") + across - 1))
    out = out.withColumn("_column", F.explode(columns))
    out = out.withColumn("cell_lon", (F.pmod("_column", F.lit(across)) + 0.5) * degrees - 180)
    out = out.withColumn("km", distance_km("lon", "lat", "cell_lon", "cell_lat"))
    return out.where(F.col("km") <= km).drop("_row", "_half", "_first", "_column")


def danger_map(records: DataFrame, km: float = 500.0, degrees: float = 1.0) -> DataFrame:
    """Per UTC day and grid cell that a station reaches, the mean of the stations' peaks, nearer ones weighing more.

    A peak weighs one over its squared distance in km, a distance below 1 km counting as 1.  ``degrees`` is the
    width of a cell and has to divide 180.
    """
    if abs(180 / degrees - round(180 / degrees)) > 1e-9:
        raise ValueError(f"cells of {degrees} degrees do not fill the globe")
    weight = F.pow(F.greatest("km", F.lit(1.0)), -2.0)
    cells = reached_cells(daily_peaks(records), km, degrees).withColumn("weight", weight)
    mean = F.sum(F.col("fwi") * F.col("weight")) / F.sum("weight")
    grid = cells.groupBy("day", F.col("cell_lon").alias("lon"), F.col("cell_lat").alias("lat")).agg(
        F.count("*").alias("stations"), mean.alias("fwi"))
    return grid.withColumn("fwi_level", indices.fwi_level("fwi"))
