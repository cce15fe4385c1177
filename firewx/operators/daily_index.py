"""One reading per station and local day, and the standard fire weather index carried over them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewx.functions import indices, standard_codes

DAY, HOUR = 86_400, 3_600
CODES = ["ffmc", "dmc", "dc", "isi", "bui", "fwi"]


def noon_readings(records: DataFrame) -> DataFrame:
    """The reading of each station and local day: its usable record nearest noon, with the rain of the day before it.

    ``records`` holds one row per ``station_id, dt`` with ``timezone, temp, humidity, wind_speed, rain_1h``.
    A usable record has a temperature within -50 to 60 °C, a humidity within 0 to 100% and a finite wind; of two that are
    as near to noon the earlier counts.  ``rain`` adds up the greatest hourly amount reported in each of the 24 hours that end with the reading.
    """
    local = F.col("dt").cast("long") + F.coalesce("timezone", F.lit(0))
    usable = (F.col("temp").between(-50, 60) & F.col("humidity").between(0, 100)
              & (F.col("wind_speed") >= 0) & (F.col("wind_speed") < float("inf")))
    from_noon = F.abs(F.pmod(local, F.lit(DAY)) - DAY // 2)
    values = ["dt", "temp", "humidity", "wind_speed"]
    noon = records.where(usable).groupBy("station_id", F.date_from_unix_date(F.floor(local / DAY).cast("int")).alias("day")).agg(
        F.min_by(F.struct(*values), F.struct(from_noon, "dt")).alias("r")).select("station_id", "day", "r.*")

    # Rain meets the reading by station and UTC day, so a busy station is spread over as many tasks as it has days.
    utc_day = lambda at: F.floor(F.col(at) / DAY)
    wet = records.where((F.col("rain_1h") > 0) & (F.col("rain_1h") < float("inf"))).select(
        "station_id", F.col("dt").cast("long").alias("at"), F.col("rain_1h").cast("double").alias("mm"))
    wet = wet.withColumn("meets", F.explode(F.array(utc_day("at"), utc_day("at") + 1)))
    ago = F.col("dt") - F.col("at")
    met = noon.withColumn("meets", utc_day("dt")).join(wet, ["station_id", "meets"], "left")
    row = ["station_id", "day", *values]
    hours = met.groupBy(*row, F.when(ago.between(0, DAY - 1), F.floor(ago / HOUR)).alias("hour")).agg(F.max("mm").alias("mm"))
    fallen = F.coalesce(F.sum(F.when(F.col("hour").isNotNull(), F.col("mm"))), F.lit(0.0))
    return hours.groupBy(*row).agg(fallen.alias("rain"))


def _carried(days: pd.DataFrame) -> pd.DataFrame:
    """One station's days in order, each with the codes that follow from the day before."""
    days = days.sort_values("day", ignore_index=True)
    codes, out = standard_codes.FIRST_CODES, []
    for r in days.itertuples():
        out.append(standard_codes.day(codes, r.day.month, r.temp, r.humidity, r.wind, r.rain))
        codes = out[-1][:3]
    return pd.concat([days[["station_id", "day"]], pd.DataFrame(out, columns=CODES)], axis=1)


def standard_index(readings: DataFrame) -> DataFrame:
    """The standard codes and indices of ``readings``, as :func:`noon_readings` gives them.

    Codes come from the station's last day with a reading, however long ago.  The equations can't be
    summed up in parts, so a station's days, one short row each, are taken in order by one task.
    """
    doubles = [F.col(c).cast("double").alias(c) for c in ("temp", "humidity", "rain")]
    days = readings.select("station_id", "day", *doubles, indices.wind_kmh("wind_speed").alias("wind"))
    schema = "station_id int, day date, " + ", ".join(f"{c} double" for c in CODES)
    return days.groupBy("station_id").applyInPandas(_carried, schema).withColumn("fwi_level", indices.fwi_level("fwi"))
