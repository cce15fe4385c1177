"""Scoring steps over decoded observations: inputs, rain default, score, levels, alerts.

Every function takes a DataFrame of observations (the 13 decoded columns, or a
``data`` struct holding them) and returns a new DataFrame with the same rows;
only :func:`alerts` drops rows.  They work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewx.functions import indices
from firewx.schema import ALERT_LEVELS


def _field(prefix: str | None, name: str) -> Column:
    return F.col(f"{prefix}.{name}") if prefix else F.col(name)


def temp(prefix: str | None = None) -> Column:
    """``main.temp``; null when ``main`` or the field is null."""
    return _field(prefix, "main")["temp"]


def humidity(prefix: str | None = None) -> Column:
    """``main.humidity``, carried for reports; the index does not use it."""
    return _field(prefix, "main")["humidity"]


def wind_speed(prefix: str | None = None) -> Column:
    """``wind.speed`` in m/s."""
    return _field(prefix, "wind")["speed"]


def rain_1h(prefix: str | None = None) -> Column:
    """Rain under the exact key ``1h`` of the rain map, as float; null when absent."""
    return F.try_element_at(_field(prefix, "rain"), F.lit("1h")).cast("float")


def rain_default(rain: Column) -> Column:
    """Missing rain is no rain: null or NaN becomes 0 (float)."""
    return F.when(rain.isNull() | F.isnan(rain), F.lit(0.0).cast("float")).otherwise(rain)


def nested_inputs(df: DataFrame, keep: Sequence[str] = (), prefix: str | None = None) -> DataFrame:
    """The scoring inputs read out of the nested fields, unchanged (NaN stays NaN)."""
    return df.select(*keep, temp(prefix).alias("temp"), humidity(prefix).alias("humidity"),
                     wind_speed(prefix).alias("wind_speed"))


def with_rain(df: DataFrame, keep: Sequence[str] = (), prefix: str | None = None,
              default: bool = True) -> DataFrame:
    """``keep`` plus ``rain_1h`` (defaulted to 0 unless ``default`` is false), temp and wind."""
    r = rain_1h(prefix)
    return df.select(*keep, (rain_default(r) if default else r).alias("rain_1h"),
                     temp(prefix).alias("temp"), wind_speed(prefix).alias("wind_speed"))


def score_observations(df: DataFrame, keep: Sequence[str] = (), prefix: str | None = None,
                       extra: Sequence[Column] = ()) -> DataFrame:
    """Score every row: ``keep`` and ``extra`` columns, then every score column.

    ``extra`` columns (for example the station name) are computed before the
    score and carried through it.
    """
    inputs = df.select(*keep, *extra, temp(prefix).alias("_temp"), rain_1h(prefix).alias("_rain"),
                       wind_speed(prefix).alias("_wind"))
    carried = list(keep) + [c for c in inputs.columns if c not in keep and not c.startswith("_")]
    return indices.score(inputs, temp="_temp", rain_1h="_rain", wind_speed="_wind", keep=carried)


def levels(df: DataFrame, keep: Sequence[str] = (), prefix: str | None = None) -> DataFrame:
    """The level feed: ``keep``, the station name unchanged, and the danger level."""
    scored = score_observations(df, keep=keep, prefix=prefix, extra=[_field(prefix, "name").alias("name")])
    return scored.select(*keep, "name", "fwi_level")


def alerts(df: DataFrame, levels_: Sequence[str] = ALERT_LEVELS, level_col: str = "fwi_level") -> DataFrame:
    """Rows whose level is one of ``levels_`` (exact match; null never alerts)."""
    return df.filter(F.col(level_col).isin(list(levels_)))
