"""The topic decoded and scored row by row in plain Python, for the tests' expected results."""

from __future__ import annotations

import math
import os
from functools import lru_cache

import pandas as pd
import pyarrow.parquet as pq

import plain_scoring
import reference_decoder


@lru_cache(maxsize=None)
def scored_topic(base: str) -> pd.DataFrame:
    """One row per topic record: envelope, malformed flag, id, dt, name, inputs and every score value."""
    topic = pq.read_table(os.path.join(base, "weather_topic.parquet")).to_pandas()
    rows = []
    for rec in topic.itertuples(index=False):
        malformed, fields = reference_decoder.decode(rec.value)
        temp, rain, wind = plain_scoring.reading(fields)
        s = plain_scoring.score(temp, rain, wind)
        rows.append({"partition": rec.partition, "offset": rec.offset, "timestamp": rec.timestamp,
                     "value": rec.value, "malformed": malformed, "id": fields["id"], "dt": fields["dt"],
                     "name": fields["name"], "temp": temp, "rain_1h": rain, "wind_speed": wind, **s})
    return pd.DataFrame(rows)


def is_alert(level) -> bool:
    return level in plain_scoring.ALERTS


def utc_day(dt):
    return pd.Timestamp(int(dt) // 86400 * 86400, unit="s").date()


def usable_fwi(x) -> bool:
    return x is not None and not (isinstance(x, float) and math.isnan(x))


def station_sequences(frame: pd.DataFrame):
    """Per station (records with id, dt and level), its records in order."""
    rec = frame[frame["id"].notna() & frame["dt"].notna()].copy()
    rec = rec.sort_values(["id", "dt", "timestamp", "partition", "offset"])
    for sid, group in rec.groupby("id", sort=True):
        yield int(sid), group
