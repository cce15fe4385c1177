"""The unified observation history, compared with a row-by-row merge of the three sources."""

from __future__ import annotations

import math
import os

import pandas as pd

import brute_force as bf
import plain_scoring
import reference_decoder
from firewx.plans import history_jobs
from test_landing import _first_landing, _text
from test_observation_jobs import _observations, _reading


def plain_history(base):
    """Values, score and sources per station and time, by going through all entries one by one."""
    found = []
    for r in bf.scored_topic(base).itertuples():
        if not pd.isna(r.id) and not pd.isna(r.dt):
            found.append((r.id, r.dt, (pd.Timestamp(r.timestamp), 2, "", r.partition, r.offset), "topic", r.name, (r.temp, r.rain_1h, r.wind_speed), r.fwi_level))
    for r in _first_landing(base).itertuples():
        fields = reference_decoder.decode(_text(r.line_no, r.line).encode())[1] if _text(r.line_no, r.line).strip() else {}
        if fields.get("id") is not None and fields.get("dt") is not None:
            values = plain_scoring.reading(fields)
            found.append((fields["id"], fields["dt"], (pd.Timestamp(r.landed_at), 1, r.file_name, r.line_no, 0), "files",
                          fields["name"], values, plain_scoring.score(*values)["fwi_level"]))
    for r in _observations(base):
        if r["id"] is not None and r["dt"] is not None:
            values = _reading(r)
            found.append((r["id"], r["dt"], (pd.Timestamp(r["ingested_at"]), 0, "", r["batch_id"], r["obs_id"]), "feed",
                          r["name"], values, plain_scoring.score(*values)["fwi_level"]))
    best, held = {}, {}
    for station, dt, order, source, name, values, level in found:
        order = (order[0].tz_localize(None), *order[1:], *[(x is not None, math.inf if x != x else x) for x in (name, *values)])
        key = int(station), int(dt)
        held.setdefault(key, set()).add(source)
        if key not in best or order > best[key][0]:
            best[key] = order, source, name, values, level if isinstance(level, str) else None
    return {k: (source, name, *map(shown, values), level, *(s in held[k] for s in history_jobs.SOURCES))
            for k, (_, source, name, values, level) in best.items()}


def shown(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else round(float(x), 3)


def rows(df):
    out = {(r.station_id, r.dt): (r.source, r.name, shown(r.temp), shown(r.rain_1h), shown(r.wind_speed), r.fwi_level,
                                  r.in_topic, r.in_files, r.in_feed) for r in df.collect()}
    assert len(out) == df.count()
    return out


def test_history_equals_a_row_by_row_merge_and_a_rerun_writes_nothing(spark, data_dir, tmp_path):
    folder = str(tmp_path / "history")
    first = rows(history_jobs.unified_observation_history(spark, data_dir, folder))
    assert first == plain_history(data_dir)
    before = sorted(os.listdir(folder))
    assert rows(history_jobs.unified_observation_history(spark, data_dir, folder)) == first
    assert sorted(os.listdir(folder)) == before
