"""Observation-feed jobs that SQL does not state: score struct, rain threshold, percentiles, messages."""

from __future__ import annotations

import json
import math
import os
import struct

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import plain_scoring
from firewx.functions import indices
from firewx.plans import observation_jobs


def _observations(base):
    return pq.read_table(os.path.join(base, "observations.parquet")).to_pylist()


def _reading(row):
    rain = row["rain"]
    if isinstance(rain, list):
        rain = dict(rain)
    return plain_scoring.reading({"main": row["main"], "wind": row["wind"], "rain": rain})


def _f32(x):
    return x if x is None or math.isnan(x) else struct.unpack("f", struct.pack("f", x))[0]


def test_score_struct(spark, data_dir):
    got = observation_jobs.score_struct(spark, data_dir).collect()
    want = [plain_scoring.score(*_reading(r)) for r in _observations(data_dir)]
    assert len(got) == len(want)
    assert all(r.fwi_data is not None for r in got)
    got_pairs = sorted((r.obs_id, r.fwi_data.fwi_level or "", repr(r.fwi_data.fwi)) for r in got)
    want_pairs = sorted((r["obs_id"], w["fwi_level"] or "", repr(_f32(w["fwi"])))
                        for r, w in zip(_observations(data_dir), want))
    assert got_pairs == want_pairs


def test_level_is_taken_before_narrowing(spark):
    index = F.lit(11.2).cast("double")
    row = spark.range(1).select(indices.score_struct(index, indices.fwi_level(index)).alias("s")).first().s
    assert row.fwi_level == "Moderate" and row.fwi < 11.2


def _least_rain(temp, wind):
    for k in range(5001):
        if plain_scoring.score(temp, k / 100.0, wind)["fwi_level"] in plain_scoring.ALERTS:
            return k / 100.0
    return None


def test_alert_rain_threshold(spark, small_dir):
    rows = [r for r in _observations(small_dir)
            if (r["main"] or {}).get("temp") is not None and (r["wind"] or {}).get("speed") is not None]
    want = sorted((r["obs_id"], _least_rain(r["main"]["temp"], r["wind"]["speed"]),
                   plain_scoring.score(*_reading(r))["fwi_level"] or "") for r in rows)
    got = sorted((r.obs_id, r.threshold_mm, r.current_level or "")
                 for r in observation_jobs.alert_rain_threshold(spark, small_dir).collect())
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if g != w] == []


def test_fwi_quantiles_within_rank_error(spark, data_dir):
    values = {}
    for r in _observations(data_dir):
        fwi = plain_scoring.score(*_reading(r))["fwi"]
        if r["id"] is not None and fwi is not None and not math.isnan(fwi):
            values.setdefault(r["id"], []).append(fwi)
    got = {r.station_id: r for r in observation_jobs.fwi_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(values)
    for sid, vs in values.items():
        vs = np.sort(np.array(vs))
        n = len(vs)
        assert got[sid].rows == n
        for q, est in ((0.5, got[sid].p50), (0.9, got[sid].p90)):
            # The JVM's exp may differ from Python's in the last bit, so ranks allow for that.
            slack = 1e-12 * abs(est)
            lo = np.searchsorted(vs, est - slack, side="left") + 1
            hi = np.searchsorted(vs, est + slack, side="right")
            assert lo - 1 - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_publish_observations(spark, small_dir):
    msgs = observation_jobs.publish_observations(spark, small_dir).collect()
    assert len(msgs) == len(_observations(small_dir))
    for m in msgs:
        assert m.key is None
        if m.value is not None:
            assert isinstance(json.loads(bytes(m.value).decode("utf-8")), dict)
