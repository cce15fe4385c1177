"""Per-station sequence jobs (transitions, episodes, sessions) against plain ordered loops."""

from __future__ import annotations

import random

import pandas as pd
import pytest

import brute_force as bf
from firewx.operators import sequences
from firewx.plans import topic_jobs

RANK = {"High": 1, "Very-High": 2, "Extreme": 3}
LEVELS = ["Low", "Moderate", "High", "Very-High", "Extreme"]


def _walk(ordered):
    """Transitions and episodes of one station's ordered ``(partition, offset, dt, level)`` records."""
    transitions, episodes, prev, current = [], [], None, None
    for p, o, dt, level in ordered:
        alert = level in RANK
        if alert and (prev is None or prev not in RANK):
            transitions.append((p, o, dt, level, prev))
            current = [p, o, dt, dt, 0, level]
            episodes.append(current)
        if alert:
            current[3] = dt
            current[4] += 1
            if RANK[level] > RANK[current[5]]:
                current[5] = level
        prev = level
    return transitions, [tuple(e) for e in episodes]


def _sessions(dts, levels, gap):
    out, start, last, n, alerts = [], None, None, 0, 0
    for dt, level in sorted(zip(dts, levels), key=lambda x: x[0]):
        if start is not None and dt - last > gap:
            out.append((start, last, n, alerts))
            start, n, alerts = None, 0, 0
        if start is None:
            start = dt
        last, n, alerts = dt, n + 1, alerts + (level in RANK)
    if start is not None:
        out.append((start, last, n, alerts))
    return out


def _expected(frame):
    trans, eps, sess = [], [], []
    for sid, g in bf.station_sequences(frame):
        leveled = g[g["fwi_level"].notna()]
        t, e = _walk(zip(leveled["partition"], leveled["offset"], leveled["dt"].astype(int), leveled["fwi_level"]))
        trans += [(p, o, sid, dt, lv, pv) for p, o, dt, lv, pv in t]
        eps += [(sid, *x) for x in e]
        sess += [(sid, *x) for x in _sessions(g["dt"].astype(int), g["fwi_level"], 7200)]
    return sorted(trans), sorted(eps), sorted(sess)


@pytest.fixture(scope="module")
def expected():
    return {}


def _want(expected, base):
    if base not in expected:
        expected[base] = _expected(bf.scored_topic(base))
    return expected[base]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_alert_transitions(spark, data_dir, expected):
    want = _want(expected, data_dir)[0]
    got = _rows(topic_jobs.alert_transitions(spark, data_dir),
                ["partition", "offset", "station_id", "dt", "fwi_level", "prev_level"])
    assert got == want and want


def test_alert_episodes(spark, data_dir, expected):
    want = _want(expected, data_dir)[1]
    got = _rows(topic_jobs.alert_episodes(spark, data_dir),
                ["station_id", "start_partition", "start_offset", "start_dt", "end_dt", "records", "peak_level"])
    assert got == want and want


def test_episodes_start_at_transitions(spark, small_dir):
    starts = _rows(topic_jobs.alert_episodes(spark, small_dir), ["start_partition", "start_offset"])
    assert starts == _rows(topic_jobs.alert_transitions(spark, small_dir), ["partition", "offset"])


def test_station_sessions(spark, data_dir, expected):
    want = _want(expected, data_dir)[2]
    got = _rows(topic_jobs.station_sessions(spark, data_dir), ["station_id", "start_dt", "end_dt", "records", "alerts"])
    assert got == want and want


def _synthetic(seed, n=600):
    """Readings made up for the test: two stations, clustered times, repeated dt, empty stretches."""
    rng = random.Random(seed)
    rows, dt = [], 0
    for i in range(n):
        dt += rng.choice([0, 1, 5, 30, 61, 200, 4000, 9000])
        rows.append((rng.choice([1, 2]), dt, pd.Timestamp(1_700_000_000 + i, unit="s").to_pydatetime(), rng.randint(0, 2), i,
                     rng.choice(LEVELS + ["High", "Extreme"])))
    return rows


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600, 10 ** 9])
def test_bucketed_sequences_equal_plain_loops(spark, bucket_seconds):
    rows = _synthetic(bucket_seconds)
    df = spark.createDataFrame(rows, "station_id int, dt int, timestamp timestamp, partition int, offset long, "
                                     "fwi_level string")
    trans, eps, sess = [], [], []
    for sid in (1, 2):
        mine = sorted((r for r in rows if r[0] == sid), key=lambda r: (r[1], r[2], r[3], r[4]))
        t, e = _walk((r[3], r[4], r[1], r[5]) for r in mine)
        trans += [(p, o, sid, dt, lv, pv) for p, o, dt, lv, pv in t]
        eps += [(sid, *x) for x in e]
        sess += [(sid, *x) for x in _sessions([r[1] for r in mine], [r[5] for r in mine], 7200)]
    got_t = _rows(sequences.transitions(df, bucket_seconds=bucket_seconds),
                  ["partition", "offset", "station_id", "dt", "fwi_level", "prev_level"])
    got_e = _rows(sequences.episodes(df, bucket_seconds=bucket_seconds),
                  ["station_id", "start_partition", "start_offset", "start_dt", "end_dt", "records", "peak_level"])
    got_s = _rows(sequences.sessions(df.select("station_id", "dt", "fwi_level"), 7200, bucket_seconds=bucket_seconds),
                  ["station_id", "start_dt", "end_dt", "records", "alerts"])
    assert got_t == sorted(trans)
    assert got_e == sorted(eps)
    assert got_s == sorted(sess)


ORDER = {name: i for i, name in enumerate(LEVELS)}


def test_level_changes(spark, data_dir):
    want = []
    for sid, g in bf.station_sequences(bf.scored_topic(data_dir)):
        g = g[g["fwi_level"].notna()]
        prev = None
        for p, o, dt, lv in zip(g["partition"], g["offset"], g["dt"].astype(int), g["fwi_level"]):
            if prev is not None and lv != prev:
                want.append((p, o, sid, dt, prev, lv, "up" if ORDER[lv] > ORDER[prev] else "down"))
            prev = lv
    got = _rows(topic_jobs.level_changes(spark, data_dir),
                ["partition", "offset", "station_id", "dt", "prev_level", "fwi_level", "direction"])
    assert got == sorted(want) and want
