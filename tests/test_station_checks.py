"""Silent stations and suspect readings against plain Python over the decoded records."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import median

from firewx.plans import registry_jobs, station_checks, tables, topic_jobs


def _records(spark, base):
    return topic_jobs.scored_readings(tables.topic(spark, base)).collect()


def test_station_staleness(spark, data_dir):
    last, end = {}, 0
    for r in _records(spark, data_dir):
        if r.dt is not None:
            end = max(end, r.dt)
            if r.id is not None:
                last[r.id] = max(last.get(r.id, r.dt), r.dt)
    names = {r.station_id: r.name for r in registry_jobs.station_registry_current(spark, data_dir).collect() if r.station_id is not None}
    for limit in (3600, 86400):
        want = {(s, names.get(s), last.get(s), end - last[s] if s in last else None)
                for s in last.keys() | names.keys() if s not in last or end - last[s] > limit}
        got = [tuple(r) for r in station_checks.station_staleness(spark, data_dir, limit).collect()]
        assert len(got) == len(want) and set(got) == want


def test_suspect_readings(spark, data_dir):
    rows = [r for r in _records(spark, data_dir) if r.id is not None and r.temp is not None]
    temps = defaultdict(list)
    for r in rows:
        if not math.isnan(r.temp):
            temps[r.id].append(r.temp)
    middle = {s: median(t) for s, t in temps.items()}
    spread = {s: median(abs(x - middle[s]) for x in t) for s, t in temps.items()}
    want = {(r.partition, r.offset): (middle.get(r.id), spread.get(r.id), r.fwi_level) for r in rows
            if math.isnan(r.temp) or abs(r.temp - middle[r.id]) > 10 * spread[r.id]}
    got = station_checks.suspect_readings(spark, data_dir).collect()
    assert {(r.partition, r.offset): (r.median_temp, r.spread, r.fwi_level) for r in got} == want
    assert want
