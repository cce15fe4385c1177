"""Registry versions and the as-of enrichment of alerts against plain lookups."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd
import pyarrow.parquet as pq

import brute_force as bf
from firewx.operators import registry
from firewx.plans import registry_jobs, tables, topic_jobs


def _versions(base):
    """Per station: sorted (updated_at, row) with ties resolved by smallest name, then country (nulls last)."""
    st = pq.read_table(os.path.join(base, "stations.parquet")).to_pandas()
    best = {}
    for r in st.itertuples(index=False):
        key = (int(r.station_id), pd.Timestamp(r.updated_at).tz_localize(None) if pd.Timestamp(r.updated_at).tzinfo is None
               else pd.Timestamp(r.updated_at).tz_convert("UTC").tz_localize(None))
        rank = (r.name, r.country is None, r.country or "")
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    per = defaultdict(list)
    for (sid, at), (_, r) in best.items():
        per[sid].append((at, r))
    return {sid: sorted(v, key=lambda x: x[0]) for sid, v in per.items()}


def _as_of(versions, sid, dt):
    found = None
    for at, r in versions.get(sid, []):
        if at <= pd.Timestamp(int(dt), unit="s"):
            found = r
    return found


def _same(a, b):
    """Equal values; pandas reads a null float as NaN, so both count as missing."""
    if isinstance(a, float) or isinstance(b, float):
        missing_a = a is None or math.isnan(a)
        missing_b = b is None or math.isnan(b)
        return (missing_a and missing_b) or (not missing_a and not missing_b and math.isclose(a, b))
    return a == b


def test_alerts_with_station(spark, data_dir):
    versions = _versions(data_dir)
    frame = bf.scored_topic(data_dir)
    got = {(r.partition, r.offset): r for r in topic_jobs.alerts_with_station(spark, data_dir).collect()}
    alerts = [r for r in frame.itertuples() if bf.is_alert(r.fwi_level)]
    assert len(got) == len(alerts)
    for a in alerts:
        g = got[(a.partition, a.offset)]
        v = None if pd.isna(a.id) or pd.isna(a.dt) else _as_of(versions, int(a.id), a.dt)
        want = (None, None, None, None) if v is None else (v.name, v.country, v.lon, v.lat)
        assert all(_same(x, y) for x, y in zip((g.station_name, g.country, g.lon, g.lat), want)), (a, g)


def test_country_daily_alerts(spark, data_dir):
    versions = _versions(data_dir)
    alerts, stations = Counter(), defaultdict(set)
    for a in bf.scored_topic(data_dir).itertuples():
        if not bf.is_alert(a.fwi_level) or pd.isna(a.dt):
            continue
        v = None if pd.isna(a.id) else _as_of(versions, int(a.id), a.dt)
        key = (None if v is None else v.country, bf.utc_day(a.dt))
        alerts[key] += 1
        if not pd.isna(a.id):
            stations[key].add(int(a.id))
    got = {(r.country, r.day): (r.alerts, r.stations) for r in topic_jobs.country_daily_alerts(spark, data_dir).collect()}
    assert got == {k: (n, len(stations[k])) for k, n in alerts.items()}


def test_history_laws(spark, data_dir):
    hist = registry_jobs.station_registry_history(spark, data_dir).toPandas()
    for _, g in hist.sort_values(["station_id", "valid_from"]).groupby("station_id"):
        assert list(g["valid_to"].iloc[:-1]) == list(g["valid_from"].iloc[1:])
        assert g["is_current"].tolist() == [False] * (len(g) - 1) + [True]
    current = registry_jobs.station_registry_current(spark, data_dir).toPandas()
    now = hist[hist["is_current"]]
    assert sorted(zip(now["station_id"], now["valid_from"])) == sorted(zip(current["station_id"], current["updated_at"]))


def test_history_rewrite_is_idempotent(spark, small_dir, tmp_path):
    runs = [registry_jobs.station_registry_history(spark, small_dir, str(tmp_path / "history")).collect() for _ in range(2)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    assert len(runs[0]) == registry.history(tables.stations(spark, small_dir)).count()


def plain_conflicts(reports, stations):
    """Reports compared one by one with the version in effect."""
    def plain(name):
        return unicodedata.normalize("NFC", name.strip(" ").lower())

    versions = {}
    for s in sorted(set(stations), key=lambda s: (s.name, s.country is None, s.country or ""), reverse=True):
        versions.setdefault(s.station_id, {})[s.updated_at] = s
    out = {}
    for r in reports:
        if r.id is None or r.dt is None:
            continue
        at = datetime.fromtimestamp(r.dt, timezone.utc).replace(tzinfo=None)
        start = max((t for t in versions.get(r.id, {}) if t <= at), default=None)
        row = out.setdefault((r.id, start), [0, 0, 0, 0])
        row[0] += 1
        if start is not None:
            s = versions[r.id][start]
            differs = lambda a, b: a is not None and b is not None and a != b
            row[1] += differs(r.lon, s.lon) or differs(r.lat, s.lat)
            row[2] += r.name is not None and s.name is not None and plain(r.name) != plain(s.name)
            row[3] += differs(r.country, s.country)
    return {k: tuple(v) for k, v in out.items() if k[1] is None or any(v[1:])}


def keyed(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({r[:2] for r in rows})
    return {r[:2]: r[2:] for r in rows}


def test_conflicts_on_stored_records(spark, data_dir):
    reports = topic_jobs.decode_observations(spark, data_dir).selectExpr(
        "data.id", "data.dt", "data.name", "data.sys.country", "data.coord.lon", "data.coord.lat").collect()
    want = plain_conflicts(reports, tables.stations(spark, data_dir).collect())
    assert want and keyed(topic_jobs.registry_conflicts(spark, data_dir)) == want


def test_names_differ_only_beyond_spaces_case_and_accents(spark):
    # Made-up station names; the second and third are the first with a composed and a decomposed accent.
    reports = spark.createDataFrame(
        [(1, 100, n, None, 1.0, 2.0) for n in (" kéln ", "KÉLN", "kéln", "keln", None, "ké‍ln")] + [(2, 5, "x", "DE", 0.0, 0.0), (1, 5, "x", "DE", 0.0, 0.0)],
        "id int, dt int, name string, country string, lon float, lat float")
    start = datetime(1970, 1, 1, 0, 1)
    stations = spark.createDataFrame([(1, "Kéln", "DE", 1.0, None, 0, 0, start)],
                                     "station_id long, name string, country string, lon float, lat float, timezone int, elevation_m int, updated_at timestamp")
    assert keyed(registry.conflicts(reports, stations)) == {(1, start): (6, 0, 2, 0), (2, None): (1, 0, 0, 0), (1, None): (1, 0, 0, 0)}
