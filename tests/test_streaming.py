"""Streaming jobs replaying the stored topic equal the batch jobs over the same records."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from firewx.plans import topic_jobs
from firewx.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _keys(df):
    return sorted((r.partition, r.offset) for r in df.select("partition", "offset").collect())


@pytest.fixture(scope="module")
def base(small_dir):
    return small_dir


def test_topic_scan_delivers_every_record(spark, base):
    got = jobs.topic_scan(spark, base)
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    want = spark.read.parquet(f"{base}/weather_topic.parquet")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_observations_equal_batch(spark, base):
    got = jobs.stream_observations(spark, base)
    want = topic_jobs.expand_struct(spark, base)
    assert got.columns == want.columns
    assert got.count() == want.count()
    # Maps cannot take part in set operations; compare them as sorted entry arrays.
    def comparable(df):
        return df.withColumn("rain", F.array_sort(F.map_entries("rain")))
    assert comparable(got).exceptAll(comparable(want)).count() == 0


def test_stream_levels_and_alerts_equal_batch(spark, base):
    cols = ["partition", "offset", "name", "fwi_level"]
    assert _rows(jobs.stream_levels(spark, base), cols) == _rows(topic_jobs.level_feed(spark, base), cols)
    assert _rows(jobs.stream_alerts(spark, base), cols) == _rows(topic_jobs.fire_alerts(spark, base), cols)


def test_fanout_writes_each_feed_once(spark, base):
    got = jobs.stream_fanout(spark, base)
    by_feed = {f: sorted((r.partition, r.offset) for r in got.filter(got.feed == f).collect())
               for f in ("observations", "levels", "alerts")}
    everything = _keys(spark.read.parquet(f"{base}/weather_topic.parquet"))
    assert by_feed["observations"] == everything
    assert by_feed["levels"] == everything
    assert by_feed["alerts"] == _keys(topic_jobs.fire_alerts(spark, base))


def test_deduped_alerts_equal_batch(spark, base):
    cols = ["partition", "offset", "name", "fwi_level"]
    got = _rows(jobs.stream_alerts_deduped(spark, base), cols)
    assert got == _rows(topic_jobs.alerts_deduped(spark, base), cols)
    # Plain rule: drop an alert when the same bytes arrived at most 600 s before it.
    frame = bf.scored_topic(base).sort_values(["timestamp", "partition", "offset"])
    last, want = {}, []
    for r in frame.itertuples():
        ts = pd.Timestamp(r.timestamp)
        prev = last.get(r.value) if r.value is not None else None
        if r.value is not None:
            last[r.value] = ts
        if prev is not None and (ts - prev).total_seconds() <= 600:
            continue
        if bf.is_alert(r.fwi_level):
            want.append((r.partition, r.offset, r.name, r.fwi_level))
    assert got == sorted(want)


def test_upsert_by_event_equals_batch(spark, base):
    cols = ["station_id", "dt", "partition", "offset", "fwi_level", "versions"]
    assert _rows(jobs.upsert_observations_by_event(spark, base), cols) == \
        _rows(topic_jobs.upserted_by_event(spark, base), cols)


def test_latest_level_per_station(spark, base):
    frame = bf.scored_topic(base)
    frame = frame[frame["id"].notna() & frame["dt"].notna()]
    want = []
    for sid, g in frame.groupby("id"):
        g = g.assign(ts=g["timestamp"].map(pd.Timestamp))
        g = g.sort_values(["dt", "ts", "partition", "offset"], ascending=[False, True, True, True])
        top = g.iloc[0]
        want.append((int(sid), int(top["dt"]), int(top["partition"]), int(top["offset"]), top["fwi_level"]))
    got = _rows(jobs.latest_level_per_station(spark, base), ["station_id", "dt", "partition", "offset", "fwi_level"])
    assert got == sorted(want)


def _alert_events(base):
    return [(int(r.id), int(r.dt)) for r in bf.scored_topic(base).itertuples()
            if bf.is_alert(r.fwi_level) and not pd.isna(r.id) and not pd.isna(r.dt)]


def test_sliding_alert_counts(spark, base):
    want = Counter()
    for sid, dt in _alert_events(base):
        first = (dt - 3600) // 900 * 900 + 900
        for start in range(first, dt + 1, 900):
            want[(sid, pd.Timestamp(start, unit="s"))] += 1
    got = {(r.station_id, pd.Timestamp(r.window_start)): r.alerts
           for r in jobs.sliding_alert_counts(spark, base).collect()}
    assert got == dict(want)


def test_watermarked_counts_are_those_of_the_closed_hours(spark, base):
    events = _alert_events(base)
    # The whole topic is one micro-batch here, so no alert is late; hours end two hours before the latest alert.
    closed = max(dt for _, dt in events) - 7200
    want = Counter((sid, dt // 3600 * 3600) for sid, dt in events if dt // 3600 * 3600 + 3600 <= closed)
    rows = jobs.watermarked_alert_counts(spark, base).collect()
    got = {(r.station_id, int(pd.Timestamp(r.window_start).timestamp())): r.alerts for r in rows}
    assert got == dict(want) and len(rows) == len(got) and want
    assert all((r.window_end - r.window_start).total_seconds() == 3600 for r in rows)


def test_level_counts_by_hour(spark, base):
    frame = bf.scored_topic(base)
    want = Counter((pd.Timestamp(int(r.dt) // 3600 * 3600, unit="s"), r.fwi_level) for r in frame.itertuples()
                   if not pd.isna(r.dt) and r.fwi_level is not None)
    got = {(pd.Timestamp(r.window_start), r.fwi_level): r.records
           for r in jobs.level_counts_by_hour(spark, base).collect()}
    assert got == dict(want)


def test_stream_alert_episodes_close_runs_of_alerts(spark, base):
    got = jobs.stream_alert_episodes(spark, base).collect()
    assert got
    alerts = {(r.partition, r.offset) for r in topic_jobs.fire_alerts(spark, base).collect()}
    for e in got:
        assert (e.start_partition, e.start_offset) in alerts
        assert e.records >= 1 and e.start_dt <= e.end_dt
        assert e.peak_level in ("High", "Very-High", "Extreme")
