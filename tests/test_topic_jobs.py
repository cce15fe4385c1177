"""Batch jobs over the topic against row-by-row Python results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute_force as bf
import plain_scoring
from firewx.operators import audit
from firewx.plans import topic_jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_level_feed_and_fire_alerts(spark, data_dir):
    frame = bf.scored_topic(data_dir)
    levels = {(r.partition, r.offset): r.fwi_level for r in topic_jobs.level_feed(spark, data_dir).collect()}
    assert levels == {(r.partition, r.offset): r.fwi_level for r in frame.itertuples()}
    got = _rows(topic_jobs.fire_alerts(spark, data_dir), ["partition", "offset", "name", "fwi_level"])
    want = sorted((r.partition, r.offset, r.name, r.fwi_level) for r in frame.itertuples()
                  if bf.is_alert(r.fwi_level))
    assert got == want and want


def test_station_daily_peak(spark, data_dir):
    frame = bf.scored_topic(data_dir)
    groups = defaultdict(list)
    for r in frame.itertuples():
        if r.id is not None and not pd.isna(r.id) and r.dt is not None and not pd.isna(r.dt) \
                and bf.usable_fwi(r.fwi):
            groups[(int(r.id), bf.utc_day(r.dt))].append(r.fwi)
    got = {(r.station_id, r.day): r for r in topic_jobs.station_daily_peak(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].records == len(values)
        assert _close(got[k].max_fwi, max(values))
        assert got[k].peak_level == plain_scoring.level(max(values))


def _alerts(frame):
    return [r for r in frame.itertuples() if bf.is_alert(r.fwi_level)]


def test_top_alert_stations(spark, data_dir):
    counts = Counter(int(r.id) for r in _alerts(bf.scored_topic(data_dir)) if not pd.isna(r.id))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = topic_jobs.top_alert_stations(spark, data_dir).orderBy("rank").collect()
    assert [(r.rank, r.station_id, r.alerts) for r in got] == [(i + 1, s, n) for i, (s, n) in enumerate(want)]


def test_alerts_by_station_day(spark, data_dir):
    want = defaultdict(Counter)
    for r in _alerts(bf.scored_topic(data_dir)):
        if not pd.isna(r.id) and not pd.isna(r.dt):
            want[(int(r.id), bf.utc_day(r.dt))][r.fwi_level] += 1
    got = {(r.station_id, r.day): (r.alerts, r.high, r.very_high, r.extreme)
           for r in topic_jobs.alerts_by_station_day(spark, data_dir).collect()}
    assert got == {k: (sum(c.values()), c["High"], c["Very-High"], c["Extreme"]) for k, c in want.items()}


def test_alert_stations_approx_is_close_to_exact(spark, data_dir):
    want = defaultdict(set)
    for r in _alerts(bf.scored_topic(data_dir)):
        if not pd.isna(r.id) and not pd.isna(r.dt):
            want[bf.utc_day(r.dt)].add(int(r.id))
    got = {r.day: r.stations for r in topic_jobs.alert_stations_approx(spark, data_dir).collect()}
    assert set(got) == set(want)
    for day, ids in want.items():
        assert abs(got[day] - len(ids)) <= max(1, 0.05 * len(ids))


def test_arrival_lag(spark, data_dir):
    frame = bf.scored_topic(data_dir)
    want = sorted((r.partition, r.offset, int(r.dt),
                   int(pd.Timestamp(r.timestamp).timestamp() // 1) - int(r.dt))
                  for r in frame.itertuples() if not pd.isna(r.dt))
    assert _rows(topic_jobs.arrival_lag(spark, data_dir), ["partition", "offset", "dt", "lag_s"]) == want


def test_offset_report_fails_on_gaps(spark):
    # Offsets made up for the test: partition 0 complete, partition 1 with a gap and a repeat.
    topic = spark.createDataFrame([(0, 0), (0, 1), (0, 2), (1, 0), (1, 2), (1, 2)], "partition int, offset long")
    report = audit.offset_report(topic)
    rows = {r.partition: (r.records, r.distinct, r.missing, r.repeats) for r in report.collect()}
    assert rows == {0: (3, 3, 0, 0), 1: (3, 2, 1, 1)}
    with pytest.raises(audit.IncompleteTopic):
        audit.require_complete(report)
    audit.require_complete(report.filter("partition = 0"))


def test_payload_field_audit(spark, data_dir):
    import json

    payloads, nulls = Counter(), Counter()
    for v in bf.scored_topic(data_dir)["value"]:
        if v is None:
            continue
        try:
            pairs = json.loads(bytes(v).decode("utf-8"), object_pairs_hook=lambda kv: ("obj", kv))
        except (UnicodeDecodeError, ValueError):
            continue
        if not (isinstance(pairs, tuple) and pairs and pairs[0] == "obj"):
            continue
        last = dict(pairs[1])
        for k, val in last.items():
            payloads[k] += 1
            nulls[k] += val is None
    got = {r.field: (r.payloads, r.nulls, r.known) for r in topic_jobs.payload_field_audit(spark, data_dir).collect()}
    known = set(reference_decoder_fields())
    assert got == {k: (payloads[k], nulls[k], k in known) for k in payloads}


def reference_decoder_fields():
    import reference_decoder

    return reference_decoder.SCHEMA.keys()


def test_publish_alerts_messages(spark, small_dir):
    import json

    msgs = topic_jobs.publish_alerts(spark, small_dir).collect()
    alerts = {(r.partition, r.offset): (r.name, r.fwi_level) for r in topic_jobs.fire_alerts(spark, small_dir).collect()}
    assert len(msgs) == len(alerts)
    for m in msgs:
        assert m.key is None
        body = json.loads(bytes(m.value).decode("utf-8"))
        assert (body["name"], body["fwi_level"]) == alerts[(m.partition, m.offset)]


def test_field_audit_keeps_a_payload_with_half_a_surrogate_pair(spark):
    # A made-up payload: its first field name is no valid text.
    topic = spark.createDataFrame([(bytearray(b'{"\\ud800": 1, "id": null}'),)], "value binary")
    got = {r.field: (r.payloads, r.nulls, r.known) for r in audit.field_audit(topic).collect()}
    assert got == {"?": (1, 0, False), "id": (1, 1, True)}
