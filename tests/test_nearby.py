"""Stations near an alert, compared with all pairs of records."""

import math

import numpy as np
import pytest

from firewx.operators import nearby
from firewx.plans import topic_jobs
from firewx.schema import ALERT_LEVELS

SCHEMA = "partition int, offset long, id int, dt int, lon float, lat float, fwi_level string"


def plain(rows, km=500.0, seconds=10_800):
    """Counts per alert by comparing each with every record."""
    kept = [r for r in rows if None not in (r[2], r[3], r[4], r[5], r[6]) and abs(r[4]) <= 180 and abs(r[5]) <= 90]

    def apart(a, b):
        u, v = [[math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)]
                for x, y in ((math.radians(r[4]), math.radians(r[5])) for r in (a, b))]
        return 2 * 6371 * math.asin(min(1, math.dist(u, v) / 2))

    out = {}
    for a in kept:
        if a[6] in ALERT_LEVELS:
            near = [b for b in kept if b[2] != a[2] and abs(b[3] - a[3]) <= seconds and apart(a, b) <= km]
            out[a[0], a[1]] = (a[2], a[3], a[6], len({b[2] for b in near}), len({b[2] for b in near if b[6] in ALERT_LEVELS}))
    return out


def found(df):
    rows = df.collect()
    out = {(r[0], r[1]): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_equals_all_pairs_on_stored_records(spark, data_dir):
    dec = topic_jobs.decode_observations(spark, data_dir)
    levels = {(r[0], r[1]): r[3] for r in topic_jobs.level_feed(spark, data_dir).collect()}
    rows = [(r[0], r[1], *r[2:], levels[r[0], r[1]]) for r in dec.selectExpr("partition", "offset", "data.id", "data.dt", "data.coord.lon", "data.coord.lat").collect()]
    assert found(topic_jobs.alert_corroboration(spark, data_dir)) == plain(rows)


@pytest.mark.parametrize("seconds", [0, 60, 500])
def test_crowded_places_poles_and_the_date_line(spark, monkeypatch, seconds):
    draw = np.random.default_rng(seconds)
    rows = []
    for i in range(400):
        lon, lat = [(179.5, 10.0), (-179.8, 11.0), (20.0, 89.5), (-150.0, 89.0), (5.0, -89.9), (7.0, 50.0)][draw.integers(6)]
        level = [None, "Low", "High", "Extreme"][draw.integers(4)]
        rows.append((0, i, int(draw.integers(30)), int(draw.integers(-600, 3000)), float(np.float32(lon + draw.normal() / 9)),
                     float(np.float32(min(90, lat + draw.normal() / 2))), level))
    rows += [(1, 0, None, 5, 7.0, 50.0, "High"), (1, 1, 5, None, 7.0, 50.0, "High"), (1, 2, 5, 5, None, 50.0, "High"),
             (1, 3, 5, 5, float("nan"), 50.0, "High"), (1, 4, 5, 5, 190.0, 50.0, "High")]
    monkeypatch.setattr(nearby.near_places, "__defaults__", (3,))
    assert found(nearby.corroboration(spark.createDataFrame(rows, SCHEMA), 300.0, seconds)) == plain(rows, 300.0, seconds)


def test_no_records(spark):
    assert nearby.corroboration(spark.createDataFrame([], SCHEMA)).collect() == []


def _rows_moved(plan) -> int:
    """Rows written to shuffles by a plan that has run."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_moved(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_moved(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_rows_moved(plan.children().apply(i)) for i in range(plan.children().size()))


def test_pairs_of_stations_are_not_shuffled(spark):
    rows = [(0, 100 * i + j, i, 60 * j, 7.0 + i / 100, 50.0, "High") for i in range(100) for j in range(20)]
    counts = nearby.corroboration(spark.createDataFrame(rows, SCHEMA))
    assert {(r.reporting, r.alerting) for r in counts.collect()} == {(99, 99)}
    assert _rows_moved(counts._jdf.queryExecution().executedPlan()) < 10 * len(rows)
