"""The live danger board per country, compared with a count over every station's latest record."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from firewx.operators import registry
from firewx.plans import tables
from firewx.schema import ALERT_LEVELS
from firewx.streaming import board, runner

ORDER = ["Low", "Moderate", "High", "Very-High", "Extreme"]


def plain_board(spark, base):
    countries = {r.station_id: r.country for r in registry.current(tables.stations(spark, base)).collect()}
    rec = bf.scored_topic(base)
    rec = rec[rec["id"].notna() & rec["dt"].notna()].sort_values(["timestamp", "partition", "offset"])
    out = {}
    for station, group in rec.groupby("id"):
        last = group[group["dt"] == group["dt"].max()].iloc[0]
        level = last["fwi_level"] if isinstance(last["fwi_level"], str) else None
        row = out.setdefault(countries.get(int(station)), [0, 0, 0, None, 0])
        row[0] += 1
        row[1] += level in ALERT_LEVELS
        row[2] += level is None
        row[3] = max((x for x in (row[3], level) if x), key=ORDER.index, default=None)
        row[4] = max(row[4], int(last["dt"]))
    return {k: tuple(v) for k, v in out.items()}


def found(df):
    return {r.country: (r.stations, r.alerting, r.unscored, r.worst_level, r.latest_dt) for r in df.collect()}


@pytest.fixture(scope="module")
def shuffled(spark, small_dir, tmp_path_factory):
    """The topic dealt over five files without regard to time, so that late records arrive in every micro-batch."""
    base = str(tmp_path_factory.mktemp("dealt"))
    topic = tables.topic(spark, small_dir)
    topic.repartition(5, F.hash("partition", "offset")).write.parquet(f"{base}/weather_topic.parquet")
    tables.stations(spark, small_dir).write.parquet(f"{base}/stations.parquet")
    return base


def test_one_micro_batch(spark, data_dir):
    assert found(board.stream_country_board(spark, data_dir)) == plain_board(spark, data_dir)


def test_many_micro_batches_a_stop_and_a_restart(spark, small_dir, shuffled, tmp_path):
    source = lambda: runner.stored_topic(spark, f"{shuffled}/weather_topic.parquet", max_files_per_trigger=1)
    places = {"folder": str(tmp_path / "board"), "checkpoint": str(tmp_path / "checkpoint")}
    board.stream_country_board(spark, shuffled, source().where("partition = 0"), **places)
    # The second run starts anew: another selection is another stream.
    places = {"folder": str(tmp_path / "board2"), "checkpoint": str(tmp_path / "checkpoint2")}
    want = plain_board(spark, small_dir)
    assert found(board.stream_country_board(spark, shuffled, source(), sink="json", **places)) == want
    assert found(board.stream_country_board(spark, shuffled, source(), **places)) == want
    shown = spark.read.json(f"{places['folder']}/board/batch_id=4")
    assert {r.country: r.stations for r in shown.collect() if r["country"]} == {k: v[0] for k, v in want.items() if k}
