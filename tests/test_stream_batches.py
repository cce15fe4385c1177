"""Streaming jobs over several files, micro-batches and runs: nothing is lost or repeated."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from firewx.plans import topic_jobs
from firewx.streaming import jobs, runner, stateful


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _write_parts(topic, base, parts):
    """Adds thirds of a topic, by time, to the folder ``<base>/weather_topic.parquet``, one file each."""
    t = F.unix_micros("timestamp")
    first, second = topic.select(t.alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0)
    thirds = [t < first, (t >= first) & (t < second), t >= second]
    for part in parts:
        topic.where(thirds[part]).coalesce(1).write.mode("append").parquet(f"{base}/weather_topic.parquet")


@pytest.fixture(scope="module")
def topic(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/weather_topic.parquet")


@pytest.fixture(scope="module")
def backwards(topic, tmp_path_factory):
    """The topic as a folder of three files, the latest times first."""
    base = str(tmp_path_factory.mktemp("parts"))
    _write_parts(topic, base, (2, 1, 0))
    return base


def _one_by_one(spark, base):
    return runner.stored_topic(spark, f"{base}/weather_topic.parquet", max_files_per_trigger=1)


def test_a_topic_of_several_files_is_read_whole(spark, topic, backwards, small_dir):
    assert jobs.topic_scan(spark, backwards).exceptAll(topic).count() == 0
    assert jobs.topic_scan(spark, backwards).count() == topic.count()
    cols = ["partition", "offset", "name", "fwi_level"]
    assert _rows(jobs.stream_levels(spark, backwards), cols) == _rows(topic_jobs.level_feed(spark, small_dir), cols)


def test_late_batches_lose_no_alert(spark, backwards, small_dir):
    got = set(_rows(jobs.stream_alerts_deduped(spark, backwards, source=_one_by_one(spark, backwards)), ["partition", "offset"]))
    want = set(_rows(topic_jobs.alerts_deduped(spark, small_dir), ["partition", "offset"]))
    every = set(_rows(topic_jobs.fire_alerts(spark, small_dir), ["partition", "offset"]))
    assert want <= got <= every


def test_a_second_run_goes_on_where_the_first_ended(spark, topic, small_dir, tmp_path):
    base = str(tmp_path / "topic")
    deduped = ["partition", "offset", "fwi_level"]
    event = ["station_id", "dt", "partition", "offset", "fwi_level", "versions"]
    places = lambda name: {"folder": f"{tmp_path}/{name}", "checkpoint": f"{tmp_path}/{name}-checkpoint"}
    for parts in ((0,), (1, 2)):
        _write_parts(topic, base, parts)
        alerts = jobs.stream_alerts_deduped(spark, base, source=_one_by_one(spark, base), **places("alerts"))
        table = jobs.upsert_observations_by_event(spark, base, source=_one_by_one(spark, base), **places("events"))
        hours = jobs.level_counts_by_hour(spark, base, **places("hours"))
    assert _rows(alerts, deduped) == _rows(topic_jobs.alerts_deduped(spark, small_dir), deduped)
    assert _rows(table, event) == _rows(topic_jobs.upserted_by_event(spark, small_dir), event)
    cols = ["window_start", "records"]
    assert _rows(hours.where("fwi_level is not null"), cols) == _rows(jobs.level_counts_by_hour(spark, small_dir), cols)


def test_a_folder_needs_its_checkpoint(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="belong together"):
        jobs.stream_levels(spark, small_dir, folder=str(tmp_path / "levels"))


EPISODE = ["station_id", "start_dt", "end_dt", "records", "peak_level", "closed_by"]


def _episodes(spark, folder, batches, idle_seconds=21_600):
    """Episodes of made-up records: for each micro-batch a list of (station, dt, arrival in seconds, level)."""
    schema = "station_id int, dt int, timestamp timestamp, partition int, offset bigint, fwi_level string"
    for n, batch in enumerate(batches):
        rows = [(s, dt, None if at is None else datetime.fromtimestamp(at, UTC), n, i, level) for i, (s, dt, at, level) in enumerate(batch)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        source = spark.readStream.schema(schema).parquet(f"{folder}/in")
        stateful.run_episodes(source, f"{folder}/out", f"{folder}/checkpoint", idle_seconds)
    return _rows(runner.read_batches(spark, f"{folder}/out/episodes"), EPISODE)


def test_an_episode_closes_in_a_batch_that_alerts_again(spark, tmp_path):
    batches = [[(10, "High"), (20, "Extreme")], [(30, "Low"), (40, "High"), (50, "Low"), (60, "High")], [(70, "High"), (80, "Low")]]
    got = _episodes(spark, tmp_path, [[(1, dt, None, level) for dt, level in batch] for batch in batches])
    assert got == [(1, 10, 20, 2, "Extreme", "level"), (1, 40, 40, 1, "High", "level"), (1, 60, 70, 2, "High", "level")]


def test_late_and_silent_stations_have_their_episodes(spark, tmp_path):
    day = 86_400
    batches = [
        # Station 2 lags five days behind station 1; station 3 falls silent in alert.
        [(1, 9 * day, 100, "Low"), (2, 4 * day, 110, "High"), (3, 9 * day, 120, "Extreme")],
        [(2, 4 * day + 60, 200, "Very-High"), (1, 9 * day + 60, 210, "High")],
        [(2, 4 * day + 120, 1300, "Low"), (1, 9 * day + 30, 1310, "High")],  # observed before what station 1 sent last
        [(3, 9 * day + 500, 1400, "High"), (1, 9 * day + 90, 1410, "Moderate")],
        [(3, 9 * day + 600, 1500, "Low")],
    ]
    assert _episodes(spark, tmp_path, batches, idle_seconds=1000) == [
        (1, 9 * day + 30, 9 * day + 60, 2, "High", "level"),
        (2, 4 * day, 4 * day + 60, 2, "Very-High", "level"),
        (3, 9 * day, 9 * day, 1, "Extreme", "idle"),
        (3, 9 * day + 500, 9 * day + 500, 1, "High", "level")]


def test_streamed_episodes_are_those_of_the_whole_topic(spark, small_dir, topic, tmp_path):
    cols = ["station_id", "start_partition", "start_offset", "start_dt", "end_dt", "records", "peak_level"]
    want = _rows(topic_jobs.alert_episodes(spark, small_dir), cols)
    got = _rows(jobs.stream_alert_episodes(spark, small_dir, idle_seconds=0), cols)
    newest = topic_jobs.decode_observations(spark, small_dir).join(topic, ["partition", "offset"]).where(
        "data.id is not null and data.dt is not null").selectExpr("max_by(data.id, timestamp)").first()[0]
    # Only the station heard last can have an episode that is still open.
    assert set(got) <= set(want) and {e[0] for e in set(want) - set(got)} <= {newest}

    # In three micro-batches by time of arrival, late records may split an episode but none is lost.
    base = str(tmp_path / "topic")
    _write_parts(topic, base, (0, 1, 2))
    parts = jobs.stream_alert_episodes(spark, base, idle_seconds=10 ** 9, source=_one_by_one(spark, base)).collect()
    still_open = sum(e[5] for e in want) - sum(e.records for e in parts)
    assert 0 <= still_open and len({(e.start_partition, e.start_offset) for e in parts}) == len(parts)
    assert len(set(want) & {tuple(e[c] for c in cols) for e in parts}) > 0.8 * len(want)
