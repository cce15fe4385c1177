"""The payload decoder against a plain-Python statement of the decoding rule."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

import reference_decoder
from firewx.plans import observation_jobs, topic_jobs
from firewx.sources import codec


def _plain(value):
    """Spark rows and Python values to comparable plain values (NaN as a marker)."""
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _decode_all(spark, payloads):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("value", T.BinaryType())])
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], schema)
    out = codec.decode_records(df, keep=["n"]).orderBy("n").collect()
    return [(r.malformed, None if r.data is None else _plain(r.data)) for r in out]


def _expected(payload):
    malformed, fields = reference_decoder.decode(payload)
    present = payload is not None and len(payload) > 0
    return malformed, (_plain(fields) if present and not malformed else None)


# Payloads made up for the test: one of each kind of damage the topic sees.
HAND_MADE = [
    None,
    b"",
    b"null",
    b"[1, 2]",
    b"plain text",
    b'{"main": {"temp": 21.5}',
    b"{'main': {'temp': 1}}",
    b"\xff\xfe{}",
    b'{"main": {"temp": "hot"}, "id": 1}',
    b'{"main": {"temp": "21.5"}, "id": 1}',
    b'{"main": {"pressure": 1013.5}, "id": 1}',
    b'{"dt": 99999999999, "id": 1}',
    b'{"rain": {"1h": "wet"}}',
    b'{"rain": {"1h": null}, "id": 7}',
    b'{"rain": {}, "id": 7}',
    b'{"rain": {"3h": 1.5}, "id": 7}',
    b'{"main": {"temp": NaN}, "wind": {"speed": NaN}, "id": 3}',
    b'{"main": {"temp": "NaN"}, "id": 3}',
    b'{"name": 12, "id": 3}',
    b'{"name": "  Caf\xc3\xa9 ", "id": 3, "extra": {"a": [1, 2]}}',
    b'{"id": 3, "cod": 200, "main": {"temp": 450}}',
    b'  {"id": 5}  \n',
    b'{"id": 5} {"id": 6}',
    b'{"id": 5} trailing',
    b'{"id": 5}]}',
    b'{"id": 5},',
    b'{"weather": [{"id": 800, "main": "Clear", "description": "' + b"x" * 5000 + b'", "icon": "01d"}]}',
    b'{"weather": [{"id": 800, "main": 5}]}',
    b'{"weather": null, "rain": null, "main": null}',
    b'{"id": true}',
]


def test_hand_made_payloads(spark):
    got = _decode_all(spark, HAND_MADE)
    want = [_expected(p) for p in HAND_MADE]
    for payload, g, w in zip(HAND_MADE, got, want):
        assert g == w, payload


def test_every_stored_payload(spark, data_dir):
    topic = spark.read.parquet(os.path.join(data_dir, "weather_topic.parquet"))
    rows = topic.select("partition", "offset", "value").collect()
    got = _decode_all(spark, [r.value for r in rows])
    mismatches = [(r.partition, r.offset) for r, g in zip(rows, got) if g != _expected(r.value)]
    assert mismatches == []
    assert any(g[0] for g in got), "the tables hold malformed payloads"


def test_a_quarantine_is_kept_where_it_is_wanted(spark, small_dir, tmp_path):
    folder = str(tmp_path / "quarantine")
    rows = topic_jobs.quarantine_bad_payloads(spark, small_dir, folder).count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        topic_jobs.quarantine_bad_payloads(spark, small_dir, folder)
    assert spark.read.parquet(folder).count() == rows > 0


def test_malformed_flag_and_quarantine(spark, data_dir):
    flags = topic_jobs.decode_malformed(spark, data_dir)
    quarantine = topic_jobs.quarantine_bad_payloads(spark, data_dir)
    topic = spark.read.parquet(os.path.join(data_dir, "weather_topic.parquet"))
    assert flags.count() == topic.count()
    bad = {(r.partition, r.offset) for r in flags.filter("malformed").collect()}
    assert bad == {(r.partition, r.offset) for r in quarantine.collect()}
    want = {(r.partition, r.offset) for r in topic.collect() if reference_decoder.decode(r.value)[0]}
    assert bad == want


def test_expand_struct_has_thirteen_columns(spark, small_dir):
    cols = topic_jobs.expand_struct(spark, small_dir).columns
    assert cols[:2] == ["partition", "offset"] and len(cols) == 15


@pytest.mark.parametrize("kind", ["stored", "hand_made"])
def test_encode_decode_round_trip(spark, data_dir, kind):
    if kind == "stored":
        stored = spark.read.parquet(os.path.join(data_dir, "observations.parquet"))
        assert observation_jobs.encode_roundtrip(spark, data_dir).count() == stored.count()
        # obs_id may repeat with different content, so rows are told apart by position.
        obs = stored.select(F.monotonically_increasing_id().alias("obs_id"), *codec.OBSERVATION_FIELDS)
        obs = obs.cache()
        enc = codec.encode_json(obs, codec.observation_struct(obs), keep=["obs_id"])
        original = {r.obs_id: _plain(r.asDict(recursive=True)) for r in obs.collect()}
    else:
        payloads = [p for p in HAND_MADE if not _expected(p)[0] and p]
        obs = codec.decode_records(spark.createDataFrame([(i, p) for i, p in enumerate(payloads)],
                                                         "obs_id int, value binary"), keep=["obs_id"])
        obs = codec.expand(obs.drop("malformed"), "data", keep=["obs_id"])
        enc = codec.encode_json(obs, codec.observation_struct(obs), keep=["obs_id"])
        original = {r.obs_id: _plain(r.asDict(recursive=True)) for r in obs.collect()}
    back = codec.decode_records(enc.select("obs_id", F.col("json").cast("binary").alias("value")), keep=["obs_id"])
    for r in back.collect():
        want = {k: v for k, v in original[r.obs_id].items() if k != "obs_id"}
        if all(v is None for v in want.values()):
            continue
        assert not r.malformed
        assert _plain(r.data) == want, r.obs_id
