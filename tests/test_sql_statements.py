"""Each job that SQL can state returns the same rows as its SQL statement in DuckDB."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from duck_tables import duck
from firewx import sql
from firewx.plans import observation_jobs, registry_jobs, topic_jobs

JOBS = {
    "nested_inputs": observation_jobs.nested_inputs,
    "rain_lookup": observation_jobs.rain_lookup,
    "rain_default": observation_jobs.rain_default,
    "wind_kmh": observation_jobs.wind_kmh,
    "effective_rain": observation_jobs.effective_rain,
    "ffmc": observation_jobs.ffmc,
    "dmc": observation_jobs.dmc,
    "dc": observation_jobs.dc,
    "isi": observation_jobs.isi,
    "bui": observation_jobs.bui,
    "fwi": observation_jobs.fwi,
    "fwi_level": observation_jobs.fwi_level,
    "score_observations": observation_jobs.score_observations,
    "danger_levels": observation_jobs.danger_levels,
    "station_registry_current": registry_jobs.station_registry_current,
    "station_registry_history": registry_jobs.station_registry_history,
    "offset_completeness": topic_jobs.offset_completeness,
    "dedupe_redelivered": topic_jobs.dedupe_redelivered,
}

KEYS = {
    "station_registry_current": ["station_id"],
    "station_registry_history": ["station_id", "valid_from"],
    "offset_completeness": ["partition"],
    "dedupe_redelivered": ["partition", "offset"],
}


def _utc(df: pd.DataFrame) -> pd.DataFrame:
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str]) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    got = _utc(got).sort_values(key).reset_index(drop=True)
    want = _utc(want).sort_values(key).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            x = pd.to_numeric(a).astype(float).to_numpy()
            y = pd.to_numeric(b).astype(float).to_numpy()
            assert np.isclose(x, y, rtol=1e-9, atol=1e-12, equal_nan=True).all(), c
        else:
            same = (a.astype(object) == b.astype(object)) | (a.isna() & b.isna())
            assert same.all(), (c, got[~same].head(), want[~same].head())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, name):
    got = JOBS[name](spark, data_dir).toPandas()
    want = duck(data_dir).sql(sql.STATEMENTS[name]).df()
    assert_same_rows(got, want, KEYS.get(name, ["obs_id"]))


def test_feed_dedupe_picks_a_first_written_copy(spark, data_dir):
    """Copies tied on (ingested_at, batch_id) may differ; the row returned must be one of them."""
    got = observation_jobs.feed_dedupe(spark, data_dir).toPandas()
    con = duck(data_dir)
    want = con.sql(sql.STATEMENTS["feed_dedupe"]).df()
    assert sorted(got["obs_id"]) == sorted(want["obs_id"])
    con.register("got", got)
    missing = con.sql("""
        SELECT g.obs_id FROM got g
        WHERE NOT EXISTS (
            SELECT 1 FROM observations o
            WHERE o.obs_id = g.obs_id AND o.batch_id = g.batch_id
              AND o.id IS NOT DISTINCT FROM g.id AND o.name IS NOT DISTINCT FROM g.name
              AND o.dt IS NOT DISTINCT FROM g.dt
              AND o.ingested_at = (SELECT min(ingested_at) FROM observations x WHERE x.obs_id = g.obs_id)
              AND o.batch_id = (SELECT min(batch_id) FROM observations x
                                WHERE x.obs_id = g.obs_id AND x.ingested_at = o.ingested_at))
    """).fetchall()
    assert missing == []


def test_every_statement_names_a_tested_job():
    assert set(sql.STATEMENTS) == set(JOBS) | {"feed_dedupe"}
