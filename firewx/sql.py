"""SQL statements stating what some jobs return, over the stored tables as views.

Each statement reads the tables under their own names (``observations``,
``stations``, ``weather_topic``) and returns the same rows and columns as
the job of the same name, so any SQL engine holding the tables can check a
job's output.  The statements live as ``.sql`` files beside the jobs, one per
computation; jobs that return a subset of a computation's columns select
from it.  Jobs whose result depends on the payload decoder, on streaming or
on an approximation have no statement.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("firewx.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _subset(source: str, columns: str) -> str:
    return f"SELECT {columns}\nFROM (\n{_read(source)}\n) AS computed"


def statements() -> dict[str, str]:
    """Query name to SQL text."""
    scores = "observation_scores"
    inputs = "observation_inputs"
    return {
        "nested_inputs": _subset(inputs, "obs_id, temp, humidity, wind_speed"),
        "rain_lookup": _subset(inputs, "obs_id, rain_1h"),
        "rain_default": _subset(inputs, "obs_id, rain_1h_or_zero AS rain_1h, temp, wind_speed"),
        "wind_kmh": _subset(scores, "obs_id, wind_kmh"),
        "effective_rain": _subset(scores, "obs_id, x05, x15, x28"),
        "ffmc": _subset(scores, "obs_id, ffmc"),
        "dmc": _subset(scores, "obs_id, dmc"),
        "dc": _subset(scores, "obs_id, dc"),
        "isi": _subset(scores, "obs_id, isi"),
        "bui": _subset(scores, "obs_id, bui"),
        "fwi": _subset(scores, "obs_id, fwi"),
        "fwi_level": _subset(scores, "obs_id, fwi, fwi_level"),
        "score_observations": _subset(scores, "obs_id, ffmc, dmc, dc, isi, bui, fwi, fwi_level"),
        "danger_levels": _subset(scores, "obs_id, name, fwi_level"),
        "feed_dedupe": _read("feed_first_copies"),
        "station_registry_current": _read("station_current_versions"),
        "station_registry_history": _read("station_validity_intervals"),
        "offset_completeness": _read("partition_offset_report"),
        "dedupe_redelivered": _read("payload_first_arrivals"),
    }


STATEMENTS: dict[str, str] = statements()
