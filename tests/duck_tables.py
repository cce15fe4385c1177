"""The stored tables as views of a DuckDB connection."""

from __future__ import annotations

import os

import duckdb

TABLES = ["weather_topic", "observations", "landed_lines", "stations"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables as views under their own names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con
