"""Jobs over JSON-lines files dropped into a landing folder.

A landed line is decoded by the same payload rule as a topic record.  The
batch jobs read the table of landed lines (``file_name, line_no, line,
landed_at``); :mod:`firewx.streaming.landing` builds the same table from the
files themselves as a file stream and feeds it through these functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.operators import scoring
from firewx.plans import tables
from firewx.schema import ALERT_LEVELS
from firewx.sources import codec

_BOM = "﻿"
_BLANK = " \t\r\n"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: a file landed twice under one name counts once.

    The first landing wins.  An aggregation keyed by file and line number,
    combined map-side.
    """
    v = F.struct("landed_at", "line")
    g = lines.groupBy("file_name", "line_no").agg(F.min(v).alias("_v"))
    return g.select("file_name", "line_no", F.col("_v.line").alias("line"), F.col("_v.landed_at").alias("landed_at"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and a byte-order mark before a file's first line; ``text`` is what gets decoded."""
    line = F.col("line")
    text = F.when((F.col("line_no") == 1) & line.startswith(_BOM), F.expr("substring(line, 2)")).otherwise(line)
    staged = lines.withColumn("text", text)
    return staged.filter(F.length(F.btrim(F.col("text"), F.lit(_BLANK))) > 0)


def decode_lines(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no", "line", "landed_at")) -> DataFrame:
    """Clean lines decoded: ``keep`` plus ``malformed`` and the observation struct ``data``."""
    cleaned = clean_lines(lines)
    return codec.decode_records(cleaned.select(*keep, "text"), value_col="text", keep=list(keep))


def ingest(lines: DataFrame) -> DataFrame:
    """Decoded landed lines: file, line number, flag and the 13 observation fields."""
    dec = decode_lines(lines, keep=["file_name", "line_no"])
    return codec.expand(dec, "data", keep=["file_name", "line_no", "malformed"])


def quarantine(lines: DataFrame) -> DataFrame:
    """Landed lines that do not decode, with their text unchanged."""
    dec = decode_lines(lines)
    return dec.filter(F.col("malformed")).select("file_name", "line_no", "line", "landed_at")


def line_alerts(lines: DataFrame, alert_levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Fire alerts of decoded landed lines: ``file_name, line_no, name, fwi_level``."""
    dec = decode_lines(lines, keep=["file_name", "line_no"]).filter(~F.col("malformed"))
    scored = scoring.score_observations(dec, keep=["file_name", "line_no"], prefix="data",
                                        extra=[F.col("data.name").alias("name")])
    return scoring.alerts(scored.select("file_name", "line_no", "name", "fwi_level"), alert_levels)


def ingest_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Every non-blank landed line, decoded or flagged malformed, with a few decoded fields."""
    dec = ingest(distinct_lines(tables.landed_lines(spark, base)))
    return dec.select("file_name", "line_no", "malformed", "id", "name", "dt", F.col("main.temp").alias("temp"))


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every landed line that cannot be decoded, for the quarantine table."""
    return quarantine(distinct_lines(tables.landed_lines(spark, base)))


def file_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Fire alerts raised by the landed lines (batch form of the file-stream alert feed)."""
    return line_alerts(distinct_lines(tables.landed_lines(spark, base)))
