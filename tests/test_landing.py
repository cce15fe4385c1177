"""Landed JSON-lines files: quarantine and ingest, as a table and as a file stream."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import reference_decoder
from firewx.plans import landing_jobs
from firewx.streaming import jobs

BOM = "﻿"


def _first_landing(base):
    lines = pq.read_table(os.path.join(base, "landed_lines.parquet")).to_pandas()
    lines = lines.sort_values(["file_name", "line_no", "landed_at", "line"])
    return lines.drop_duplicates(["file_name", "line_no"], keep="first")


def _text(line_no, line):
    return line[1:] if line_no == 1 and line.startswith(BOM) else line


def test_quarantine_bad_lines(spark, data_dir):
    want = []
    for r in _first_landing(data_dir).itertuples():
        text = _text(r.line_no, r.line)
        if not text.strip(" \t\r\n"):
            continue
        if reference_decoder.decode(text.encode("utf-8"))[0]:
            want.append((r.file_name, r.line_no, r.line))
    got = sorted((r.file_name, r.line_no, r.line) for r in landing_jobs.quarantine_bad_lines(spark, data_dir).collect())
    assert got == sorted(want) and want


def test_ingest_lists_every_non_blank_line(spark, data_dir):
    want = {}
    for r in _first_landing(data_dir).itertuples():
        text = _text(r.line_no, r.line)
        if text.strip(" \t\r\n"):
            malformed, fields = reference_decoder.decode(text.encode("utf-8"))
            want[(r.file_name, r.line_no)] = (malformed, fields["id"], fields["dt"])
    got = {(r.file_name, r.line_no): (r.malformed, r.id, r.dt)
           for r in landing_jobs.ingest_landed_files(spark, data_dir).collect()}
    assert got == want


# Files made up for the test: a byte-order mark, a header, a blank line, a
# carriage return, an object broken over two lines and a hot reading.
FILES = {
    "a.jsonl": BOM + '{"id": 1, "dt": 1780000000, "name": "One", "main": {"temp": 45.0}, "wind": {"speed": 9.0}}\n'
               "# header\n\n"
               '{"id": 2, "dt": 1780000060, "name": "Two", "main": {"temp": 5.0}}\r\n',
    "b.jsonl": '{"id": 3, "dt": 1780000120,\n"name": "Three"}\n'
               '  {"id": 4, "dt": 1780000180, "name": "Four", "main": {"temp": 40}, "wind": {"speed": 12}}\n',
}


def _write_files(folder):
    os.makedirs(folder)
    for name, body in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)


def _as_table(spark, folder):
    rows = []
    for name, body in FILES.items():
        for i, line in enumerate(body.split("\n"), start=1):
            rows.append((f"file:{os.path.join(folder, name)}", i, line))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn(
        "landed_at", F.current_timestamp())


def test_file_stream_ingest_equals_table_form(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _write_files(folder)
    got = jobs.ingest_landed_files(spark, os.path.join(folder, "*.jsonl"), folder=str(tmp_path / "out"),
                                   checkpoint=str(tmp_path / "checkpoint"))
    table = landing_jobs.ingest(_as_table(spark, folder))
    want = sorted((r.file_name, r.line_no, r.malformed, r.id) for r in table.collect())
    assert sorted((r.file_name, r.line_no, r.malformed, r.id) for r in got.collect()) == want
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted((os.path.basename(r.file_name), r.line_no) for r in quarantined.collect()) == \
        [("a.jsonl", 2), ("b.jsonl", 1), ("b.jsonl", 2)]


def test_file_stream_alerts(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _write_files(folder)
    got = jobs.file_stream_alerts(spark, os.path.join(folder, "*.jsonl"))
    want = landing_jobs.line_alerts(_as_table(spark, folder))
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.name, r.fwi_level) for r in got.collect())
    assert rows == sorted((os.path.basename(r.file_name), r.line_no, r.name, r.fwi_level) for r in want.collect())
