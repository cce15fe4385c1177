"""The standard daily index and the danger map, compared with plain Python over the decoded records."""

from __future__ import annotations

import datetime
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute_force as bf
import plain_scoring
import reference_decoder
from firewx.functions import standard_codes
from firewx.operators import danger_grid
from firewx.plans import danger_jobs


def test_published_days():
    # The first days of the published worked example: temperature, humidity, wind, rain, then the six values.
    days = [((17, 42, 25, 0), (87.7, 8.5, 19.0, 10.9, 8.5, 10.1)), ((20, 21, 25, 2.4), (86.2, 10.4, 23.6, 8.8, 10.4, 9.3))]
    codes = standard_codes.FIRST_CODES
    for reading, want in days:
        got = standard_codes.day(codes, 4, *reading)
        assert got == pytest.approx(want, abs=0.051)
        codes = got[:3]


def test_codes_stay_in_range_for_extreme_weather():
    for codes in ((0.0, 0.0, 0.0), (101.0, 900.0, 1500.0), (50.0, 40.0, 1.0)):
        for temp in (-50, 0, 60):
            for humidity in (0, 5, 100):
                for wind in (0, 40, 1e30):
                    for rain in (0, 0.6, 3, 1e6):
                        got = standard_codes.day(codes, 7, temp, humidity, wind, rain)
                        assert all(x >= 0 for x in got) and got[0] <= 101


def _records(base):
    topic = pq.read_table(os.path.join(base, "weather_topic.parquet")).to_pandas()
    for r in topic.itertuples():
        fields = reference_decoder.decode(r.value)[1]
        if fields["id"] is not None and fields["dt"] is not None:
            yield (r.timestamp, r.partition, r.offset), fields


def _number(x):
    return x is not None and math.isfinite(x)


def plain_days(base):
    last = {}
    for arrival, f in _records(base):
        key = f["id"], f["dt"]
        if key not in last or arrival > last[key][0]:
            last[key] = arrival, f
    stations = defaultdict(list)
    for (station, dt), (_, f) in last.items():
        main, wind, rain = f["main"] or {}, f["wind"] or {}, plain_scoring.reading(f)[1]
        stations[station].append((dt, dt + (f["timezone"] or 0), main.get("temp"), main.get("humidity"), wind.get("speed"), rain))
    out = {}
    for station, rows in stations.items():
        noon = {}
        for dt, local, temp, humidity, wind, _ in rows:
            if all(map(_number, (temp, humidity, wind))) and -50 <= temp <= 60 and 0 <= humidity <= 100 and wind >= 0:
                at = (abs(local % 86400 - 43200), dt, temp, humidity, wind)
                noon[local // 86400] = min(noon.get(local // 86400, at), at)
        codes = standard_codes.FIRST_CODES
        for day, (_, dt, temp, humidity, wind) in sorted(noon.items()):
            hours = [max([r[5] for r in rows if dt - 3600 * (k + 1) < r[0] <= dt - 3600 * k and _number(r[5]) and r[5] > 0], default=0)
                     for k in range(24)]
            date = datetime.date(1970, 1, 1) + datetime.timedelta(days=day)
            out[station, date] = standard_codes.day(codes, date.month, temp, humidity, wind * 3.6, sum(hours))
            codes = out[station, date][:3]
    return out


def test_standard_daily_fwi(spark, data_dir):
    want = plain_days(data_dir)
    rows = danger_jobs.standard_daily_fwi(spark, data_dir).collect()
    got = {(r.station_id, r.day): tuple(r)[2:8] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys() and want
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-6)
    assert all(r.fwi_level == plain_scoring.level(r.fwi) for r in rows)


def plain_map(peaks, km, degrees):
    """Every peak against every cell."""
    def unit(lon, lat):
        x, y = math.radians(lon), math.radians(lat)
        return math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)

    centres = [((i + 0.5) * degrees - 180, (j + 0.5) * degrees - 90) for i in range(round(360 / degrees)) for j in range(round(180 / degrees))]
    units = {c: unit(*c) for c in centres}
    cells = defaultdict(list)
    for day, lon, lat, fwi in peaks:
        here = unit(lon, lat)
        for centre, there in units.items():
            d = 2 * 6371 * math.asin(min(1, math.dist(here, there) / 2))
            if d <= km:
                cells[day, *centre].append((fwi, max(d, 1) ** -2))
    return {k: (len(v), sum(f * w for f, w in v) / sum(w for _, w in v)) for k, v in cells.items()}


def _check_map(df, want):
    rows = df.collect()
    got = {(r.day, r.lon, r.lat): (r.stations, r.fwi) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys() and want
    for key, (stations, fwi) in want.items():
        assert got[key][0] == stations and got[key][1] == pytest.approx(fwi, rel=1e-9)
    assert all(r.fwi_level == plain_scoring.level(r.fwi) for r in rows)


def test_danger_map(spark, data_dir):
    scores = {(r.partition, r.offset): r.fwi for r in bf.scored_topic(data_dir).itertuples()}
    best = {}
    for (time, partition, offset), f in _records(data_dir):
        fwi, place = scores[partition, offset], f["coord"] or {}
        lon, lat = place.get("lon"), place.get("lat")
        if _number(fwi) and _number(lon) and _number(lat) and abs(lon) <= 180 and abs(lat) <= 90:
            key, row = (f["id"], bf.utc_day(f["dt"])), (-fwi, f["dt"], time, partition, offset, lon, lat)
            best[key] = min(best.get(key, row), row)
    peaks = [(day, r[5], r[6], -r[0]) for (_, day), r in best.items()]
    _check_map(danger_jobs.danger_map(spark, data_dir, degrees=5.0), plain_map(peaks, 500, 5))


@pytest.mark.parametrize("km, degrees", [(300.0, 1.0), (2500.0, 4.0), (30000.0, 20.0)])
def test_map_at_the_poles_and_the_date_line(spark, km, degrees):
    places = [(179.9, 10.0), (-180.0, -3.0), (180.0, 3.0), (20.0, 89.9), (5.0, -90.0), (0.0, 90.0), (-60.5, 77.5), (7.0, 50.0)]
    rows = [(0, i, None, i, 5, lon, lat, float(i)) for i, (lon, lat) in enumerate(places)]
    rows += [(1, 0, None, None, 5, 7.0, 50.0, 1.0), (1, 1, None, 9, 5, 190.0, 50.0, 1.0), (1, 2, None, 9, 5, 7.0, 50.0, float("nan")),
             (1, 3, None, 9, 5, 7.0, None, 1.0), (1, 4, None, 9, None, 7.0, 50.0, 1.0)]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, id int, dt int, lon double, lat double, fwi double")
    _check_map(danger_grid.danger_map(df, km, degrees), plain_map([(bf.utc_day(5), *p, float(i)) for i, p in enumerate(places)], km, degrees))


def test_cells_have_to_fill_the_globe(spark):
    with pytest.raises(ValueError, match="fill the globe"):
        danger_grid.danger_map(spark.range(1), degrees=7.0)
