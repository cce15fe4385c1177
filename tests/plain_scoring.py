"""The fire-weather index written out in plain Python, one reading at a time.

An independent statement of the scoring rule for the tests: double
arithmetic, missing or NaN rain as no rain, NaN never "above" a limit, a
zero denominator giving None.
"""

from __future__ import annotations

import math

LEVELS = [("Low", 11.2), ("Moderate", 21.3), ("High", 38.0), ("Very-High", 50.0)]
ALERTS = {"High", "Very-High", "Extreme"}


def _nan(x):
    return x is not None and math.isnan(x)


def _exp(x):
    if x is None:
        return None
    try:
        return math.exp(x)
    except OverflowError:
        return math.inf


def _excess(r, t):
    return r - t if r > t else 0.0


def score(temp, rain_1h, wind_speed):
    """``dict`` of every score value for one reading (None where undefined)."""
    r = 0.0 if rain_1h is None or _nan(rain_1h) else float(rain_1h)
    x05, x15, x28 = _excess(r, 0.5), _excess(r, 1.5), _excess(r, 2.8)
    out = {"x05": x05, "x15": x15, "x28": x28}
    w = None if wind_speed is None else 3.6 * float(wind_speed)
    if temp is None:
        out.update(ffmc=None, dmc=None, dc=None, isi=None, bui=None, fwi=None, fwi_level=None)
        return out
    t = float(temp)
    m = (85.0 - 91.0) * 0.000034 * _exp(0.000246 * t) + 10.0 * 0.0006 * (1.0 - _exp(-0.0012 * r * x05))
    ffmc = 91.9 * (_exp((m - 15.0) / (10.0 * (m + 10.0))) - _exp(-0.0003 * (t + 20.0)))
    dmc = (0.155 * ffmc - 43.27 if ffmc <= 33.0 else 0.305 * ffmc - 15.87) + 100.0 * x15
    dc = (0.27 * dmc - 2.0 if dmc <= 0.4 * dmc else 0.9 * dmc - 1.5) + x28 * 0.27
    if w is None:
        isi = None
    elif w > 0.0 and not math.isnan(w):
        isi = 0.0000613 * _exp(0.208 * ffmc * (1.0 - _exp(-0.5 * w)))
    else:
        isi = 0.0
    e = _exp(-0.0322 * dmc)
    if dc <= 0.4 * dmc:
        bui = (1.0 - 0.0322) * dc
    elif 1.0 - e == 0.0:
        bui = None
    else:
        bui = (1.0 - e) * (0.4 * dmc) + (1.0 - (1.0 - 0.0322) * e) * (dc - 0.4 * dmc) / (1.0 - e)
    if isi is None or bui is None:
        fwi = None
    elif bui <= 80.0:
        den = isi + 0.1 * bui
        fwi = None if den == 0.0 else 0.8 * isi * bui / den
    else:
        fwi = 2.0 * isi + 0.1 * bui
    out.update(ffmc=ffmc, dmc=dmc, dc=dc, isi=isi, bui=bui, fwi=fwi, fwi_level=level(fwi))
    return out


def level(fwi):
    if fwi is None:
        return None
    for name, upper in LEVELS:
        if fwi < upper:
            return name
    return "Extreme"


def reading(fields: dict):
    """``(temp, rain_1h, wind_speed)`` of decoded observation fields."""
    main = fields.get("main") or {}
    wind = fields.get("wind") or {}
    rain = fields.get("rain") or {}
    return main.get("temp"), rain.get("1h"), wind.get("speed")
