"""A plain-Python decoder that states the payload rule directly.

Used only by the tests as an independent check of the Spark decoder: a
payload decodes when it is UTF-8 text of exactly one JSON object (NaN allowed
as a number, JSON white space around it) whose present fields fit the
observation schema.  Anything else is malformed.  Null or empty payloads are
all-null but not malformed.
"""

from __future__ import annotations

import json
import math
import struct

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

INT, FLOAT, STRING = "int", "float", "string"
SCHEMA = {
    "main": {"temp": FLOAT, "humidity": FLOAT, "temp_min": FLOAT, "temp_max": FLOAT,
             "pressure": INT, "sea_level": INT, "grnd_level": INT},
    "visibility": INT,
    "wind": {"speed": FLOAT, "deg": INT, "gust": FLOAT},
    "rain": ("map", FLOAT),
    "clouds": {"all": INT},
    "weather": ("array", {"id": INT, "main": STRING, "description": STRING, "icon": STRING}),
    "coord": {"lon": FLOAT, "lat": FLOAT},
    "dt": INT,
    "sys": {"type": INT, "id": INT, "country": STRING, "sunrise": INT, "sunset": INT},
    "timezone": INT,
    "id": INT,
    "name": STRING,
    "cod": INT,
}


class Malformed(Exception):
    pass


def _f32(x: float) -> float:
    if math.isnan(x) or math.isinf(x):
        return x
    try:
        return struct.unpack("f", struct.pack("f", x))[0]
    except OverflowError:
        return math.copysign(math.inf, x)


def _convert(value, kind):
    if value is None:
        return None
    if kind == INT:
        if isinstance(value, bool) or not isinstance(value, int) or not INT_MIN <= value <= INT_MAX:
            raise Malformed
        return value
    if kind == FLOAT:
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise Malformed
        return _f32(float(value))
    if kind == STRING:
        if not isinstance(value, str):
            raise Malformed
        return value
    if isinstance(kind, dict):
        if not isinstance(value, dict):
            raise Malformed
        return {k: _convert(value.get(k), sub) for k, sub in kind.items()}
    tag, sub = kind
    if tag == "map":
        if not isinstance(value, dict):
            raise Malformed
        return {k: _convert(v, sub) for k, v in value.items()}
    if not isinstance(value, list):
        raise Malformed
    return [_convert(v, sub) for v in value]


def decode(payload: bytes | None):
    """Return ``(malformed, fields)``; ``fields`` maps the 13 names to values."""
    empty = {k: None for k in SCHEMA}
    if payload is None or len(payload) == 0:
        return False, empty
    try:
        text = payload.decode("utf-8")
        obj = json.loads(text)
        if not isinstance(obj, dict):
            raise Malformed
        return False, {k: _convert(obj.get(k), kind) for k, kind in SCHEMA.items()}
    except (UnicodeDecodeError, ValueError, Malformed, RecursionError):
        return True, empty
