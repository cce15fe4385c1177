"""The published Canadian Fire Weather Index System, one station and day at a time.

The equations and their numbers are those of Van Wagner and Pickett, "Equations and FORTRAN program
for the Canadian Forest Fire Weather Index System" (1985).  Three moisture codes carry over from day to day;
the spread, buildup and fire weather indices follow from them.  Temperature is in °C, relative humidity in
percent, wind in km/h and rain in mm over the 24 hours before noon.
"""

from __future__ import annotations

from math import exp, expm1, log, sqrt

#: Fine fuel moisture, duff moisture and drought code of a station without a day before.
FIRST_CODES = (85.0, 6.0, 15.0)
#: Effective day lengths of the duff moisture code, January to December, northern hemisphere.
DAY_LENGTH = (6.5, 7.5, 9.0, 12.8, 13.9, 13.9, 12.4, 10.9, 9.4, 8.0, 7.0, 6.0)
#: Day-length adjustments of the drought code, January to December, northern hemisphere.
DRYING = (-1.6, -1.6, -1.6, 0.9, 3.8, 5.8, 6.4, 5.0, 2.4, 0.4, -1.6, -1.6)


def _fuel_moisture(code: float) -> float:
    return 147.2 * (101.0 - code) / (59.5 + code)


def fine_fuel(before: float, temp: float, humidity: float, wind: float, rain: float) -> float:
    """Fine fuel moisture code: litter, which dries or wets towards a balance with the air within hours."""
    m = _fuel_moisture(before)
    if rain > 0.5:
        fallen = rain - 0.5
        soaked = m + 42.5 * fallen * exp(-100.0 / (251.0 - m)) * -expm1(-6.93 / fallen)
        if m > 150.0:
            soaked += 0.0015 * (m - 150.0) ** 2 * sqrt(fallen)
        m = min(soaked, 250.0)
    air = 0.18 * (21.1 - temp) * (1.0 - exp(-0.115 * humidity))
    damp = exp((humidity - 100.0) / 10.0)
    driest = 0.942 * humidity ** 0.679 + 11.0 * damp + air
    wettest = 0.618 * humidity ** 0.753 + 10.0 * damp + air

    def left(share: float) -> float:
        """What a day leaves of the distance to the balance."""
        rate = 0.424 * (1.0 - share ** 1.7) + 0.0694 * sqrt(wind) * (1.0 - share ** 8)
        return 10.0 ** (-rate * 0.581 * exp(0.0365 * temp))

    if m > driest:
        m = driest + (m - driest) * left(humidity / 100.0)
    elif m < wettest:
        m = wettest - (wettest - m) * left(1.0 - humidity / 100.0)
    return min(59.5 * (250.0 - m) / (147.2 + m), 101.0)


def duff_moisture(before: float, temp: float, humidity: float, rain: float, month: int) -> float:
    """Duff moisture code: loose organic layers, which dry over days."""
    code = before
    if rain > 1.5:
        if before <= 33.0:
            slope = 100.0 / (0.5 + 0.3 * before)
        elif before <= 65.0:
            slope = 14.0 - 1.3 * log(before)
        else:
            slope = 6.2 * log(before) - 17.2
        fallen = 0.92 * rain - 1.27
        soaked = 20.0 + exp(5.6348 - before / 43.43) + 1000.0 * fallen / (48.77 + slope * fallen)
        code = max(244.72 - 43.43 * log(soaked - 20.0), 0.0)
    return code + 100.0 * 1.894e-6 * (max(temp, -1.1) + 1.1) * (100.0 - humidity) * DAY_LENGTH[month - 1]


def drought(before: float, temp: float, rain: float, month: int) -> float:
    """Drought code: deep organic layers, which dry over weeks."""
    code = before
    if rain > 2.8:
        stored = 800.0 * exp(-before / 400.0) + 3.937 * (0.83 * rain - 1.27)
        code = max(400.0 * log(800.0 / stored), 0.0)
    return code + 0.5 * max(0.36 * (max(temp, -2.8) + 2.8) + DRYING[month - 1], 0.0)


def spread(fine: float, wind: float) -> float:
    """Initial spread index."""
    m = _fuel_moisture(fine)
    # An absurd wind gives an absurd index, not an overflow.
    return 0.208 * exp(min(0.05039 * wind, 700.0)) * 91.9 * exp(-0.1386 * m) * (1.0 + m ** 5.31 / 4.93e7)


def buildup(duff: float, dry: float) -> float:
    """Buildup index, never below 0."""
    if duff <= 0.4 * dry:
        return 0.8 * duff * dry / (duff + 0.4 * dry) if dry > 0.0 else 0.0
    return max(duff - (1.0 - 0.8 * dry / (duff + 0.4 * dry)) * (0.92 + (0.0114 * duff) ** 1.7), 0.0)


def fire_weather(spread_index: float, buildup_index: float) -> float:
    """Fire weather index."""
    if buildup_index <= 80.0:
        fuel = 0.626 * buildup_index ** 0.809 + 2.0
    else:
        fuel = 1000.0 / (25.0 + 108.64 * exp(-0.023 * buildup_index))
    b = 0.1 * spread_index * fuel
    return exp(2.72 * (0.434 * log(b)) ** 0.647) if b > 1.0 else b


def day(codes: tuple[float, float, float], month: int, temp: float, humidity: float, wind: float,
        rain: float) -> tuple[float, float, float, float, float, float]:
    """The codes and indices of a day after one with ``codes``: fine fuel, duff, drought, spread, buildup, fire weather."""
    fine = fine_fuel(codes[0], temp, humidity, wind, rain)
    duff = duff_moisture(codes[1], temp, humidity, rain, month)
    dry = drought(codes[2], temp, rain, month)
    isi, bui = spread(fine, wind), buildup(duff, dry)
    return fine, duff, dry, isi, bui, fire_weather(isi, bui)
