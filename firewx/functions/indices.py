"""Fire-weather sub-indices, index and danger level as Spark column expressions.

Inputs are the decoded readings: ``T`` = ``main.temp`` (degrees C),
``r`` = one-hour rain (mm) and ``v`` = ``wind.speed`` (m/s).  All arithmetic
is in double and nothing is clamped, so the moisture codes can be negative.

* ``w``     = 3.6 v                                   (wind in km/h)
* ``x(t)``  = r - t if r > t else 0                   (rain excess over t)
* ``m``     = -6 * 0.000034 * exp(0.000246 T) + 10 * 0.0006 * (1 - exp(-0.0012 r x(0.5)))
* ``ffmc``  = 91.9 (exp((m - 15) / (10 (m + 10))) - exp(-0.0003 (T + 20)))
* ``dmc``   = (0.155 ffmc - 43.27 if ffmc <= 33 else 0.305 ffmc - 15.87) + 100 x(1.5)
* ``dc``    = (0.27 dmc - 2 if dmc <= 0.4 dmc else 0.9 dmc - 1.5) + 0.27 x(2.8)
* ``isi``   = 0.0000613 exp(0.208 ffmc (1 - exp(-0.5 w))) if w > 0 else 0
* ``bui``   = 0.9678 dc if dc <= 0.4 dmc, else
  (1 - e) 0.4 dmc + (1 - 0.9678 e)(dc - 0.4 dmc) / (1 - e) with e = exp(-0.0322 dmc)
* ``fwi``   = 0.8 isi bui / (isi + 0.1 bui) if bui <= 80 else 2 isi + 0.1 bui

Null and NaN follow the scoring rules of the alert feed: a null temperature or
wind leaves the values that depend on it null; a NaN wind is "not above
zero", so the spread index is 0; a NaN temperature runs through every step as
NaN and is classified ``Extreme``; a zero denominator gives null, never
infinity or an error (plain ``/`` would fail the job in ANSI mode).

Each function returns a plain :class:`~pyspark.sql.Column`; :func:`score`
stages them as named columns (see there for why).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewx.schema import LEVEL_BANDS

# Constants of the index formulas, as the scoring definition states them.
FFMC_START = 85.0          # fixed previous-day fine fuel moisture code
FFMC_K2 = 0.0006
FFMC_K3 = 0.0012
FFMC_K4 = 0.000246
FFMC_K5 = 0.000034
FFMC_B = 0.0003
DMC_SWITCH = 33.0
ISI_K1 = 0.208
ISI_K2 = 0.0000613
BUI_K1 = 0.0322
FWI_SWITCH = 80.0
#: Rain thresholds (mm) of the fine fuel, duff and drought codes.
RAIN_THRESHOLDS = (0.5, 1.5, 2.8)
#: Wind conversion factor, m/s to km/h.
MS_TO_KMH = 3.6


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _gt(x: Column, limit: float) -> Column:
    """``x > limit`` with NaN counted as not greater (Spark orders NaN above all)."""
    return (x > F.lit(limit)) & ~F.isnan(x)


def wind_kmh(speed_ms: Column | str) -> Column:
    """Wind speed in km/h from m/s, computed in double after widening."""
    return _d(speed_ms) * F.lit(MS_TO_KMH)


def rain_or_zero(rain_1h: Column | str) -> Column:
    """One-hour rain with null and NaN taken as no rain, as double."""
    r = _d(rain_1h)
    return F.when(r.isNull() | F.isnan(r), F.lit(0.0)).otherwise(r)


def rain_excess(rain: Column | str, threshold: float) -> Column:
    """``x(threshold)``: the rain above a threshold, 0 at or below it."""
    r = _d(rain)
    return F.when(_gt(r, threshold), r - F.lit(threshold)).when(r.isNotNull(), F.lit(0.0))


def ffmc(temp: Column | str, rain: Column | str) -> Column:
    """Fine fuel moisture code from temperature and rain (humidity plays no part)."""
    t = _d(temp)
    r = _d(rain)
    x05 = rain_excess(r, RAIN_THRESHOLDS[0])
    m = ((F.lit(FFMC_START) - F.lit(91.0)) * F.lit(FFMC_K5) * F.exp(F.lit(FFMC_K4) * t)
         + F.lit(10.0) * F.lit(FFMC_K2) * (F.lit(1.0) - F.exp(-F.lit(FFMC_K3) * r * x05)))
    return F.lit(91.9) * (F.exp((m - F.lit(15.0)) / (F.lit(10.0) * (m + F.lit(10.0))))
                          - F.exp(-F.lit(FFMC_B) * (t + F.lit(20.0))))


def dmc(ffmc_value: Column | str, rain: Column | str) -> Column:
    """Duff moisture code from the fine fuel code and rain."""
    f = _d(ffmc_value)
    base = F.when(f <= F.lit(DMC_SWITCH), F.lit(0.155) * f - F.lit(43.27)) \
        .otherwise(F.lit(0.305) * f - F.lit(15.87))
    return base + F.lit(100.0) * rain_excess(rain, RAIN_THRESHOLDS[1])


def dc(dmc_value: Column | str, rain: Column | str) -> Column:
    """Drought code from the duff moisture code and rain.

    The switch compares the duff code with 0.4 times itself, which for finite
    values means ``dmc <= 0``.
    """
    d = _d(dmc_value)
    base = F.when(d <= F.lit(0.4) * d, F.lit(0.27) * d - F.lit(2.0)) \
        .otherwise(F.lit(0.9) * d - F.lit(1.5))
    return base + rain_excess(rain, RAIN_THRESHOLDS[2]) * F.lit(0.27)


def isi(wind_kmh_value: Column | str, ffmc_value: Column | str) -> Column:
    """Initial spread index from wind (km/h) and the fine fuel code.

    Null wind or fuel code gives null; a wind that is not above zero (NaN
    included) gives 0.
    """
    w = _d(wind_kmh_value)
    f = _d(ffmc_value)
    spread = F.lit(ISI_K2) * F.exp(F.lit(ISI_K1) * f * (F.lit(1.0) - F.exp(F.lit(-0.5) * w)))
    return F.when(w.isNull() | f.isNull(), F.lit(None).cast("double")) \
        .when(_gt(w, 0.0), spread).otherwise(F.lit(0.0))


def bui(dmc_value: Column | str, dc_value: Column | str) -> Column:
    """Buildup index from the duff moisture and drought codes; a zero denominator gives null."""
    d = _d(dmc_value)
    c = _d(dc_value)
    e = F.exp(-F.lit(BUI_K1) * d)
    part = F.lit(0.4) * d
    curved = ((F.lit(1.0) - e) * part
              + F.try_divide((F.lit(1.0) - (F.lit(1.0) - F.lit(BUI_K1)) * e) * (c - part),
                             F.lit(1.0) - e))
    return F.when(c <= part, (F.lit(1.0) - F.lit(BUI_K1)) * c).otherwise(curved)


def fwi(isi_value: Column | str, bui_value: Column | str) -> Column:
    """Fire weather index from the spread and buildup indices; a zero denominator gives null."""
    i = _d(isi_value)
    b = _d(bui_value)
    low = F.try_divide(F.lit(0.8) * i * b, i + F.lit(0.1) * b)
    return F.when(b <= F.lit(FWI_SWITCH), low).otherwise(F.lit(2.0) * i + F.lit(0.1) * b)


def fwi_level(fwi_value: Column | str) -> Column:
    """Danger level of a fire weather index, classified in double.

    Null gives null (never a level); NaN and everything from 50 up are
    ``Extreme``.
    """
    x = _d(fwi_value)
    out = F.when(x.isNull(), F.lit(None).cast("string"))
    for name, upper in LEVEL_BANDS:
        if upper is None:
            return out.otherwise(F.lit(name))
        out = out.when(x < F.lit(upper), F.lit(name))
    return out


#: Columns added by :func:`score`, in order.
SCORE_COLUMNS = ["wind_kmh", "x05", "x15", "x28", "ffmc", "dmc", "dc", "isi", "bui", "fwi", "fwi_level"]


def score(df: DataFrame, temp: str = "temp", rain_1h: str = "rain_1h",
          wind_speed: str = "wind_speed", keep: list[str] | None = None) -> DataFrame:
    """Append every score column to a table or stream of readings.

    ``rain_1h`` is taken as 0 when null or NaN.  Each value is staged as its own
    named column: the formulas reuse earlier values several times, and nesting
    them into one expression would copy each reused value into every place
    that reads it.

    The result passes through a one-row generator (``inline`` of a one-element
    array).  Catalyst never moves a filter on generator output below the
    generator, so a filter on ``fwi_level`` (the alert filter, or a user's own)
    is evaluated on the computed column instead of being rewritten into a
    predicate that repeats every formula.  Columns in ``keep`` stay outside
    the generator, so filters on them still reach the scan.  The generator is
    narrow: no shuffle, and it works on streams.
    """
    keep = keep if keep is not None else [c for c in df.columns]
    staged = (
        df.withColumn("_t", _d(temp))
        .withColumn("_r", rain_or_zero(rain_1h))
        .withColumn("wind_kmh", wind_kmh(wind_speed))
        .withColumn("x05", rain_excess("_r", RAIN_THRESHOLDS[0]))
        .withColumn("x15", rain_excess("_r", RAIN_THRESHOLDS[1]))
        .withColumn("x28", rain_excess("_r", RAIN_THRESHOLDS[2]))
        .withColumn("ffmc", ffmc("_t", "_r"))
        .withColumn("dmc", dmc("ffmc", "_r"))
        .withColumn("dc", dc("dmc", "_r"))
        .withColumn("isi", isi("wind_kmh", "ffmc"))
        .withColumn("bui", bui("dmc", "dc"))
        .withColumn("fwi", fwi("isi", "bui"))
        .withColumn("fwi_level", fwi_level("fwi"))
    )
    packed = F.array(F.struct(*[F.col(c) for c in SCORE_COLUMNS]))
    return staged.select(*[F.col(c) for c in keep], F.inline(packed))


def score_struct(fwi_value: Column | str, level: Column | str) -> Column:
    """The score as ``struct<fwi: float, fwi_level: string>``, never null itself.

    The level is taken from the double index before it is narrowed to float, so
    an index of 11.2 is ``Moderate`` even though its float is 11.1999998.
    """
    lv = F.col(level) if isinstance(level, str) else level
    return F.struct(_d(fwi_value).cast("float").alias("fwi"), lv.alias("fwi_level"))
