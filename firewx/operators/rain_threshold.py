"""Least hourly rain at which an observation would reach alert level.

For each observation the candidate rain amounts 0, 0.01, ... 50 mm are
scored with the observation's own temperature and wind, and the smallest one
whose level alerts is reported.  The level is not monotone in rain in general
(the index jumps where the buildup index passes 80, and absurd temperatures
change the shape), so candidates are tried from the least up, in blocks, until one
alerts: vectorised NumPy passes inside an Arrow-batched pandas UDF.
Rows are never multiplied, so nothing grows beyond the input table and no
shuffle is needed.

The NumPy pass repeats the formulas of :mod:`firewx.functions.indices` with
the same operation order; a candidate on the very edge of a band can differ
by one unit in the last place of ``exp`` between NumPy and the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewx.functions import indices as ix

#: Candidate grid: 0 to 50 mm in steps of 0.01 mm.
GRID_STEPS = 5000
GRID_SCALE = 100.0
#: Amounts tried at once, from the least up; only rows that none of them alerts go on.
_STEP = 250
#: Rows scored at once.
_CHUNK = 1024


def _alert_matrix(t: np.ndarray, v: np.ndarray, r: np.ndarray, alert_from: float) -> np.ndarray:
    """Boolean (rows x candidates): whether the level alerts (index >= alert_from, or NaN)."""
    t = t[:, None]
    w = (v * ix.MS_TO_KMH)[:, None]
    r = r[None, :]
    x05 = np.where(r > 0.5, r - 0.5, 0.0)
    x15 = np.where(r > 1.5, r - 1.5, 0.0)
    x28 = np.where(r > 2.8, r - 2.8, 0.0)
    m = ((ix.FFMC_START - 91.0) * ix.FFMC_K5 * np.exp(ix.FFMC_K4 * t)
         + 10.0 * ix.FFMC_K2 * (1.0 - np.exp(-ix.FFMC_K3 * r * x05)))
    ffmc = 91.9 * (np.exp((m - 15.0) / (10.0 * (m + 10.0))) - np.exp(-ix.FFMC_B * (t + 20.0)))
    dmc = np.where(ffmc <= ix.DMC_SWITCH, 0.155 * ffmc - 43.27, 0.305 * ffmc - 15.87) + 100.0 * x15
    dc = np.where(dmc <= 0.4 * dmc, 0.27 * dmc - 2.0, 0.9 * dmc - 1.5) + x28 * 0.27
    windy = (w > 0.0) & ~np.isnan(w)
    isi = np.where(windy, ix.ISI_K2 * np.exp(ix.ISI_K1 * ffmc * (1.0 - np.exp(-0.5 * w))), 0.0)
    e = np.exp(-ix.BUI_K1 * dmc)
    part = 0.4 * dmc
    den_b = 1.0 - e
    linear = dc <= part
    bui = np.where(linear, (1.0 - ix.BUI_K1) * dc,
                   (1.0 - e) * part + ((1.0 - (1.0 - ix.BUI_K1) * e) * (dc - part)) / np.where(den_b == 0, 1.0, den_b))
    bui_null = ~linear & (den_b == 0)
    low_branch = bui <= ix.FWI_SWITCH
    den_f = isi + 0.1 * bui
    fwi = np.where(low_branch, (0.8 * isi * bui) / np.where(den_f == 0, 1.0, den_f), 2.0 * isi + 0.1 * bui)
    fwi_null = bui_null | (low_branch & (den_f == 0))
    return ~fwi_null & ((fwi >= alert_from) | np.isnan(fwi))


def _thresholds(alert_from: float):
    grid = np.arange(GRID_STEPS + 1, dtype=np.float64) / GRID_SCALE

    @F.pandas_udf("double")
    def least_rain(temp: pd.Series, wind: pd.Series) -> pd.Series:
        t_all = temp.to_numpy(dtype=np.float64, na_value=np.nan)
        v_all = wind.to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.full(len(t_all), np.nan)
        left = np.arange(len(t_all))
        with np.errstate(all="ignore"):
            for i in range(0, len(grid), _STEP):
                amounts, open_rows = grid[i:i + _STEP], []
                for s in range(0, len(left), _CHUNK):
                    at = left[s:s + _CHUNK]
                    hit = _alert_matrix(t_all[at], v_all[at], amounts, alert_from)
                    found = hit.any(axis=1)
                    out[at[found]] = amounts[hit[found].argmax(axis=1)]
                    open_rows.append(at[~found])
                left = np.concatenate(open_rows) if open_rows else left
                if not len(left):
                    break
        none = np.isnan(out)
        return pd.Series(pd.arrays.FloatingArray(np.where(none, 0.0, out), none))

    return least_rain


def rain_thresholds(readings: DataFrame, keep: list[str], alert_from: float = 21.3) -> DataFrame:
    """``keep`` plus ``threshold_mm``: the least candidate rain that alerts, null if none.

    ``readings`` holds ``temp`` and ``wind_speed`` (non-null); ``alert_from`` is
    the lowest index of an alerting level (``High`` by default).
    """
    fn = _thresholds(alert_from)
    return readings.select(*keep, fn(F.col("temp"), F.col("wind_speed")).alias("threshold_mm"))
