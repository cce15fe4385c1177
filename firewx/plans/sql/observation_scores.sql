-- Every score column of each stored observation: wind in km/h, the rain
-- excess over the three thresholds, the five sub-indices, the fire weather
-- index and its danger level.  Missing or NaN one-hour rain counts as no
-- rain; a NaN is never "above" a limit; a zero denominator gives null.
WITH readings AS (
    SELECT obs_id,
           name,
           CAST(main.temp AS DOUBLE) AS t,
           CAST(wind.speed AS DOUBLE) AS v,
           CASE WHEN rain['1h'] IS NULL OR isnan(rain['1h']) THEN 0.0
                ELSE CAST(rain['1h'] AS DOUBLE) END AS r
    FROM observations
),
excess AS (
    SELECT *,
           3.6 * v AS wind_kmh,
           CASE WHEN r > 0.5 THEN r - 0.5 ELSE 0.0 END AS x05,
           CASE WHEN r > 1.5 THEN r - 1.5 ELSE 0.0 END AS x15,
           CASE WHEN r > 2.8 THEN r - 2.8 ELSE 0.0 END AS x28
    FROM readings
),
moisture AS (
    SELECT *,
           (85.0 - 91.0) * 0.000034 * exp(0.000246 * t)
               + 10.0 * 0.0006 * (1.0 - exp(-0.0012 * r * x05)) AS m
    FROM excess
),
fine AS (
    SELECT *,
           91.9 * (exp((m - 15.0) / (10.0 * (m + 10.0))) - exp(-0.0003 * (t + 20.0))) AS ffmc
    FROM moisture
),
duff AS (
    SELECT *,
           CASE WHEN ffmc <= 33.0 THEN 0.155 * ffmc - 43.27 ELSE 0.305 * ffmc - 15.87 END
               + 100.0 * x15 AS dmc
    FROM fine
),
drought AS (
    SELECT *,
           CASE WHEN dmc <= 0.4 * dmc THEN 0.27 * dmc - 2.0 ELSE 0.9 * dmc - 1.5 END
               + x28 * 0.27 AS dc,
           CASE WHEN wind_kmh IS NULL OR ffmc IS NULL THEN NULL
                WHEN wind_kmh > 0.0 AND NOT isnan(wind_kmh)
                    THEN 0.0000613 * exp(0.208 * ffmc * (1.0 - exp(-0.5 * wind_kmh)))
                ELSE 0.0 END AS isi,
           exp(-0.0322 * dmc) AS e
    FROM duff
),
buildup AS (
    SELECT *,
           CASE WHEN dc <= 0.4 * dmc THEN (1.0 - 0.0322) * dc
                ELSE (1.0 - e) * (0.4 * dmc)
                     + CASE WHEN 1.0 - e = 0.0 THEN NULL
                            ELSE (1.0 - (1.0 - 0.0322) * e) * (dc - 0.4 * dmc) / (1.0 - e) END
           END AS bui
    FROM drought
),
indexed AS (
    SELECT *,
           CASE WHEN bui <= 80.0
                    THEN CASE WHEN isi + 0.1 * bui = 0.0 THEN NULL
                              ELSE 0.8 * isi * bui / (isi + 0.1 * bui) END
                ELSE 2.0 * isi + 0.1 * bui END AS fwi
    FROM buildup
)
SELECT obs_id, name, wind_kmh, x05, x15, x28, ffmc, dmc, dc, isi, bui, fwi,
       CASE WHEN fwi IS NULL THEN NULL
            WHEN fwi < 11.2 THEN 'Low'
            WHEN fwi < 21.3 THEN 'Moderate'
            WHEN fwi < 38.0 THEN 'High'
            WHEN fwi < 50.0 THEN 'Very-High'
            ELSE 'Extreme' END AS fwi_level
FROM indexed
