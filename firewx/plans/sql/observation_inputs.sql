-- The scoring inputs of each stored observation, read out of the nested
-- fields unchanged, plus the one-hour rain (exact key "1h") with and
-- without the no-rain default.
SELECT obs_id,
       main.temp AS temp,
       main.humidity AS humidity,
       wind.speed AS wind_speed,
       CAST(rain['1h'] AS FLOAT) AS rain_1h,
       CASE WHEN rain['1h'] IS NULL OR isnan(rain['1h']) THEN CAST(0.0 AS FLOAT)
            ELSE CAST(rain['1h'] AS FLOAT) END AS rain_1h_or_zero
FROM observations
