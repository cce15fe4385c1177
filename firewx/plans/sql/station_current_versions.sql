-- The current registry row per station: the greatest updated_at; distinct
-- rows tied on it resolve to the smallest name, then the smallest country
-- (nulls last).
SELECT station_id, name, country, lon, lat, timezone, elevation_m, updated_at
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY station_id
                              ORDER BY updated_at DESC, name, country NULLS LAST,
                                       lon, lat, timezone, elevation_m) AS pick
    FROM stations
)
WHERE pick = 1
