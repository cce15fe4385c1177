-- Every registry version per station with its validity interval
-- [valid_from, valid_to) and a current flag.  Rows tied on
-- (station_id, updated_at) resolve as for the current rows.
WITH versions AS (
    SELECT station_id, name, country, lon, lat, timezone, elevation_m, updated_at
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY station_id, updated_at
                                  ORDER BY name, country NULLS LAST,
                                           lon, lat, timezone, elevation_m) AS pick
        FROM stations
    )
    WHERE pick = 1
)
SELECT station_id, name, country, lon, lat, timezone, elevation_m,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY station_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY station_id ORDER BY updated_at) IS NULL AS is_current
FROM versions
