-- One row per distinct payload (bytes compared exactly, null payloads left
-- out): its earliest copy by timestamp, partition, offset, and the number
-- of copies.
SELECT "partition", "offset", "timestamp", copies
FROM (
    SELECT "partition", "offset", "timestamp",
           count(*) OVER (PARTITION BY value) AS copies,
           row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS arrival
    FROM weather_topic
    WHERE value IS NOT NULL
)
WHERE arrival = 1
