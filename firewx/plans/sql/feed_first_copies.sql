-- One row per obs_id of the observation feed: the copy written first
-- (earliest ingested_at, then smaller batch_id).
SELECT obs_id, batch_id, ingested_at, id, name, dt
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at, batch_id) AS copy_no
    FROM observations
)
WHERE copy_no = 1
