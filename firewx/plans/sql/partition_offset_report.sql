-- Per topic partition: record count, offset range, distinct offsets, and
-- the offsets missing from the range and repeated within it.
SELECT "partition",
       count(*) AS records,
       min("offset") AS first_offset,
       max("offset") AS last_offset,
       count(DISTINCT "offset") AS "distinct",
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeats
FROM weather_topic
GROUP BY "partition"
