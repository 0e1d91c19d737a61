-- Vehicles updated in the 35 minutes before 2026-02-02 10:20 UTC whose trip has a call within
-- an hour of it, calls placed on the local date (UTC-10) without rollover.
WITH reg AS (SELECT feed_id, date, version FROM feed_registry),
trips_c AS (
  SELECT * EXCLUDE (rk, n) FROM (
    SELECT d.*,
           dense_rank() OVER (PARTITION BY d.trip_id ORDER BY r.date DESC, r.version DESC, r.feed_id DESC) AS rk,
           count(*) OVER (PARTITION BY d.trip_id, d.feed_id) AS n
    FROM (SELECT DISTINCT * FROM trips) d JOIN reg r USING (feed_id)
    WHERE d.trip_id IS NOT NULL)
  WHERE rk = 1 AND n = 1),
st_c AS (
  SELECT * EXCLUDE (rk, n) FROM (
    SELECT d.*,
           dense_rank() OVER (PARTITION BY d.trip_id, d.stop_sequence ORDER BY r.date DESC, r.version DESC, r.feed_id DESC) AS rk,
           count(*) OVER (PARTITION BY d.trip_id, d.stop_sequence, d.feed_id) AS n
    FROM (SELECT DISTINCT * FROM stop_times) d JOIN reg r USING (feed_id)
    WHERE d.trip_id IS NOT NULL AND d.stop_sequence IS NOT NULL)
  WHERE rk = 1 AND n = 1),
calls AS (SELECT * FROM st_c WHERE trip_id IN (SELECT trip_id FROM trips_c)),
secs AS (
  SELECT trip_id,
    CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
         THEN CAST(split_part(arrival_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INTEGER) * 60 + CAST(split_part(arrival_time, ':', 3) AS INTEGER) END AS s
  FROM calls),
placed AS (SELECT trip_id, CASE WHEN s < 86400 THEN s WHEN s < 108000 THEN s - 86400 END AS local_s FROM secs),
near AS (SELECT DISTINCT trip_id FROM placed WHERE local_s > 1200 - 3600 AND local_s < 1200 + 3600)
SELECT DISTINCT vehicle_number FROM trips_info
WHERE epoch(vehicle_last_updated) > epoch(TIMESTAMP '2026-02-02 09:45:00') AND trip_id IN (SELECT trip_id FROM near)
