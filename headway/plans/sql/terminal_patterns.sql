-- Distinct headsign, stop, shape and sequence of trip first and last calls.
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
ends AS (SELECT trip_id, min(stop_sequence) AS lo, max(stop_sequence) AS hi FROM calls GROUP BY trip_id)
SELECT DISTINCT t.trip_headsign, c.stop_id, t.shape_id, c.stop_sequence
FROM calls c JOIN ends e ON c.trip_id = e.trip_id AND (c.stop_sequence = e.lo OR c.stop_sequence = e.hi)
JOIN trips_c t ON t.trip_id = c.trip_id
