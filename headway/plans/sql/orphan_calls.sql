-- Current calls whose trip or stop is not current, one row per missing reference.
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
stops_c AS (
  SELECT * EXCLUDE (rk, n) FROM (
    SELECT d.*,
           dense_rank() OVER (PARTITION BY d.stop_id ORDER BY r.date DESC, r.version DESC, r.feed_id DESC) AS rk,
           count(*) OVER (PARTITION BY d.stop_id, d.feed_id) AS n
    FROM (SELECT DISTINCT * FROM stops) d JOIN reg r USING (feed_id)
    WHERE d.stop_id IS NOT NULL)
  WHERE rk = 1 AND n = 1),
x AS (SELECT 1)
SELECT trip_id, stop_sequence, stop_id, 'trip' AS missing FROM st_c WHERE trip_id NOT IN (SELECT trip_id FROM trips_c)
UNION ALL
SELECT trip_id, stop_sequence, stop_id, 'stop' AS missing FROM st_c s
WHERE NOT EXISTS (SELECT 1 FROM stops_c p WHERE p.stop_id = s.stop_id)
