-- Every current call joined to its current trip.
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
x AS (SELECT 1)
SELECT s.trip_id, s.stop_sequence, s.stop_id, s.arrival_time, s.departure_time,
       t.route_id, t.service_id, t.trip_headsign, t.direction_id, t.shape_id
FROM st_c s JOIN trips_c t ON s.trip_id = t.trip_id
