-- Per current trip with calls: call count, first departure and last arrival in clock seconds.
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
  SELECT trip_id, stop_sequence,
    CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
         THEN CAST(split_part(departure_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(departure_time, ':', 2) AS INTEGER) * 60 + CAST(split_part(departure_time, ':', 3) AS INTEGER) END AS dep_s,
    CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
         THEN CAST(split_part(arrival_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INTEGER) * 60 + CAST(split_part(arrival_time, ':', 3) AS INTEGER) END AS arr_s
  FROM calls),
agg AS (SELECT trip_id, count(*) AS calls, min(stop_sequence) AS lo, max(stop_sequence) AS hi FROM secs GROUP BY trip_id)
SELECT a.trip_id, t.route_id, a.calls,
       f.dep_s AS first_departure_s, l.arr_s AS last_arrival_s,
       CASE WHEN l.arr_s IS NULL THEN NULL ELSE l.arr_s >= 86400 END AS past_midnight
FROM agg a JOIN trips_c t ON t.trip_id = a.trip_id
JOIN secs f ON f.trip_id = a.trip_id AND f.stop_sequence = a.lo
JOIN secs l ON l.trip_id = a.trip_id AND l.stop_sequence = a.hi
