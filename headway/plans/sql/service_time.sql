-- Each current call arrival clock placed on 2026-02-10 local (UTC-10), no rollover.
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
s AS (
  SELECT trip_id, stop_sequence, arrival_time,
    CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
         THEN CAST(split_part(arrival_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INTEGER) * 60 + CAST(split_part(arrival_time, ':', 3) AS INTEGER) END AS secs
  FROM st_c)
SELECT trip_id, stop_sequence, arrival_time,
  CASE WHEN secs < 86400 THEN to_timestamp(epoch(TIMESTAMP '2026-02-10 10:00:00') + secs)
       WHEN secs < 108000 THEN to_timestamp(epoch(TIMESTAMP '2026-02-10 10:00:00') + secs - 86400) END AS arrival_at
FROM s
