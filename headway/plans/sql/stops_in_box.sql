-- Current stops strictly inside the default box.
WITH reg AS (SELECT feed_id, date, version FROM feed_registry),
stops_c AS (
  SELECT * EXCLUDE (rk, n) FROM (
    SELECT d.*,
           dense_rank() OVER (PARTITION BY d.stop_id ORDER BY r.date DESC, r.version DESC, r.feed_id DESC) AS rk,
           count(*) OVER (PARTITION BY d.stop_id, d.feed_id) AS n
    FROM (SELECT DISTINCT * FROM stops) d JOIN reg r USING (feed_id)
    WHERE d.stop_id IS NOT NULL)
  WHERE rk = 1 AND n = 1)
SELECT stop_id, stop_lat AS lat, stop_lon AS lng FROM stops_c
WHERE stop_lat > 21.30 AND stop_lat < 21.32 AND stop_lon > -157.87 AND stop_lon < -157.85
