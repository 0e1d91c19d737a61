-- Every (point, current stop) pair with the stop strictly inside the point box.
WITH reg AS (SELECT feed_id, date, version FROM feed_registry),
stops_c AS (
  SELECT * EXCLUDE (rk, n) FROM (
    SELECT d.*,
           dense_rank() OVER (PARTITION BY d.stop_id ORDER BY r.date DESC, r.version DESC, r.feed_id DESC) AS rk,
           count(*) OVER (PARTITION BY d.stop_id, d.feed_id) AS n
    FROM (SELECT DISTINCT * FROM stops) d JOIN reg r USING (feed_id)
    WHERE d.stop_id IS NOT NULL)
  WHERE rk = 1 AND n = 1)
SELECT p.point_id, s.stop_id
FROM rider_points p, stops_c s
WHERE s.stop_lat IS NOT NULL AND s.stop_lon IS NOT NULL AND p.lat IS NOT NULL
  AND s.stop_lat > p.lat - 0.005 AND s.stop_lat < p.lat + 0.005
  AND s.stop_lon > p.lng - 0.005 AND s.stop_lon < p.lng + 0.005
