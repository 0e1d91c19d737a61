-- Each trip key a pending feed stages, against the loaded trips.
WITH loaded AS (
  SELECT * EXCLUDE (rk, n) FROM (
    SELECT d.*,
           dense_rank() OVER (PARTITION BY d.trip_id ORDER BY r.date DESC, r.version DESC, r.feed_id DESC) AS rk,
           count(*) OVER (PARTITION BY d.trip_id, d.feed_id) AS n
    FROM (SELECT DISTINCT * FROM trips) d JOIN (SELECT feed_id, date, version FROM feed_registry WHERE consumed = true) r USING (feed_id)
    WHERE d.trip_id IS NOT NULL)
  WHERE rk = 1 AND n = 1),
pend AS (SELECT DISTINCT * FROM trips WHERE trip_id IS NOT NULL AND feed_id IN (SELECT feed_id FROM feed_registry WHERE consumed = false)),
counted AS (SELECT feed_id, trip_id, count(*) AS n FROM pend GROUP BY feed_id, trip_id)
SELECT c.feed_id, c.trip_id,
  CASE WHEN c.n > 1 THEN 'conflict'
       WHEN NOT EXISTS (SELECT 1 FROM loaded l WHERE l.trip_id = c.trip_id) THEN 'added'
       WHEN EXISTS (SELECT 1 FROM pend p JOIN loaded l ON l.trip_id = p.trip_id WHERE p.feed_id = c.feed_id AND p.trip_id = c.trip_id AND p.route_id IS NOT DISTINCT FROM l.route_id AND p.service_id IS NOT DISTINCT FROM l.service_id AND p.trip_headsign IS NOT DISTINCT FROM l.trip_headsign AND p.direction_id IS NOT DISTINCT FROM l.direction_id AND p.block_id IS NOT DISTINCT FROM l.block_id AND p.shape_id IS NOT DISTINCT FROM l.shape_id AND p.trip_headsign_short IS NOT DISTINCT FROM l.trip_headsign_short AND p.apc_trip_id IS NOT DISTINCT FROM l.apc_trip_id AND p.display_code IS NOT DISTINCT FROM l.display_code AND p.trip_serial_number IS NOT DISTINCT FROM l.trip_serial_number AND p.block IS NOT DISTINCT FROM l.block) THEN 'same'
       ELSE 'changed' END AS change
FROM counted c
