-- Loaded stops upserted with the single-row staged stops of pending feeds.
WITH target AS (
  SELECT * EXCLUDE (rk, n) FROM (
    SELECT d.*,
           dense_rank() OVER (PARTITION BY d.stop_id ORDER BY r.date DESC, r.version DESC, r.feed_id DESC) AS rk,
           count(*) OVER (PARTITION BY d.stop_id, d.feed_id) AS n
    FROM (SELECT DISTINCT * FROM stops) d JOIN (SELECT feed_id, date, version FROM feed_registry WHERE consumed = true) r USING (feed_id)
    WHERE d.stop_id IS NOT NULL)
  WHERE rk = 1 AND n = 1),
pending AS (SELECT DISTINCT stop_id, stop_code, stop_name, stop_desc, stop_lat, stop_lon, zone_id, stop_url, location_type, parent_station, stop_serial_number FROM stops WHERE stop_id IS NOT NULL AND feed_id IN (SELECT feed_id FROM feed_registry WHERE consumed = false)),
staged AS (SELECT * FROM pending WHERE stop_id IN (SELECT stop_id FROM pending GROUP BY stop_id HAVING count(*) = 1))
SELECT stop_id, stop_code, stop_name, stop_desc, stop_lat, stop_lon, zone_id, stop_url, location_type, parent_station, stop_serial_number, false AS from_staged FROM target WHERE stop_id NOT IN (SELECT stop_id FROM staged)
UNION ALL
SELECT stop_id, stop_code, stop_name, stop_desc, stop_lat, stop_lon, zone_id, stop_url, location_type, parent_station, stop_serial_number, true AS from_staged FROM staged
