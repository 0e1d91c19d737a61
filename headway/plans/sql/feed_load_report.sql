-- Per registered feed: staged tables and distinct rows, failed tables, status.
WITH staged AS (
  SELECT feed_id, 'routes' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM routes) GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'calendar' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM calendar) GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'calendar_dates' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM calendar_dates) GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'stops' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM stops) GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'trips' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM trips) GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'stop_times' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM stop_times) GROUP BY feed_id
  UNION ALL
  SELECT feed_id, 'shapes' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM shapes) GROUP BY feed_id),
viol AS (SELECT DISTINCT * FROM (
  SELECT feed_id, 'routes' AS table_name, coalesce(CAST(route_id AS VARCHAR), '') AS row_key, 'route_id' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM routes) WHERE route_id IS NULL
  UNION ALL
  SELECT feed_id, 'routes', coalesce(CAST(route_id AS VARCHAR), ''), 'route_id', 'too_long' FROM (SELECT DISTINCT * FROM routes) WHERE length(route_id) > 9
  UNION ALL
  SELECT feed_id, 'routes', coalesce(CAST(route_id AS VARCHAR), ''), 'route_short_name', 'too_long' FROM (SELECT DISTINCT * FROM routes) WHERE length(route_short_name) > 3
  UNION ALL
  SELECT feed_id, 'routes', coalesce(CAST(route_id AS VARCHAR), ''), 'route_long_name', 'too_long' FROM (SELECT DISTINCT * FROM routes) WHERE length(route_long_name) > 47
  UNION ALL
  SELECT feed_id, 'routes', coalesce(CAST(route_id AS VARCHAR), ''), 'agency_id', 'too_long' FROM (SELECT DISTINCT * FROM routes) WHERE length(agency_id) > 255
  UNION ALL
  SELECT feed_id, 'routes', coalesce(CAST(route_id AS VARCHAR), ''), 'route_color', 'too_long' FROM (SELECT DISTINCT * FROM routes) WHERE length(route_color) > 255
  UNION ALL
  SELECT feed_id, 'routes', coalesce(CAST(route_id AS VARCHAR), ''), 'route_text_color', 'too_long' FROM (SELECT DISTINCT * FROM routes) WHERE length(route_text_color) > 255
  UNION ALL
  SELECT feed_id, 'routes', coalesce(CAST(route_id AS VARCHAR), ''), CAST(NULL AS VARCHAR), 'duplicate_key' FROM (SELECT DISTINCT * FROM routes) WHERE route_id IS NOT NULL GROUP BY feed_id, route_id HAVING count(*) > 1
  UNION ALL
  SELECT feed_id, 'calendar' AS table_name, coalesce(CAST(service_id AS VARCHAR), '') AS row_key, 'service_id' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM calendar) WHERE service_id IS NULL
  UNION ALL
  SELECT feed_id, 'calendar', coalesce(CAST(service_id AS VARCHAR), ''), 'events_and_status', 'too_long' FROM (SELECT DISTINCT * FROM calendar) WHERE length(events_and_status) > 20
  UNION ALL
  SELECT feed_id, 'calendar', coalesce(CAST(service_id AS VARCHAR), ''), 'operating_days', 'too_long' FROM (SELECT DISTINCT * FROM calendar) WHERE length(operating_days) > 20
  UNION ALL
  SELECT feed_id, 'calendar', coalesce(CAST(service_id AS VARCHAR), ''), 'duty', 'too_long' FROM (SELECT DISTINCT * FROM calendar) WHERE length(duty) > 20
  UNION ALL
  SELECT feed_id, 'calendar', coalesce(CAST(service_id AS VARCHAR), ''), CAST(NULL AS VARCHAR), 'duplicate_key' FROM (SELECT DISTINCT * FROM calendar) WHERE service_id IS NOT NULL GROUP BY feed_id, service_id HAVING count(*) > 1
  UNION ALL
  SELECT feed_id, 'calendar_dates' AS table_name, coalesce(CAST(service_id AS VARCHAR), '') || '|' || coalesce(CAST(date AS VARCHAR), '') AS row_key, 'service_id' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM calendar_dates) WHERE service_id IS NULL
  UNION ALL
  SELECT feed_id, 'calendar_dates' AS table_name, coalesce(CAST(service_id AS VARCHAR), '') || '|' || coalesce(CAST(date AS VARCHAR), '') AS row_key, 'date' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM calendar_dates) WHERE date IS NULL
  UNION ALL
  SELECT feed_id, 'calendar_dates', coalesce(CAST(service_id AS VARCHAR), '') || '|' || coalesce(CAST(date AS VARCHAR), ''), CAST(NULL AS VARCHAR), 'duplicate_key' FROM (SELECT DISTINCT * FROM calendar_dates) WHERE service_id IS NOT NULL AND date IS NOT NULL GROUP BY feed_id, service_id, date HAVING count(*) > 1
  UNION ALL
  SELECT feed_id, 'stops' AS table_name, coalesce(CAST(stop_id AS VARCHAR), '') AS row_key, 'stop_id' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM stops) WHERE stop_id IS NULL
  UNION ALL
  SELECT feed_id, 'stops', coalesce(CAST(stop_id AS VARCHAR), ''), 'stop_id', 'too_long' FROM (SELECT DISTINCT * FROM stops) WHERE length(stop_id) > 10
  UNION ALL
  SELECT feed_id, 'stops', coalesce(CAST(stop_id AS VARCHAR), ''), 'stop_name', 'too_long' FROM (SELECT DISTINCT * FROM stops) WHERE length(stop_name) > 50
  UNION ALL
  SELECT feed_id, 'stops', coalesce(CAST(stop_id AS VARCHAR), ''), 'stop_url', 'too_long' FROM (SELECT DISTINCT * FROM stops) WHERE length(stop_url) > 41
  UNION ALL
  SELECT feed_id, 'stops', coalesce(CAST(stop_id AS VARCHAR), ''), CAST(NULL AS VARCHAR), 'duplicate_key' FROM (SELECT DISTINCT * FROM stops) WHERE stop_id IS NOT NULL GROUP BY feed_id, stop_id HAVING count(*) > 1
  UNION ALL
  SELECT feed_id, 'trips' AS table_name, coalesce(CAST(trip_id AS VARCHAR), '') AS row_key, 'trip_id' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM trips) WHERE trip_id IS NULL
  UNION ALL
  SELECT feed_id, 'trips', coalesce(CAST(trip_id AS VARCHAR), ''), 'trip_headsign', 'too_long' FROM (SELECT DISTINCT * FROM trips) WHERE length(trip_headsign) > 40
  UNION ALL
  SELECT feed_id, 'trips', coalesce(CAST(trip_id AS VARCHAR), ''), 'shape_id', 'too_long' FROM (SELECT DISTINCT * FROM trips) WHERE length(shape_id) > 25
  UNION ALL
  SELECT feed_id, 'trips', coalesce(CAST(trip_id AS VARCHAR), ''), 'trip_headsign_short', 'too_long' FROM (SELECT DISTINCT * FROM trips) WHERE length(trip_headsign_short) > 33
  UNION ALL
  SELECT feed_id, 'trips', coalesce(CAST(trip_id AS VARCHAR), ''), 'display_code', 'too_long' FROM (SELECT DISTINCT * FROM trips) WHERE length(display_code) > 8
  UNION ALL
  SELECT feed_id, 'trips', coalesce(CAST(trip_id AS VARCHAR), ''), 'block', 'too_long' FROM (SELECT DISTINCT * FROM trips) WHERE length(block) > 7
  UNION ALL
  SELECT feed_id, 'trips', coalesce(CAST(trip_id AS VARCHAR), ''), CAST(NULL AS VARCHAR), 'duplicate_key' FROM (SELECT DISTINCT * FROM trips) WHERE trip_id IS NOT NULL GROUP BY feed_id, trip_id HAVING count(*) > 1
  UNION ALL
  SELECT feed_id, 'stop_times' AS table_name, coalesce(CAST(trip_id AS VARCHAR), '') || '|' || coalesce(CAST(stop_sequence AS VARCHAR), '') AS row_key, 'trip_id' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM stop_times) WHERE trip_id IS NULL
  UNION ALL
  SELECT feed_id, 'stop_times' AS table_name, coalesce(CAST(trip_id AS VARCHAR), '') || '|' || coalesce(CAST(stop_sequence AS VARCHAR), '') AS row_key, 'stop_sequence' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM stop_times) WHERE stop_sequence IS NULL
  UNION ALL
  SELECT feed_id, 'stop_times', coalesce(CAST(trip_id AS VARCHAR), '') || '|' || coalesce(CAST(stop_sequence AS VARCHAR), ''), 'arrival_time', 'too_long' FROM (SELECT DISTINCT * FROM stop_times) WHERE length(arrival_time) > 8
  UNION ALL
  SELECT feed_id, 'stop_times', coalesce(CAST(trip_id AS VARCHAR), '') || '|' || coalesce(CAST(stop_sequence AS VARCHAR), ''), 'departure_time', 'too_long' FROM (SELECT DISTINCT * FROM stop_times) WHERE length(departure_time) > 8
  UNION ALL
  SELECT feed_id, 'stop_times', coalesce(CAST(trip_id AS VARCHAR), '') || '|' || coalesce(CAST(stop_sequence AS VARCHAR), ''), 'stop_id', 'too_long' FROM (SELECT DISTINCT * FROM stop_times) WHERE length(stop_id) > 10
  UNION ALL
  SELECT feed_id, 'stop_times', coalesce(CAST(trip_id AS VARCHAR), '') || '|' || coalesce(CAST(stop_sequence AS VARCHAR), ''), CAST(NULL AS VARCHAR), 'duplicate_key' FROM (SELECT DISTINCT * FROM stop_times) WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL GROUP BY feed_id, trip_id, stop_sequence HAVING count(*) > 1
  UNION ALL
  SELECT feed_id, 'shapes' AS table_name, coalesce(CAST(shape_id AS VARCHAR), '') || '|' || coalesce(CAST(shape_pt_sequence AS VARCHAR), '') AS row_key, 'shape_id' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM shapes) WHERE shape_id IS NULL
  UNION ALL
  SELECT feed_id, 'shapes' AS table_name, coalesce(CAST(shape_id AS VARCHAR), '') || '|' || coalesce(CAST(shape_pt_sequence AS VARCHAR), '') AS row_key, 'shape_pt_sequence' AS column_name, 'null_key' AS rule FROM (SELECT DISTINCT * FROM shapes) WHERE shape_pt_sequence IS NULL
  UNION ALL
  SELECT feed_id, 'shapes', coalesce(CAST(shape_id AS VARCHAR), '') || '|' || coalesce(CAST(shape_pt_sequence AS VARCHAR), ''), 'shape_id', 'too_long' FROM (SELECT DISTINCT * FROM shapes) WHERE length(shape_id) > 25
  UNION ALL
  SELECT feed_id, 'shapes', coalesce(CAST(shape_id AS VARCHAR), '') || '|' || coalesce(CAST(shape_pt_sequence AS VARCHAR), ''), CAST(NULL AS VARCHAR), 'duplicate_key' FROM (SELECT DISTINCT * FROM shapes) WHERE shape_id IS NOT NULL AND shape_pt_sequence IS NOT NULL GROUP BY feed_id, shape_id, shape_pt_sequence HAVING count(*) > 1
)),
failed AS (SELECT DISTINCT feed_id, table_name FROM viol),
per AS (
  SELECT s.feed_id, count(*) AS tables_staged, sum(s.n) AS rows_staged,
         count(f.table_name) AS tables_failed
  FROM staged s LEFT JOIN failed f ON f.feed_id = s.feed_id AND f.table_name = s.table_name
  GROUP BY s.feed_id)
SELECT r.feed_id, CAST(coalesce(p.tables_staged, 0) AS INTEGER) AS tables_staged,
       CAST(coalesce(p.rows_staged, 0) AS BIGINT) AS rows_staged,
       CAST(coalesce(p.tables_failed, 0) AS INTEGER) AS tables_failed,
       CASE WHEN coalesce(p.tables_staged, 0) = 0 THEN 'empty' WHEN coalesce(p.tables_failed, 0) = 0 THEN 'ok' ELSE 'failed' END AS status
FROM feed_registry r LEFT JOIN per p USING (feed_id)
