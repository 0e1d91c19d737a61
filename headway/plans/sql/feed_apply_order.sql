-- Pending feeds numbered by date, version, feed_id.
SELECT feed_id, CAST(row_number() OVER (ORDER BY date, version, feed_id) AS INTEGER) AS position
FROM feed_registry WHERE consumed = false
