-- Registered feeds whose consumed flag is false.
SELECT feed_id, version, date, link FROM feed_registry WHERE consumed = false
