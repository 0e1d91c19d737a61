-- Weekday letter of each distinct valid service exception date.
WITH d AS (SELECT DISTINCT date FROM calendar_dates WHERE date IS NOT NULL),
p AS (SELECT date, try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS ts FROM d WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}'))
SELECT date, ['s', 'm', 'u', 't', 't', 'f', 'a'][dayofweek(ts) + 1] AS day_code FROM p WHERE ts IS NOT NULL
