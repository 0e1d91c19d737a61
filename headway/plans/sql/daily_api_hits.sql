-- Requests (arrivals responses and first poll attempts) per local day, copies once.
WITH r AS (SELECT DISTINCT response_id, kind, attempt, fetched_at FROM responses)
SELECT DATE '1970-01-01' + CAST(floor((epoch(fetched_at) - 36000) / 86400) AS INTEGER) AS date, count(*) AS hits
FROM r WHERE kind = 'arrivals' OR (kind = 'vehicle' AND attempt = 1)
GROUP BY 1
