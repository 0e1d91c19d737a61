-- Request count and pause flag for every local day of the span.
WITH r AS (SELECT DISTINCT response_id, kind, attempt, fetched_at FROM responses),
h AS (SELECT DATE '1970-01-01' + CAST(floor((epoch(fetched_at) - 36000) / 86400) AS INTEGER) AS date, count(*) AS hits
      FROM r WHERE kind = 'arrivals' OR (kind = 'vehicle' AND attempt = 1) GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-02-02', DATE '2026-03-02', INTERVAL 1 DAY) t(d))
SELECT days.date, coalesce(h.hits, 0) AS api_count, coalesce(h.hits, 0) >= 237500 AS limit_reached
FROM days LEFT JOIN h USING (date)
