-- Local (UTC-10) and UTC day of each distinct response.
WITH r AS (SELECT DISTINCT response_id, fetched_at FROM responses)
SELECT response_id,
       DATE '1970-01-01' + CAST(floor((epoch(fetched_at) - 36000) / 86400) AS INTEGER) AS local_date,
       DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS utc_date
FROM r
