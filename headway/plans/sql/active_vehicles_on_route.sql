-- Distinct normalized vehicles on active trips of route 3.
SELECT DISTINCT
  CASE WHEN trim(vehicle_number) = '' THEN NULL
       WHEN regexp_full_match(trim(vehicle_number), '[0-9]+') THEN coalesce(nullif(ltrim(trim(vehicle_number), '0'), ''), '0')
       ELSE trim(vehicle_number) END AS vehicle_number
FROM trips_info WHERE active AND route = '3'
