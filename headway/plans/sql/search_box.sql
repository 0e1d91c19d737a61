-- Box of half-width 0.005 degrees around each rider point.
SELECT point_id, lat + 0.005 AS north, lat - 0.005 AS south, lng + 0.005 AS east, lng - 0.005 AS west FROM rider_points
