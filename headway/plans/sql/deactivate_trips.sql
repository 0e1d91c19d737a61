-- Every trip assignment with active cleared.
SELECT trip_id, false AS active, canceled, route, vehicle_number, vehicle_last_updated FROM trips_info
