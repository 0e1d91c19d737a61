-- The stored vehicle table as it is.
SELECT number, driver, latitude, longitude, adherence, last_message, route, updated_on FROM vehicle_info
