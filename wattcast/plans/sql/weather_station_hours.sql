-- uses: station_readings
-- Observed station hours decoded from the responses' parallel arrays.
SELECT * EXCLUDE (start_date) FROM station_readings
