-- uses: weather_station_hours
-- The streamed station hours end equal to the batch decoding.
SELECT * FROM weather_station_hours
