-- uses: zone_weather_history
-- Zone weather of the archived seasons as written to CSV text.
SELECT zone, strftime(ts_local, '%Y-%m-%d %H:%M:%S') AS time_ept,
       strftime(timezone('UTC', ts_utc), '%Y-%m-%d %H:%M:%S') AS time_utc, temp_mean
FROM zone_weather_history
