-- uses: current_load_snapshot, zone_weather_to_date
-- The newest fetch's load beside the season's observed weather.
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY zone, ts_local ORDER BY ts_utc) AS rn FROM zone_weather_to_date
)
SELECT l.zone, l.ts_local, l.load, temp_mean, temp_max, temp_range, rh_mean, precip_in, wind_mph, CDH_mean, HDH_mean
FROM current_load_snapshot l LEFT JOIN w ON l.zone = w.zone AND l.ts_local = w.ts_local AND w.rn = 1
WHERE l.zone <> 'RTO'
