-- uses: weather_station_hours
-- Hourly zone weather of the archived Novembers from weighted station hours.
SELECT zone, ts_utc, timezone('America/New_York', ts_utc) AS ts_local,
       sum(temp_F * weight) / sum(CASE WHEN temp_F IS NOT NULL THEN weight END) AS temp_mean,
       max(temp_F) AS temp_max, max(temp_F) - min(temp_F) AS temp_range,
       sum(rel_hum * weight) / sum(CASE WHEN rel_hum IS NOT NULL THEN weight END) AS rh_mean,
       max(precip_in) AS precip_in,
       sum(wind_mph * weight) / sum(CASE WHEN wind_mph IS NOT NULL THEN weight END) AS wind_mph,
       sum(CDH * weight) / sum(CASE WHEN CDH IS NOT NULL THEN weight END) AS CDH_mean,
       sum(HDH * weight) / sum(CASE WHEN HDH IS NOT NULL THEN weight END) AS HDH_mean
FROM weather_station_hours
WHERE weight IS NOT NULL AND year(timezone('UTC', ts_utc)) IN (2019, 2022, 2023, 2024)
GROUP BY zone, ts_utc
