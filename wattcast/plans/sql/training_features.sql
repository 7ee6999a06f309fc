-- uses: load_archive_clean, zone_weather_history
-- Hourly training features of the November seasons with per-zone load statistics.
WITH w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT zone, ts_local, temp_mean, temp_max, temp_range, rh_mean, precip_in, wind_mph, CDH_mean, HDH_mean,
           row_number() OVER (PARTITION BY zone, ts_local ORDER BY ts_utc) AS rn
    FROM zone_weather_history) WHERE rn = 1
), base AS (
  SELECT l.zone, l.ts_local, l.ts_utc, l.load, l.year, l.month,
         w.temp_mean, w.temp_max, w.temp_range, w.rh_mean, w.precip_in, w.wind_mph, w.CDH_mean, w.HDH_mean
  FROM load_archive_clean l LEFT JOIN w ON l.zone = w.zone AND l.ts_local = w.ts_local
  WHERE l.month = 11 AND l.year IN (2019, 2022, 2023, 2024)
), f AS (
  SELECT *,
         CAST(hour(ts_local) AS INTEGER) AS hour,
         CAST(isodow(ts_local) AS INTEGER) AS day_of_week,
         CAST(day(ts_local) AS INTEGER) AS day_of_month,
         isodow(ts_local) >= 6 AS is_weekend,
         day(ts_local) BETWEEN 22 AND 28 AS is_holiday,
         CASE WHEN hour(ts_local) <= 5 THEN 'night' WHEN hour(ts_local) <= 11 THEN 'morning'
              WHEN hour(ts_local) <= 17 THEN 'afternoon' ELSE 'evening' END AS hour_category,
         lag(load, 168) OVER (PARTITION BY zone ORDER BY ts_local) AS load_lag168,
         CASE WHEN count(load) OVER r = 24 THEN avg(load) OVER r END AS load_roll_mean_24,
         CASE WHEN count(load) OVER r = 24 THEN max(load) OVER r END AS load_roll_max_24,
         avg(load) OVER (PARTITION BY zone) AS load_mean,
         stddev_samp(load) OVER (PARTITION BY zone) AS load_sd,
         min(load) OVER (PARTITION BY zone) AS load_min,
         max(load) OVER (PARTITION BY zone) AS load_max
  FROM base
  WINDOW r AS (PARTITION BY zone ORDER BY ts_local ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT zone, ts_local, ts_utc, load, year, month,
       temp_mean, temp_max, temp_range, rh_mean, precip_in, wind_mph, CDH_mean, HDH_mean,
       hour, day_of_week, day_of_month, is_weekend, is_holiday, hour_category,
       load_lag168, load_roll_mean_24, load_roll_max_24,
       temp_mean * hour AS temp_hour, CDH_mean * hour AS CDH_hour, HDH_mean * hour AS HDH_hour,
       temp_mean * CAST(is_weekend AS INTEGER) AS temp_weekend, hour * day_of_week AS hour_dow,
       CAST(ts_local AS DATE) AS date, strftime(ts_local, '%Y-%m') AS year_month,
       load_mean, load_sd, load_min, load_max
FROM f
