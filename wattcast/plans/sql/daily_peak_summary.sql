-- uses: training_features
-- Per zone and local day over rows with load and temperature.
SELECT zone, date, CAST(year(date) AS INTEGER) AS year,
       CAST(arg_min(hour, (-load, ts_local)) AS INTEGER) AS peak_hour,
       max(load) AS max_load, avg(load) AS mean_load, avg(temp_mean) AS mean_temp,
       max(temp_max) AS max_temp, min(temp_mean) AS min_temp,
       avg(CDH_mean) AS mean_CDH, avg(HDH_mean) AS mean_HDH,
       arg_min(day_of_week, ts_local) AS day_of_week,
       arg_min(is_weekend, ts_local) AS is_weekend,
       arg_min(is_holiday, ts_local) AS is_holiday
FROM training_features
WHERE load IS NOT NULL AND temp_mean IS NOT NULL
GROUP BY zone, date
