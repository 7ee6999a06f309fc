-- uses: training_features, usable_feature_columns
-- Complete rows per zone over the load and every usable feature, and why a model cannot be trained.
WITH u AS (
  SELECT list(feature) AS used FROM usable_feature_columns WHERE usable
), flags AS (
  SELECT t.zone, t.year,
         t.load IS NOT NULL
         AND (NOT list_contains(u.used, 'hour') OR t.hour IS NOT NULL)
         AND (NOT list_contains(u.used, 'day_of_week') OR t.day_of_week IS NOT NULL)
         AND (NOT list_contains(u.used, 'day_of_month') OR t.day_of_month IS NOT NULL)
         AND (NOT list_contains(u.used, 'is_weekend') OR t.is_weekend IS NOT NULL)
         AND (NOT list_contains(u.used, 'is_holiday') OR t.is_holiday IS NOT NULL)
         AND (NOT list_contains(u.used, 'temp_mean') OR t.temp_mean IS NOT NULL)
         AND (NOT list_contains(u.used, 'temp_max') OR t.temp_max IS NOT NULL)
         AND (NOT list_contains(u.used, 'temp_range') OR t.temp_range IS NOT NULL)
         AND (NOT list_contains(u.used, 'rh_mean') OR t.rh_mean IS NOT NULL)
         AND (NOT list_contains(u.used, 'precip_in') OR t.precip_in IS NOT NULL)
         AND (NOT list_contains(u.used, 'wind_mph') OR t.wind_mph IS NOT NULL)
         AND (NOT list_contains(u.used, 'CDH_mean') OR t.CDH_mean IS NOT NULL)
         AND (NOT list_contains(u.used, 'HDH_mean') OR t.HDH_mean IS NOT NULL)
         AND (NOT list_contains(u.used, 'load_lag168') OR t.load_lag168 IS NOT NULL)
         AND (NOT list_contains(u.used, 'load_roll_mean_24') OR t.load_roll_mean_24 IS NOT NULL)
         AND (NOT list_contains(u.used, 'load_roll_max_24') OR t.load_roll_max_24 IS NOT NULL)
         AND (NOT list_contains(u.used, 'temp_hour') OR t.temp_hour IS NOT NULL)
         AND (NOT list_contains(u.used, 'CDH_hour') OR t.CDH_hour IS NOT NULL)
         AND (NOT list_contains(u.used, 'HDH_hour') OR t.HDH_hour IS NOT NULL)
         AND (NOT list_contains(u.used, 'temp_weekend') OR t.temp_weekend IS NOT NULL)
         AND (NOT list_contains(u.used, 'hour_dow') OR t.hour_dow IS NOT NULL) AS ok
  FROM training_features t, u
), counts AS (
  SELECT zone, count(*) FILTER (WHERE ok) AS complete,
         count(*) FILTER (WHERE ok AND year IN (2019, 2022, 2023)) AS train_n,
         count(*) FILTER (WHERE ok AND year = 2024) AS test_n
  FROM flags GROUP BY zone
)
SELECT zone, complete, train_n, test_n,
       CASE WHEN complete < 100 THEN 'too_few_rows' WHEN train_n = 0 THEN 'no_training_rows' END AS reason,
       complete >= 100 AND train_n > 0 AS eligible
FROM counts
