-- uses: training_features
-- Candidate hourly predictors with a value past the lag warm-up.
WITH counts AS (
  SELECT count(hour) AS hour, count(day_of_week) AS day_of_week, count(day_of_month) AS day_of_month,
         count(is_weekend) AS is_weekend, count(is_holiday) AS is_holiday, count(temp_mean) AS temp_mean,
         count(temp_max) AS temp_max, count(temp_range) AS temp_range, count(rh_mean) AS rh_mean,
         count(precip_in) AS precip_in, count(wind_mph) AS wind_mph, count(CDH_mean) AS CDH_mean,
         count(HDH_mean) AS HDH_mean, count(load_lag168) AS load_lag168, count(load_roll_mean_24) AS load_roll_mean_24,
         count(load_roll_max_24) AS load_roll_max_24, count(temp_hour) AS temp_hour, count(CDH_hour) AS CDH_hour,
         count(HDH_hour) AS HDH_hour, count(temp_weekend) AS temp_weekend, count(hour_dow) AS hour_dow
  FROM training_features WHERE load_lag168 IS NOT NULL
), long AS (
  UNPIVOT counts ON COLUMNS(*) INTO NAME feature VALUE non_null
), pos AS (
  SELECT unnest(['hour', 'day_of_week', 'day_of_month', 'is_weekend', 'is_holiday', 'temp_mean', 'temp_max',
                 'temp_range', 'rh_mean', 'precip_in', 'wind_mph', 'CDH_mean', 'HDH_mean', 'load_lag168',
                 'load_roll_mean_24', 'load_roll_max_24', 'temp_hour', 'CDH_hour', 'HDH_hour', 'temp_weekend',
                 'hour_dow']) AS feature,
         CAST(generate_subscripts(['hour', 'day_of_week', 'day_of_month', 'is_weekend', 'is_holiday', 'temp_mean',
                 'temp_max', 'temp_range', 'rh_mean', 'precip_in', 'wind_mph', 'CDH_mean', 'HDH_mean', 'load_lag168',
                 'load_roll_mean_24', 'load_roll_max_24', 'temp_hour', 'CDH_hour', 'HDH_hour', 'temp_weekend',
                 'hour_dow'], 1) AS INTEGER) AS position
)
SELECT pos.feature, pos.position, CAST(long.non_null AS BIGINT) AS non_null, long.non_null > 0 AS usable
FROM pos JOIN long ON pos.feature = long.feature
