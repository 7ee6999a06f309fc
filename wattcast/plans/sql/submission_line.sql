-- uses: forecast_feature_grid
-- The one-week persistence forecast as the single submission line.
WITH p AS (
  SELECT zone, hour, ts_local, coalesce(load_lag168, load_roll_mean_24) AS pl FROM forecast_feature_grid
), peaks AS (
  SELECT zone, arg_min(hour, (-pl, ts_local)) AS ph FROM p WHERE pl IS NOT NULL GROUP BY zone
), d AS (
  SELECT CAST(min(ts_local) AS DATE) AS date FROM p
)
SELECT d.date,
       strftime(d.date, '%Y-%m-%d')
       || ', ' || (SELECT string_agg(CAST(CAST(round_even(pl, 0) AS BIGINT) AS VARCHAR), ', ' ORDER BY zone, hour) FROM p)
       || ', ' || (SELECT string_agg(CAST(ph AS VARCHAR), ', ' ORDER BY zone) FROM peaks)
       || ', ' || (SELECT string_agg('0', ', ' ORDER BY zone) FROM peaks) AS line
FROM d
