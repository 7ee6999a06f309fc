-- uses: training_features
-- The one-week lag scored as an hourly forecast on the 2024 season.
SELECT zone, count(*) AS test_n,
       sqrt(avg((load_lag168 - load) * (load_lag168 - load))) AS rmse,
       avg(abs(load_lag168 - load)) AS mae,
       100 * avg(CASE WHEN load <> 0 THEN abs((load_lag168 - load) / load) END) AS mape,
       count(*) FILTER (WHERE load = 0) AS zero_loads
FROM training_features
WHERE year = 2024 AND load IS NOT NULL AND load_lag168 IS NOT NULL
GROUP BY zone
