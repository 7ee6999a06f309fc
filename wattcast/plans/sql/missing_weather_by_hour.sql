-- uses: forecast_feature_grid
-- Zones without a forecast temperature in each target hour, where any.
SELECT hour, count(*) FILTER (WHERE temp_mean IS NULL) AS zones_missing
FROM forecast_feature_grid GROUP BY hour HAVING count(*) FILTER (WHERE temp_mean IS NULL) > 0
