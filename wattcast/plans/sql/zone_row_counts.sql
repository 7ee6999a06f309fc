-- uses: training_features
-- Feature rows per zone and season.
SELECT zone, year, count(*) AS rows, count(temp_mean) AS with_weather, count(load_lag168) AS with_lag
FROM training_features GROUP BY zone, year
