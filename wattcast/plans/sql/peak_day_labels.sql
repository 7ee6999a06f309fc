-- uses: daily_peak_summary
-- The two highest-load valid days of each zone and season.
SELECT *, CAST(CASE WHEN rank_in_year <= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_peak_day FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY zone, year ORDER BY max_load DESC, date) AS INTEGER) AS rank_in_year
  FROM daily_peak_summary
  WHERE max_temp IS NOT NULL AND isfinite(max_temp) AND mean_temp IS NOT NULL AND max_load IS NOT NULL
)
