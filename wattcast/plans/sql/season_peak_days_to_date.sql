-- uses: current_load_snapshot
-- Each zone's two highest-load days in the newest fetch.
WITH days AS (
  SELECT zone, CAST(ts_local AS DATE) AS date, max(load) AS max_load,
         arg_min(hour(ts_local), (-load, ts_local)) AS peak_hour
  FROM current_load_snapshot
  WHERE zone <> 'RTO' AND load IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY max_load DESC, date) AS INTEGER) AS rank FROM days
)
SELECT zone, date, rank, max_load, CAST(peak_hour AS INTEGER) AS peak_hour FROM ranked WHERE rank <= 2
