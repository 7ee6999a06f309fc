-- uses: current_load_snapshot
-- Actual against expected rows of the newest load-feed fetch.
WITH w AS (
  SELECT min(window_start) AS window_start, max(window_end) AS window_end
  FROM load_feed_pages WHERE window_end = (SELECT max(window_end) FROM load_feed_pages)
), hours AS (
  SELECT sum(CAST(epoch(timezone('America/New_York', (CAST(d AS DATE) + 1)::TIMESTAMP))
               - epoch(timezone('America/New_York', CAST(d AS DATE)::TIMESTAMP)) AS BIGINT) // 3600) AS hours
  FROM w, generate_series(w.window_start, w.window_end, INTERVAL 1 DAY) AS g(d)
), s AS (
  SELECT count(DISTINCT zone) AS zones, count(*) AS actual FROM current_load_snapshot
)
SELECT w.window_start, w.window_end, s.zones, CAST(hours.hours AS BIGINT) AS hours,
       s.zones * CAST(hours.hours AS BIGINT) AS expected, s.actual,
       s.zones * CAST(hours.hours AS BIGINT) - s.actual AS missing
FROM w, hours, s
