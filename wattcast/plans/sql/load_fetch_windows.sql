-- Request windows of at most 30 days per requested range.
WITH r AS (SELECT DISTINCT window_start, window_end FROM load_feed_pages),
c AS (
  SELECT window_start, window_end, CAST(g AS DATE) AS chunk_start
  FROM r, generate_series(window_start, window_end, INTERVAL 30 DAY) AS t(g)
)
SELECT window_start, window_end, chunk_start,
       least(CAST(chunk_start + 29 AS DATE), window_end) AS chunk_end,
       strftime(chunk_start, '%Y-%m-%d') || ' 00:00' AS start_ept,
       strftime(least(CAST(chunk_start + 29 AS DATE), window_end) + 1, '%Y-%m-%d') || ' 00:00' AS end_ept
FROM c
