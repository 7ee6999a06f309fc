-- uses: load_archive_clean, feed_items
-- Archive rows and every fetched item; per (zone, ts_utc) the latest fetch wins, then feed order, then the archive.
WITH candidates AS (
  SELECT zone, ts_utc, ts_local, load, is_verified, 'feed' AS source, fetched_at,
         1 AS p, request_id, page_no, page_id, position
  FROM feed_items WHERE zone <> 'RTO' AND ts_utc IS NOT NULL
  UNION ALL
  SELECT zone, ts_utc, ts_local, load, is_verified, 'archive' AS source, CAST(NULL AS TIMESTAMPTZ) AS fetched_at,
         0 AS p, 0, 0, 0, 0
  FROM load_archive_clean WHERE ts_utc IS NOT NULL
)
SELECT zone, ts_utc, ts_local, load, is_verified, source, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, ts_utc
                               ORDER BY p DESC, fetched_at DESC NULLS LAST, request_id, page_no, page_id, position) AS rn
  FROM candidates
) WHERE rn = 1
