-- uses: feed_items
-- Latest fetched value of every area-hour over all successful pages.
SELECT zone, ts_utc, ts_local, load, is_verified, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, ts_utc
                               ORDER BY fetched_at DESC, request_id, page_no, page_id, position) AS rn
  FROM feed_items WHERE zone <> 'RTO' AND ts_utc IS NOT NULL
) WHERE rn = 1
