-- uses: feed_items
-- How successive fetches revise each zone's hours.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end, zone, ts_utc ORDER BY request_id, page_no, page_id, position) AS rn
    FROM feed_items) WHERE rn = 1
), per_hour AS (
  SELECT zone, ts_utc, count(DISTINCT window_end) AS fetches, count(DISTINCT load) AS n_values,
         max(load) AS hi, min(load) AS lo, arg_max(load, window_end) AS latest,
         arg_min(is_verified, window_end) AS first_verified, arg_max(is_verified, window_end) AS latest_verified
  FROM firsts GROUP BY zone, ts_utc
)
SELECT zone, count(*) AS hours, count(*) FILTER (WHERE fetches > 1) AS refetched,
       count(*) FILTER (WHERE n_values > 1) AS revised,
       max(CASE WHEN n_values > 1 AND latest <> 0 THEN (hi - lo) / abs(latest) END) AS max_rel_change,
       count(*) FILTER (WHERE first_verified = false AND latest_verified = true) AS verified_late
FROM per_hour GROUP BY zone
