-- Clean items of every successful feed page, with the page's fetch and position.
WITH pages AS (
  SELECT * FROM load_feed_pages WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
), items AS (
  SELECT request_id, page_no, page_id, window_end, fetched_at, u.pos - 1 AS position, u.item
  FROM pages,
       unnest(CAST(json_extract(body, '$.items') AS STRUCT(datetime_beginning_ept VARCHAR, datetime_beginning_utc VARCHAR,
              load_area VARCHAR, zone VARCHAR, mw VARCHAR, is_verified VARCHAR)[])) WITH ORDINALITY AS u(item, pos)
)
SELECT request_id, page_no, page_id, position, window_end, fetched_at,
       item.load_area AS zone,
       try_strptime(item.datetime_beginning_ept, '%Y-%m-%dT%H:%M:%S') AS ts_local,
       CAST(try_strptime(item.datetime_beginning_utc, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMPTZ) AS ts_utc,
       try_cast(item.mw AS DOUBLE) AS load,
       CASE lower(item.is_verified) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_verified
FROM items
WHERE try_strptime(item.datetime_beginning_ept, '%Y-%m-%dT%H:%M:%S') IS NOT NULL AND try_cast(item.mw AS DOUBLE) IS NOT NULL
