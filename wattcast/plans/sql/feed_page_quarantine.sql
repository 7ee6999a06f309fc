-- Failed feed pages and unusable items, each with a reason.
WITH p AS (
  SELECT page_id, http_status, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.items') END AS items
  FROM load_feed_pages
), pages AS (
  SELECT page_id, items,
         CASE WHEN http_status >= 400 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) OR items IS NULL OR json_type(items) = 'NULL' THEN 'bad_body' END AS reason
  FROM p
), items AS (
  SELECT page_id, CAST(u.pos - 1 AS INTEGER) AS position, u.item
  FROM pages, unnest(CAST(items AS STRUCT(datetime_beginning_ept VARCHAR, datetime_beginning_utc VARCHAR,
              load_area VARCHAR, zone VARCHAR, mw VARCHAR, is_verified VARCHAR)[])) WITH ORDINALITY AS u(item, pos)
  WHERE reason IS NULL
)
SELECT page_id, CAST(NULL AS INTEGER) AS position, reason FROM pages WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, position,
       CASE WHEN try_strptime(item.datetime_beginning_ept, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
            WHEN try_cast(item.mw AS DOUBLE) IS NULL THEN 'bad_mw' END AS reason
FROM items
WHERE try_strptime(item.datetime_beginning_ept, '%Y-%m-%dT%H:%M:%S') IS NULL OR try_cast(item.mw AS DOUBLE) IS NULL
