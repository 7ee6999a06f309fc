-- Clean unique load of the newest fetch: first item per (zone, local hour) in feed order.
WITH pages AS (
  SELECT * FROM load_feed_pages
  WHERE window_end = (SELECT max(window_end) FROM load_feed_pages)
    AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
), items AS (
  SELECT request_id, page_no, page_id, u.pos - 1 AS position, u.item
  FROM pages,
       unnest(CAST(json_extract(body, '$.items') AS STRUCT(datetime_beginning_ept VARCHAR, datetime_beginning_utc VARCHAR,
              load_area VARCHAR, zone VARCHAR, mw VARCHAR, is_verified VARCHAR)[])) WITH ORDINALITY AS u(item, pos)
), clean AS (
  SELECT request_id, page_no, page_id, position,
         item.load_area AS zone,
         try_strptime(item.datetime_beginning_ept, '%Y-%m-%dT%H:%M:%S') AS ts_local,
         CAST(try_strptime(item.datetime_beginning_utc, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMPTZ) AS ts_utc,
         try_cast(item.mw AS DOUBLE) AS load,
         CASE lower(item.is_verified) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_verified
  FROM items
)
SELECT zone, ts_local, ts_utc, load, is_verified FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, ts_local ORDER BY request_id, page_no, page_id, position) AS rn
  FROM clean WHERE ts_local IS NOT NULL AND load IS NOT NULL
) WHERE rn = 1
