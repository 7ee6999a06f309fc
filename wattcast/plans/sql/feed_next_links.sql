-- Next-page link per page; a page without one is the last of its request.
WITH p AS (
  SELECT page_id, request_id, page_no,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM load_feed_pages
), nxt AS (
  SELECT page_id,
         list_filter(CAST(json_extract(j, '$.links') AS STRUCT(rel VARCHAR, href VARCHAR)[]), lambda x: lower(x.rel) = 'next')[1].href AS href
  FROM p
)
SELECT p.page_id, p.request_id, p.page_no, nullif(nxt.href, '') AS next_href, nullif(nxt.href, '') IS NULL AS is_last
FROM p JOIN nxt USING (page_id)
