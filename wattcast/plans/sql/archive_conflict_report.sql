-- Area-hours (UTC) reported on more than one archive line.
WITH l AS (
  SELECT *, CAST(try_strptime(datetime_beginning_utc, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMPTZ) AS ts_utc
  FROM load_archive WHERE load_area <> 'RTO'
)
SELECT load_area, ts_utc, count(*) AS copies, count(DISTINCT mw) AS distinct_mw,
       arg_min_null(mw, (source_file, line_no)) AS kept_mw,
       arg_max_null(mw, (source_file, line_no)) AS last_mw,
       count(DISTINCT (source_file, datetime_beginning_utc, datetime_beginning_ept, nerc_region, mkt_region, zone, load_area, mw, is_verified)) = 1 AS exact_repeat
FROM l
GROUP BY load_area, ts_utc
HAVING count(*) > 1
