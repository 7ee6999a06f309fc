-- Rows, zones, time span and null loads of the clean archive series.
WITH parsed AS (
  SELECT load_area AS zone,
         try_strptime(datetime_beginning_ept, '%m/%d/%Y %I:%M:%S %p') AS ts_local,
         mw AS load, source_file, line_no
  FROM load_archive WHERE load_area IS NOT NULL AND load_area <> 'RTO'
), clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, ts_local ORDER BY source_file, line_no) AS rn
    FROM parsed WHERE ts_local IS NOT NULL) WHERE rn = 1
)
SELECT count(*) AS rows, count(DISTINCT zone) AS zones, min(ts_local) AS first_ts, max(ts_local) AS last_ts,
       count(*) FILTER (WHERE load IS NULL) AS null_loads
FROM clean
