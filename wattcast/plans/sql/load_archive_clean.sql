-- Clean hourly series: first line per (zone, local hour) in file order.
WITH parsed AS (
  SELECT load_area AS zone,
         try_strptime(datetime_beginning_ept, '%m/%d/%Y %I:%M:%S %p') AS ts_local,
         CAST(try_strptime(datetime_beginning_utc, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMPTZ) AS ts_utc,
         mw AS load, is_verified, source_file, line_no
  FROM load_archive
  WHERE load_area IS NOT NULL AND load_area <> 'RTO'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone, ts_local ORDER BY source_file, line_no) AS rn
  FROM parsed WHERE ts_local IS NOT NULL
)
SELECT zone, ts_local, ts_utc, load, is_verified,
       CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month
FROM ranked WHERE rn = 1
