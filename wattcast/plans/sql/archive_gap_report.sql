-- Present against expected November wall-clock hours per zone and year.
WITH parsed AS (
  SELECT load_area AS zone,
         try_strptime(datetime_beginning_ept, '%m/%d/%Y %I:%M:%S %p') AS ts_local,
         mw AS load, source_file, line_no
  FROM load_archive WHERE load_area IS NOT NULL AND load_area <> 'RTO'
), clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, ts_local ORDER BY source_file, line_no) AS rn
    FROM parsed WHERE ts_local IS NOT NULL) WHERE rn = 1
), present AS (
  SELECT zone, CAST(year(ts_local) AS INTEGER) AS year, count(load) AS present
  FROM clean WHERE month(ts_local) = 11 GROUP BY ALL
), days AS (
  SELECT y.year, d::DATE AS day
  FROM (SELECT DISTINCT year FROM present) y,
       generate_series(make_date(y.year, 11, 1), make_date(y.year, 11, 30), INTERVAL 1 DAY) AS g(d)
), expected AS (
  SELECT year,
         sum(least(24, CAST(epoch(timezone('America/New_York', (day + 1)::TIMESTAMP))
                          - epoch(timezone('America/New_York', day::TIMESTAMP)) AS BIGINT) // 3600)) AS expected
  FROM days GROUP BY year
)
SELECT p.zone, p.year, CAST(e.expected AS BIGINT) AS expected, p.present, CAST(e.expected - p.present AS BIGINT) AS missing
FROM present p JOIN expected e USING (year)
