-- One request per usable station and period.
WITH s AS (
  SELECT load_area AS zone, airport_code, try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon
  FROM anchor_stations
), roster AS (
  SELECT * FROM s WHERE zone IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), runs AS (
  SELECT CAST(timezone('UTC', as_of) AS DATE) AS day FROM forecast_runs
), periods AS (
  SELECT 'archive' AS endpoint, make_date(y, 11, 1) AS start_date, make_date(y, 11, 30) AS end_date
  FROM (VALUES (2019), (2022), (2023), (2024)) v(y)
  UNION ALL
  SELECT 'archive', make_date(year(max(day)), 11, 1), max(day) FROM runs
  UNION ALL
  SELECT DISTINCT 'forecast', day, day + 2 FROM runs
)
SELECT zone, airport_code, endpoint, start_date, CAST(end_date AS DATE) AS end_date,
       CAST(round(CAST(lat AS DECIMAL(20, 10)), 4) AS DOUBLE) AS latitude,
       CAST(round(CAST(lon AS DECIMAL(20, 10)), 4) AS DOUBLE) AS longitude
FROM roster, periods
