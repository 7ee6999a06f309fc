-- Usable stations with equal weights per load area.
WITH s AS (
  SELECT load_area AS zone, airport_code,
         coalesce(airport_code, '') || ' - ' || coalesce(airport_name, '') AS station,
         try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon
  FROM anchor_stations
)
SELECT zone, airport_code, station, lat, lon, 1.0 / count(*) OVER (PARTITION BY zone) AS weight
FROM s WHERE zone IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
