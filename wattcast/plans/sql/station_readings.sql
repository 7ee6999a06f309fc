-- Observed station hours decoded from the responses' parallel arrays, with the winning response's start_date.
WITH roster AS (
  SELECT zone, airport_code, 1.0 / count(*) OVER (PARTITION BY zone) AS weight
  FROM (SELECT load_area AS zone, airport_code, try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon
        FROM anchor_stations)
  WHERE zone IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), r AS (
  SELECT response_id, load_area AS zone, airport_code, requested_at, start_date,
         try_cast(json_extract(body, '$.hourly') AS STRUCT("time" VARCHAR[], temperature_2m DOUBLE[],
                  relative_humidity_2m DOUBLE[], precipitation DOUBLE[], wind_speed_10m DOUBLE[], wind_direction_10m DOUBLE[])) AS h
  FROM weather_payloads
  WHERE endpoint = 'archive' AND http_status < 400 AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT * FROM r
  WHERE len(h."time") > 0
    AND coalesce(len(h.temperature_2m), -1) = len(h."time")
    AND coalesce(len(h.relative_humidity_2m), -1) = len(h."time")
    AND coalesce(len(h.precipitation), -1) = len(h."time")
    AND coalesce(len(h.wind_speed_10m), -1) = len(h."time")
    AND coalesce(len(h.wind_direction_10m), -1) = len(h."time")
), readings AS (
  SELECT response_id, zone, airport_code, requested_at, start_date,
         CAST(try_strptime(h."time"[i], '%Y-%m-%dT%H:%M') AS TIMESTAMPTZ) AS ts_utc,
         h.temperature_2m[i] AS temp_F, h.relative_humidity_2m[i] AS rel_hum, h.precipitation[i] AS precip,
         h.wind_speed_10m[i] AS wind_mph, h.wind_direction_10m[i] AS deg
  FROM ok, range(1, len(h."time") + 1) AS t(i)
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, airport_code, ts_utc ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM readings WHERE ts_utc IS NOT NULL) WHERE rn = 1
)
SELECT l.zone, l.airport_code, l.ts_utc, timezone('America/New_York', l.ts_utc) AS ts_local,
       temp_F, rel_hum, coalesce(precip, 0.0) AS precip_in, wind_mph,
       CASE WHEN deg IS NULL THEN 'CALM'
            WHEN deg < 22.5 OR deg >= 337.5 THEN 'N'
            ELSE ['NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((deg - 22.5) / 45) AS INTEGER) + 1] END AS wind_dir,
       CASE WHEN temp_F IS NOT NULL THEN greatest(0.0, temp_F - 65.0) END AS CDH,
       CASE WHEN temp_F IS NOT NULL THEN greatest(0.0, 65.0 - temp_F) END AS HDH,
       r.weight, l.start_date
FROM latest l LEFT JOIN roster r ON l.zone = r.zone AND l.airport_code = r.airport_code
