-- Gap-filled hourly zone forecast for the local day after the latest run.
WITH run AS (
  SELECT run_id, as_of, CAST(timezone('UTC', as_of) AS DATE) AS issue_day,
         CAST(timezone('America/New_York', as_of) AS DATE) + 1 AS target_day
  FROM forecast_runs ORDER BY as_of DESC LIMIT 1
), bounds AS (
  SELECT *, timezone('America/New_York', CAST(target_day AS TIMESTAMP)) AS start_utc,
         timezone('America/New_York', CAST(target_day + 1 AS TIMESTAMP)) AS end_utc
  FROM run
), hours AS (
  SELECT unnest(generate_series(start_utc, end_utc - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ts_utc FROM bounds
), roster AS (
  SELECT zone, airport_code, 1.0 / count(*) OVER (PARTITION BY zone) AS weight
  FROM (SELECT load_area AS zone, airport_code, try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon
        FROM anchor_stations)
  WHERE zone IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), r AS (
  SELECT response_id, load_area AS zone, airport_code, requested_at,
         try_cast(json_extract(body, '$.hourly') AS STRUCT("time" VARCHAR[], temperature_2m DOUBLE[],
                  relative_humidity_2m DOUBLE[], precipitation DOUBLE[], wind_speed_10m DOUBLE[], wind_direction_10m DOUBLE[])) AS h
  FROM weather_payloads, bounds
  WHERE endpoint = 'forecast' AND start_date = bounds.issue_day
    AND http_status < 400 AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT * FROM r
  WHERE len(h."time") > 0
    AND coalesce(len(h.temperature_2m), -1) = len(h."time")
    AND coalesce(len(h.relative_humidity_2m), -1) = len(h."time")
    AND coalesce(len(h.precipitation), -1) = len(h."time")
    AND coalesce(len(h.wind_speed_10m), -1) = len(h."time")
    AND coalesce(len(h.wind_direction_10m), -1) = len(h."time")
), chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, airport_code ORDER BY requested_at DESC, response_id DESC) AS rn FROM ok
  ) WHERE rn = 1
), readings AS (
  SELECT zone, airport_code,
         CAST(try_strptime(h."time"[i], '%Y-%m-%dT%H:%M') AS TIMESTAMPTZ) AS ts_utc,
         h.temperature_2m[i] AS temp_F, h.relative_humidity_2m[i] AS rel_hum, h.precipitation[i] AS precip,
         h.wind_speed_10m[i] AS wind_mph, h.wind_direction_10m[i] AS deg
  FROM chosen, range(1, len(h."time") + 1) AS t(i)
), measured AS (
  SELECT zone, airport_code, ts_utc, temp_F, rel_hum, coalesce(precip, 0.0) AS precip_in, wind_mph,
         CASE WHEN deg IS NULL THEN 'CALM'
              WHEN deg < 22.5 OR deg >= 337.5 THEN 'N'
              ELSE ['NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][CAST(floor((deg - 22.5) / 45) AS INTEGER) + 1] END AS wind_dir,
         CASE WHEN temp_F IS NOT NULL THEN greatest(0.0, temp_F - 65.0) END AS CDH,
         CASE WHEN temp_F IS NOT NULL THEN greatest(0.0, 65.0 - temp_F) END AS HDH
  FROM readings, bounds
  WHERE readings.ts_utc >= bounds.start_utc AND readings.ts_utc < bounds.end_utc
), station_grid AS (
  SELECT s.zone, s.airport_code, hours.ts_utc,
         m.temp_F, m.rel_hum, m.precip_in, m.wind_mph, m.wind_dir, m.CDH, m.HDH,
         row_number() OVER (PARTITION BY s.zone, s.airport_code ORDER BY hours.ts_utc) AS pos
  FROM (SELECT DISTINCT zone, airport_code FROM measured) s
  CROSS JOIN hours
  LEFT JOIN measured m ON m.zone = s.zone AND m.airport_code = s.airport_code AND m.ts_utc = hours.ts_utc
), station_marks AS (
  SELECT *,
         max(CASE WHEN temp_F IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_F_pp,
         last_value(temp_F IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_F_pv,
         min(CASE WHEN temp_F IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_F_np,
         first_value(temp_F IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_F_nv,
         max(CASE WHEN rel_hum IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rel_hum_pp,
         last_value(rel_hum IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rel_hum_pv,
         min(CASE WHEN rel_hum IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rel_hum_np,
         first_value(rel_hum IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rel_hum_nv,
         max(CASE WHEN precip_in IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS precip_in_pp,
         last_value(precip_in IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS precip_in_pv,
         min(CASE WHEN precip_in IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS precip_in_np,
         first_value(precip_in IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS precip_in_nv,
         max(CASE WHEN wind_mph IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_mph_pp,
         last_value(wind_mph IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_mph_pv,
         min(CASE WHEN wind_mph IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_mph_np,
         first_value(wind_mph IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_mph_nv,
         max(CASE WHEN CDH IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CDH_pp,
         last_value(CDH IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CDH_pv,
         min(CASE WHEN CDH IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS CDH_np,
         first_value(CDH IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS CDH_nv,
         max(CASE WHEN HDH IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HDH_pp,
         last_value(HDH IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HDH_pv,
         min(CASE WHEN HDH IS NOT NULL THEN pos END) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS HDH_np,
         first_value(HDH IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS HDH_nv,
         last_value(nullif(wind_dir, '') IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dir_fwd,
         first_value(nullif(wind_dir, '') IGNORE NULLS) OVER (PARTITION BY zone, airport_code ORDER BY ts_utc
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS dir_bwd
  FROM station_grid
), station_filled AS (
  SELECT zone, airport_code, ts_utc,
       CASE WHEN temp_F IS NOT NULL THEN temp_F WHEN temp_F_pp IS NOT NULL AND temp_F_np IS NOT NULL THEN (1.0 - (CAST(pos - temp_F_pp AS DOUBLE) / (temp_F_np - temp_F_pp))) * temp_F_pv + (CAST(pos - temp_F_pp AS DOUBLE) / (temp_F_np - temp_F_pp)) * temp_F_nv ELSE coalesce(temp_F_pv, temp_F_nv) END AS temp_F,
       CASE WHEN rel_hum IS NOT NULL THEN rel_hum WHEN rel_hum_pp IS NOT NULL AND rel_hum_np IS NOT NULL THEN (1.0 - (CAST(pos - rel_hum_pp AS DOUBLE) / (rel_hum_np - rel_hum_pp))) * rel_hum_pv + (CAST(pos - rel_hum_pp AS DOUBLE) / (rel_hum_np - rel_hum_pp)) * rel_hum_nv ELSE coalesce(rel_hum_pv, rel_hum_nv) END AS rel_hum,
       CASE WHEN precip_in IS NOT NULL THEN precip_in WHEN precip_in_pp IS NOT NULL AND precip_in_np IS NOT NULL THEN (1.0 - (CAST(pos - precip_in_pp AS DOUBLE) / (precip_in_np - precip_in_pp))) * precip_in_pv + (CAST(pos - precip_in_pp AS DOUBLE) / (precip_in_np - precip_in_pp)) * precip_in_nv ELSE coalesce(precip_in_pv, precip_in_nv) END AS precip_in,
       CASE WHEN wind_mph IS NOT NULL THEN wind_mph WHEN wind_mph_pp IS NOT NULL AND wind_mph_np IS NOT NULL THEN (1.0 - (CAST(pos - wind_mph_pp AS DOUBLE) / (wind_mph_np - wind_mph_pp))) * wind_mph_pv + (CAST(pos - wind_mph_pp AS DOUBLE) / (wind_mph_np - wind_mph_pp)) * wind_mph_nv ELSE coalesce(wind_mph_pv, wind_mph_nv) END AS wind_mph,
       CASE WHEN CDH IS NOT NULL THEN CDH WHEN CDH_pp IS NOT NULL AND CDH_np IS NOT NULL THEN (1.0 - (CAST(pos - CDH_pp AS DOUBLE) / (CDH_np - CDH_pp))) * CDH_pv + (CAST(pos - CDH_pp AS DOUBLE) / (CDH_np - CDH_pp)) * CDH_nv ELSE coalesce(CDH_pv, CDH_nv) END AS CDH,
       CASE WHEN HDH IS NOT NULL THEN HDH WHEN HDH_pp IS NOT NULL AND HDH_np IS NOT NULL THEN (1.0 - (CAST(pos - HDH_pp AS DOUBLE) / (HDH_np - HDH_pp))) * HDH_pv + (CAST(pos - HDH_pp AS DOUBLE) / (HDH_np - HDH_pp)) * HDH_nv ELSE coalesce(HDH_pv, HDH_nv) END AS HDH,
       coalesce(dir_fwd, dir_bwd) AS wind_dir
  FROM station_marks
), weighted AS (
  SELECT f.*, ro.weight FROM station_filled f
  JOIN roster ro ON f.zone = ro.zone AND f.airport_code = ro.airport_code
), zone_rows AS (
  SELECT zone, ts_utc,
         sum(temp_F * weight) / sum(CASE WHEN temp_F IS NOT NULL THEN weight END) AS temp_mean,
         max(temp_F) AS temp_max, max(temp_F) - min(temp_F) AS temp_range,
         sum(rel_hum * weight) / sum(CASE WHEN rel_hum IS NOT NULL THEN weight END) AS rh_mean,
         max(precip_in) AS precip_in,
         sum(wind_mph * weight) / sum(CASE WHEN wind_mph IS NOT NULL THEN weight END) AS wind_mph,
         sum(CDH * weight) / sum(CASE WHEN CDH IS NOT NULL THEN weight END) AS CDH_mean,
         sum(HDH * weight) / sum(CASE WHEN HDH IS NOT NULL THEN weight END) AS HDH_mean
  FROM weighted GROUP BY zone, ts_utc
), zone_grid AS (
  SELECT z.zone, hours.ts_utc,
         m.temp_mean, m.temp_max, m.temp_range, m.rh_mean, m.precip_in, m.wind_mph, m.CDH_mean, m.HDH_mean,
         row_number() OVER (PARTITION BY z.zone ORDER BY hours.ts_utc) AS pos
  FROM (SELECT DISTINCT zone FROM zone_rows) z
  CROSS JOIN hours
  LEFT JOIN zone_rows m ON m.zone = z.zone AND m.ts_utc = hours.ts_utc
), zone_marks AS (
  SELECT *,
         max(CASE WHEN temp_mean IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_mean_pp,
         last_value(temp_mean IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_mean_pv,
         min(CASE WHEN temp_mean IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_mean_np,
         first_value(temp_mean IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_mean_nv,
         max(CASE WHEN temp_max IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_max_pp,
         last_value(temp_max IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_max_pv,
         min(CASE WHEN temp_max IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_max_np,
         first_value(temp_max IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_max_nv,
         max(CASE WHEN temp_range IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_range_pp,
         last_value(temp_range IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_range_pv,
         min(CASE WHEN temp_range IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_range_np,
         first_value(temp_range IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_range_nv,
         max(CASE WHEN rh_mean IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rh_mean_pp,
         last_value(rh_mean IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rh_mean_pv,
         min(CASE WHEN rh_mean IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rh_mean_np,
         first_value(rh_mean IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rh_mean_nv,
         max(CASE WHEN precip_in IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS precip_in_pp,
         last_value(precip_in IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS precip_in_pv,
         min(CASE WHEN precip_in IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS precip_in_np,
         first_value(precip_in IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS precip_in_nv,
         max(CASE WHEN wind_mph IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_mph_pp,
         last_value(wind_mph IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wind_mph_pv,
         min(CASE WHEN wind_mph IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_mph_np,
         first_value(wind_mph IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS wind_mph_nv,
         max(CASE WHEN CDH_mean IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CDH_mean_pp,
         last_value(CDH_mean IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CDH_mean_pv,
         min(CASE WHEN CDH_mean IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS CDH_mean_np,
         first_value(CDH_mean IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS CDH_mean_nv,
         max(CASE WHEN HDH_mean IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HDH_mean_pp,
         last_value(HDH_mean IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HDH_mean_pv,
         min(CASE WHEN HDH_mean IS NOT NULL THEN pos END) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS HDH_mean_np,
         first_value(HDH_mean IGNORE NULLS) OVER (PARTITION BY zone ORDER BY ts_utc ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS HDH_mean_nv
  FROM zone_grid
)
SELECT zone, ts_utc, timezone('America/New_York', ts_utc) AS ts_local,
       CASE WHEN temp_mean IS NOT NULL THEN temp_mean WHEN temp_mean_pp IS NOT NULL AND temp_mean_np IS NOT NULL THEN (1.0 - (CAST(pos - temp_mean_pp AS DOUBLE) / (temp_mean_np - temp_mean_pp))) * temp_mean_pv + (CAST(pos - temp_mean_pp AS DOUBLE) / (temp_mean_np - temp_mean_pp)) * temp_mean_nv ELSE coalesce(temp_mean_pv, temp_mean_nv) END AS temp_mean,
       CASE WHEN temp_max IS NOT NULL THEN temp_max WHEN temp_max_pp IS NOT NULL AND temp_max_np IS NOT NULL THEN (1.0 - (CAST(pos - temp_max_pp AS DOUBLE) / (temp_max_np - temp_max_pp))) * temp_max_pv + (CAST(pos - temp_max_pp AS DOUBLE) / (temp_max_np - temp_max_pp)) * temp_max_nv ELSE coalesce(temp_max_pv, temp_max_nv) END AS temp_max,
       CASE WHEN temp_range IS NOT NULL THEN temp_range WHEN temp_range_pp IS NOT NULL AND temp_range_np IS NOT NULL THEN (1.0 - (CAST(pos - temp_range_pp AS DOUBLE) / (temp_range_np - temp_range_pp))) * temp_range_pv + (CAST(pos - temp_range_pp AS DOUBLE) / (temp_range_np - temp_range_pp)) * temp_range_nv ELSE coalesce(temp_range_pv, temp_range_nv) END AS temp_range,
       CASE WHEN rh_mean IS NOT NULL THEN rh_mean WHEN rh_mean_pp IS NOT NULL AND rh_mean_np IS NOT NULL THEN (1.0 - (CAST(pos - rh_mean_pp AS DOUBLE) / (rh_mean_np - rh_mean_pp))) * rh_mean_pv + (CAST(pos - rh_mean_pp AS DOUBLE) / (rh_mean_np - rh_mean_pp)) * rh_mean_nv ELSE coalesce(rh_mean_pv, rh_mean_nv) END AS rh_mean,
       CASE WHEN precip_in IS NOT NULL THEN precip_in WHEN precip_in_pp IS NOT NULL AND precip_in_np IS NOT NULL THEN (1.0 - (CAST(pos - precip_in_pp AS DOUBLE) / (precip_in_np - precip_in_pp))) * precip_in_pv + (CAST(pos - precip_in_pp AS DOUBLE) / (precip_in_np - precip_in_pp)) * precip_in_nv ELSE coalesce(precip_in_pv, precip_in_nv) END AS precip_in,
       CASE WHEN wind_mph IS NOT NULL THEN wind_mph WHEN wind_mph_pp IS NOT NULL AND wind_mph_np IS NOT NULL THEN (1.0 - (CAST(pos - wind_mph_pp AS DOUBLE) / (wind_mph_np - wind_mph_pp))) * wind_mph_pv + (CAST(pos - wind_mph_pp AS DOUBLE) / (wind_mph_np - wind_mph_pp)) * wind_mph_nv ELSE coalesce(wind_mph_pv, wind_mph_nv) END AS wind_mph,
       CASE WHEN CDH_mean IS NOT NULL THEN CDH_mean WHEN CDH_mean_pp IS NOT NULL AND CDH_mean_np IS NOT NULL THEN (1.0 - (CAST(pos - CDH_mean_pp AS DOUBLE) / (CDH_mean_np - CDH_mean_pp))) * CDH_mean_pv + (CAST(pos - CDH_mean_pp AS DOUBLE) / (CDH_mean_np - CDH_mean_pp)) * CDH_mean_nv ELSE coalesce(CDH_mean_pv, CDH_mean_nv) END AS CDH_mean,
       CASE WHEN HDH_mean IS NOT NULL THEN HDH_mean WHEN HDH_mean_pp IS NOT NULL AND HDH_mean_np IS NOT NULL THEN (1.0 - (CAST(pos - HDH_mean_pp AS DOUBLE) / (HDH_mean_np - HDH_mean_pp))) * HDH_mean_pv + (CAST(pos - HDH_mean_pp AS DOUBLE) / (HDH_mean_np - HDH_mean_pp)) * HDH_mean_nv ELSE coalesce(HDH_mean_pv, HDH_mean_nv) END AS HDH_mean
FROM zone_marks
