-- uses: load_history_upsert, zone_weather_forecast
-- 24 hourly feature rows per zone for the local day after the latest run.
WITH run AS (
  SELECT as_of, CAST(CAST(timezone('America/New_York', as_of) AS DATE) + 1 AS TIMESTAMP) AS day_start
  FROM forecast_runs ORDER BY as_of DESC LIMIT 1
), known AS (
  SELECT zone, ts_local, load FROM (
    SELECT h.zone, h.ts_local, h.load, row_number() OVER (PARTITION BY h.zone, h.ts_local ORDER BY h.ts_utc) AS rn
    FROM load_history_upsert h, run
    WHERE (h.source = 'archive' OR h.fetched_at <= run.as_of) AND h.ts_local < run.day_start
  ) WHERE rn = 1
), grid AS (
  SELECT z.zone, run.day_start + to_hours(t.h) AS ts_local
  FROM (SELECT DISTINCT zone FROM known) z, run, range(0, 24) AS t(h)
), levels AS (
  SELECT zone, avg(load) AS load_roll_mean_24, max(load) AS load_roll_max_24 FROM (
    SELECT zone, load, row_number() OVER (PARTITION BY zone ORDER BY ts_local DESC) AS rn FROM known WHERE load IS NOT NULL
  ) WHERE rn <= 24 GROUP BY zone
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, ts_local ORDER BY ts_utc) AS rn FROM zone_weather_forecast
  ) WHERE rn = 1
), f AS (
  SELECT g.zone, g.ts_local,
         CAST(hour(g.ts_local) AS INTEGER) AS hour, CAST(isodow(g.ts_local) AS INTEGER) AS day_of_week,
         CAST(day(g.ts_local) AS INTEGER) AS day_of_month, isodow(g.ts_local) >= 6 AS is_weekend,
         day(g.ts_local) BETWEEN 22 AND 28 AS is_holiday,
         w.temp_mean, w.temp_max, w.temp_range, w.rh_mean, w.precip_in, w.wind_mph, w.CDH_mean, w.HDH_mean,
         k.load AS load_lag168, l.load_roll_mean_24, l.load_roll_max_24
  FROM grid g
  LEFT JOIN w ON w.zone = g.zone AND w.ts_local = g.ts_local
  LEFT JOIN known k ON k.zone = g.zone AND k.ts_local = g.ts_local - INTERVAL 168 HOUR
  LEFT JOIN levels l ON l.zone = g.zone
)
SELECT *, temp_mean * hour AS temp_hour, CDH_mean * hour AS CDH_hour, HDH_mean * hour AS HDH_hour,
       temp_mean * CAST(is_weekend AS INTEGER) AS temp_weekend, hour * day_of_week AS hour_dow
FROM f
