-- uses: load_history_upsert
-- One-week persistence for every run scored against the final measured load.
WITH runs AS (
  SELECT run_id, as_of, CAST(CAST(timezone('America/New_York', as_of) AS DATE) + 1 AS TIMESTAMP) AS day_start
  FROM forecast_runs
), known AS (
  SELECT run_id, zone, ts_local, load FROM (
    SELECT r.run_id, h.zone, h.ts_local, h.load,
           row_number() OVER (PARTITION BY r.run_id, h.zone, h.ts_local ORDER BY h.ts_utc) AS rn
    FROM load_history_upsert h JOIN runs r ON (h.source = 'archive' OR h.fetched_at <= r.as_of) AND h.ts_local < r.day_start
  ) WHERE rn = 1
), grid AS (
  SELECT z.run_id, z.zone, r.day_start + to_hours(t.h) AS ts_local
  FROM (SELECT DISTINCT run_id, zone FROM known) z JOIN runs r ON z.run_id = r.run_id, range(0, 24) AS t(h)
), pred AS (
  SELECT g.run_id, g.zone, g.ts_local, k.load AS predicted
  FROM grid g LEFT JOIN known k ON k.run_id = g.run_id AND k.zone = g.zone AND k.ts_local = g.ts_local - INTERVAL 168 HOUR
), actual AS (
  SELECT zone, ts_local, load AS actual FROM (
    SELECT zone, ts_local, load, row_number() OVER (PARTITION BY zone, ts_local ORDER BY ts_utc) AS rn FROM load_history_upsert
  ) WHERE rn = 1 AND load IS NOT NULL
), e AS (
  SELECT p.run_id, p.zone, p.predicted - a.actual AS e, a.actual
  FROM pred p JOIN actual a ON a.zone = p.zone AND a.ts_local = p.ts_local
  WHERE p.predicted IS NOT NULL
)
SELECT run_id, zone, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       100 * avg(CASE WHEN actual <> 0 THEN abs(e / actual) END) AS mape,
       count(*) FILTER (WHERE actual = 0) AS zero_actual
FROM e GROUP BY run_id, zone
