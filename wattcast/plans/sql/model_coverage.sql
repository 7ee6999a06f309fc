-- uses: load_history_upsert, eligible_training_zones
-- Zones of the latest run's grid, with or without a trained hourly model.
WITH run AS (
  SELECT as_of, CAST(CAST(timezone('America/New_York', as_of) AS DATE) + 1 AS TIMESTAMP) AS day_start
  FROM forecast_runs ORDER BY as_of DESC LIMIT 1
), zones AS (
  SELECT DISTINCT h.zone FROM load_history_upsert h, run
  WHERE (h.source = 'archive' OR h.fetched_at <= run.as_of) AND h.ts_local < run.day_start
)
SELECT z.zone, coalesce(e.eligible, false) AS has_model, NOT coalesce(e.eligible, false) AS fallback
FROM zones z LEFT JOIN eligible_training_zones e ON z.zone = e.zone
