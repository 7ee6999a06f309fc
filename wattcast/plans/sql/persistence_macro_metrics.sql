-- uses: persistence_metrics
-- Unweighted means of the per-zone persistence errors.
SELECT count(*) AS zones, avg(rmse) AS rmse, avg(mae) AS mae, avg(mape) AS mape FROM persistence_metrics
