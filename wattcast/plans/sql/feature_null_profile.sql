-- uses: training_features
-- Null count and share of every feature column (NaN is not null).
WITH c AS (
  SELECT count(*) - count(COLUMNS(*)) FROM training_features
), r AS (
  SELECT count(*) AS n FROM training_features
), long AS (
  UNPIVOT c ON COLUMNS(*) INTO NAME "column" VALUE nulls
)
SELECT long."column", r.n AS "rows", CAST(long.nulls AS BIGINT) AS nulls,
       CASE WHEN r.n > 0 THEN 100.0 * long.nulls / r.n END AS pct
FROM long, r
