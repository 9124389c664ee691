-- Subgroups tested (n >= 30) and flagged per model and dimension, plus 'ALL'.
WITH g AS (
  SELECT model_version, dimension,
         count(*) FILTER (WHERE n >= 30) AS n_tested,
         count(*) FILTER (WHERE n >= 30 AND coalesce(flagged_concern, false)) AS n_flagged
  FROM fairness_reports GROUP BY GROUPING SETS ((model_version, dimension), (model_version))
)
SELECT model_version, coalesce(dimension, 'ALL') AS dimension, n_tested, n_flagged,
       CASE WHEN n_tested = 0 THEN 'NO_DATA' WHEN n_flagged > 0 THEN 'FLAGGED' ELSE 'CLEAR' END AS verdict
FROM g
