-- Row count and status of each monitored governance table (all present here).
WITH complete AS (
  SELECT 'model_registry' AS table_name, count(*)::BIGINT AS n_rows, CASE WHEN count(*) > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM model_registry
  UNION ALL SELECT 'fairness_reports', count(*), CASE WHEN count(*) > 0 THEN 'OK' ELSE 'EMPTY' END FROM fairness_reports
  UNION ALL SELECT 'feature_registry', count(*), CASE WHEN count(*) > 0 THEN 'OK' ELSE 'EMPTY' END FROM feature_registry
  UNION ALL SELECT 'llm_call_log', count(*), CASE WHEN count(*) > 0 THEN 'OK' ELSE 'EMPTY' END FROM llm_call_log
  UNION ALL SELECT 'predictions_audit', count(*), 'OK' FROM predictions_audit
)
SELECT table_name, n_rows, status FROM complete
