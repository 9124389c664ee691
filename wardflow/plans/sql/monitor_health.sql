-- One overall health row from approvals, the recall floor and table completeness.
WITH complete AS (
  SELECT 'model_registry' AS table_name, count(*)::BIGINT AS n_rows, CASE WHEN count(*) > 0 THEN 'OK' ELSE 'EMPTY' END AS status FROM model_registry
  UNION ALL SELECT 'fairness_reports', count(*), CASE WHEN count(*) > 0 THEN 'OK' ELSE 'EMPTY' END FROM fairness_reports
  UNION ALL SELECT 'feature_registry', count(*), CASE WHEN count(*) > 0 THEN 'OK' ELSE 'EMPTY' END FROM feature_registry
  UNION ALL SELECT 'llm_call_log', count(*), CASE WHEN count(*) > 0 THEN 'OK' ELSE 'EMPTY' END FROM llm_call_log
  UNION ALL SELECT 'predictions_audit', count(*), 'OK' FROM predictions_audit
), h AS (
  SELECT (SELECT coalesce(bool_or(approved), false) FROM model_registry) AS has_approved,
         (SELECT count(*) FILTER (WHERE approved AND recall IS NOT NULL AND recall < 0.85) = 0 FROM model_registry) AS recall_ok,
         (SELECT count(*) FILTER (WHERE status <> 'OK') = 0 FROM complete) AS tables_ok
)
SELECT has_approved, recall_ok, tables_ok,
       CASE WHEN has_approved AND recall_ok AND tables_ok THEN 'HEALTHY' ELSE 'ATTENTION_REQUIRED' END AS status
FROM h
