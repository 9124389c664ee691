-- The three registry policies with their violation counts.
WITH p1 AS (
  SELECT coalesce(bool_or(approved), false) AS ok FROM model_registry
), p2 AS (
  SELECT count(*) FILTER (WHERE approved AND recall IS NOT NULL AND recall < 0.85) AS bad FROM model_registry
), p3 AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE trim(leakage_note) = '') AS bad FROM feature_registry
)
SELECT 1 AS policy_id, 'model_approved' AS policy, ok AS passed, CASE WHEN ok THEN 0 ELSE 1 END::BIGINT AS n_violations FROM p1
UNION ALL SELECT 2, 'approved_recall_floor', bad = 0, bad::BIGINT FROM p2
UNION ALL SELECT 3, 'feature_registry_documented', n > 0 AND bad = 0, bad::BIGINT FROM p3
