-- Audit rows (one per trace id) whose tier disagrees with the tier of their score.
WITH a AS (SELECT DISTINCT ON (trace_id) * FROM predictions_audit)
SELECT trace_id, model_version, risk_score, risk_tier,
       CASE WHEN risk_score >= 0.58 THEN 'high' WHEN risk_score >= 0.30 THEN 'medium' ELSE 'low' END AS expected_tier
FROM a
WHERE risk_tier IS DISTINCT FROM
      (CASE WHEN risk_score >= 0.58 THEN 'high' WHEN risk_score >= 0.30 THEN 'medium' ELSE 'low' END)
