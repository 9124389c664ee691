-- Served predictions and mean score per model, tier and UTC hour, one row per trace id.
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id) AS rn FROM predictions_audit) WHERE rn = 1
)
SELECT date_trunc('hour', created_at) AS window_start, model_version, risk_tier, count(*)::BIGINT AS n_predictions,
       avg(risk_score) AS mean_score
FROM once GROUP BY 1, 2, 3
