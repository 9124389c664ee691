-- Population stability index of served scores per model against the baseline distribution.
WITH a AS (SELECT DISTINCT ON (trace_id) model_version, risk_score FROM predictions_audit),
b AS (
  SELECT model_version,
         CASE WHEN risk_score >= 0 AND risk_score <= 1 THEN greatest(1, CAST(ceil(risk_score * 10 - 1e-9) AS INTEGER)) END AS bin
  FROM a
), n AS (SELECT model_version, count(*) AS n FROM b GROUP BY model_version),
e AS (SELECT unnest(range(1, 11)) AS bin, unnest([0.35, 0.25, 0.15, 0.08, 0.06, 0.04, 0.03, 0.02, 0.01, 0.01]) AS e),
grid AS (SELECT n.model_version, n.n, e.bin, e.e FROM n, e),
cnt AS (SELECT model_version, bin, count(*) AS c FROM b WHERE bin IS NOT NULL GROUP BY ALL),
p AS (
  SELECT g.model_version, g.n,
         sum((coalesce(c, 0) / g.n - g.e) * ln((coalesce(c, 0) / g.n + 1e-6) / (g.e + 1e-6))) AS psi
  FROM grid g LEFT JOIN cnt USING (model_version, bin) GROUP BY g.model_version, g.n
)
SELECT model_version, n, CASE WHEN n >= 30 THEN psi END AS psi,
       CASE WHEN n < 30 THEN 'INSUFFICIENT_DATA' WHEN psi < 0.10 THEN 'LOW' WHEN psi < 0.25 THEN 'MODERATE' ELSE 'HIGH' END
         AS status
FROM p
