-- Summary calls, fallbacks and fallback percentage (one decimal, half up).
SELECT count(*) AS n_calls,
       count(*) FILTER (WHERE coalesce(fallback_used, false)) AS n_fallbacks,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE floor(1000.0 * count(*) FILTER (WHERE coalesce(fallback_used, false)) / count(*) + 0.5) / 10 END
         AS fallback_pct
FROM llm_call_log
