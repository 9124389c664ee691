-- Summary calls, fallbacks and fallback share per UTC day.
SELECT CAST(created_at AS DATE) AS day, count(*)::BIGINT AS n_calls,
       count(*) FILTER (WHERE coalesce(fallback_used, false))::BIGINT AS n_fallbacks,
       count(*) FILTER (WHERE coalesce(fallback_used, false)) / count(*) AS fallback_share
FROM llm_call_log GROUP BY 1
