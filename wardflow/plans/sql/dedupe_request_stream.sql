-- One row per request id: its first arrival's columns, arrival count and first
-- and last arrival times.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn,
         min(received_at) OVER (PARTITION BY request_id) AS first_received_at,
         max(received_at) OVER (PARTITION BY request_id) AS last_received_at,
         count(*) OVER (PARTITION BY request_id) AS n_arrivals
  FROM prediction_requests
)
SELECT request_id, hadm_id, endpoint, icd_families, requested_by, requested_at, first_received_at, last_received_at,
       n_arrivals::BIGINT AS n_arrivals
FROM ranked WHERE rn = 1
