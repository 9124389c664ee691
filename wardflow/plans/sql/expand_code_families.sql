-- Cleaned family list (trimmed, non-empty, first appearance kept, default when
-- empty) and condition names of each summary request's first arrival.
WITH req AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM prediction_requests WHERE endpoint = 'rag_summary') WHERE rn = 1
), p AS (
  SELECT request_id, list_filter(list_transform(string_split(coalesce(icd_families, ''), ','), lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), lambda x: x <> '') AS pieces FROM req
), f AS (
  SELECT request_id,
         CASE WHEN len(list_filter(pieces, lambda x, i: NOT list_contains(list_slice(pieces, 1, i - 1), x))) = 0 THEN ['readmission', 'general']
              ELSE list_filter(pieces, lambda x, i: NOT list_contains(list_slice(pieces, 1, i - 1), x)) END AS fams
  FROM p
), m AS (
  SELECT request_id, fams, list_transform(fams, lambda f: CASE substr(f, 1, 3) WHEN 'I50' THEN 'heart failure' WHEN '428' THEN 'heart failure' WHEN 'J44' THEN 'COPD' WHEN '491' THEN 'COPD' WHEN '492' THEN 'COPD' WHEN '496' THEN 'COPD' WHEN 'N18' THEN 'chronic kidney disease' WHEN '585' THEN 'chronic kidney disease' WHEN 'A41' THEN 'sepsis' WHEN '038' THEN 'sepsis' WHEN 'I21' THEN 'acute myocardial infarction' WHEN '410' THEN 'acute myocardial infarction' ELSE f END) AS terms FROM f
)
SELECT request_id, fams AS icd_families, list_filter(terms, lambda x, i: NOT list_contains(list_slice(terms, 1, i - 1), x)) AS condition_terms FROM m
