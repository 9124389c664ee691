-- The 20 lab items with most numeric readings among visit-linked lab rows.
WITH labs AS (
  SELECT string_split(code, '//')[2] AS lab_itemid,
         CASE WHEN isnan(numeric_value) THEN NULL ELSE numeric_value END AS v
  FROM event_log
  WHERE (CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END) = 'LAB'
    AND hadm_id IS NOT NULL
), per AS (
  SELECT lab_itemid, count(v) AS n_numeric, count(*) AS n_total FROM labs
  WHERE lab_itemid IS NOT NULL GROUP BY lab_itemid
)
SELECT CAST(row_number() OVER (ORDER BY n_numeric DESC, lab_itemid) AS INTEGER) AS rank, lab_itemid, n_numeric, n_total
FROM per ORDER BY n_numeric DESC, lab_itemid LIMIT 20
