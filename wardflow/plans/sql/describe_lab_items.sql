-- Dictionary description of every lab item (smallest matching code, then
-- description), trimmed, with a generated text when missing or blank.
WITH ev AS (
  SELECT *, CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind FROM event_log
), items AS (
  SELECT DISTINCT string_split(code, '//')[2] AS lab_itemid FROM ev
  WHERE kind = 'LAB' AND len(string_split(code, '//')) >= 2
), matched AS (
  SELECT i.lab_itemid, d.description,
         row_number() OVER (PARTITION BY i.lab_itemid ORDER BY d.code, d.description NULLS LAST) AS rn
  FROM items i JOIN code_dictionary d
    ON d.code = 'LAB//' || i.lab_itemid OR starts_with(d.code, 'LAB//' || i.lab_itemid || '//')
)
SELECT i.lab_itemid,
       CASE WHEN m.description IS NULL OR trim(m.description) = '' THEN 'Lab item ' || i.lab_itemid
            ELSE trim(m.description) END AS description
FROM items i LEFT JOIN (SELECT * FROM matched WHERE rn = 1) m USING (lab_itemid)
