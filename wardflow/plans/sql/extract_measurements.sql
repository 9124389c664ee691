-- Lab events, one row each, item and unit split from the code, NaN as null.
WITH ev AS (
  SELECT *, CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind FROM event_log
)
SELECT subject_id, hadm_id, CASE WHEN len(string_split(code, '//')) >= 2 THEN string_split(code, '//')[2] END AS lab_itemid, CASE WHEN len(string_split(code, '//')) >= 3 THEN array_to_string(list_slice(string_split(code, '//'), 3, 1000000), '//') END AS lab_unit, time AS lab_time,
       CASE WHEN isnan(numeric_value) THEN NULL ELSE numeric_value END AS numeric_value, text_value,
       hadm_id IS NOT NULL AS linked
FROM ev WHERE kind = 'LAB'
