-- Diagnosis events with a visit id, one row each, version and code split from the code.
WITH ev AS (
  SELECT *, CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind FROM event_log
)
SELECT subject_id, hadm_id, CASE WHEN len(string_split(code, '//')) >= 3 THEN string_split(code, '//')[3] END AS icd_version, CASE WHEN len(string_split(code, '//')) >= 4 THEN array_to_string(list_slice(string_split(code, '//'), 4, 1000000), '//') END AS icd_code, time AS dx_time
FROM ev WHERE kind = 'DIAGNOSIS' AND hadm_id IS NOT NULL
