-- First admission event per visit (time nulls last, then code, then the four
-- visit attributes nulls first), with type and location split from the code.
WITH ev AS (
  SELECT *, CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind FROM event_log
)
SELECT hadm_id, subject_id, admit_time, admission_type, admission_location, insurance, language, marital_status, race
FROM (
  SELECT hadm_id, subject_id, time AS admit_time,
         CASE WHEN len(string_split(code, '//')) >= 2 THEN string_split(code, '//')[2] END AS admission_type,
         CASE WHEN len(string_split(code, '//')) >= 3 THEN array_to_string(list_slice(string_split(code, '//'), 3, 1000000), '//') END AS admission_location,
         insurance, language, marital_status, race,
         row_number() OVER (PARTITION BY hadm_id ORDER BY time ASC NULLS LAST, code,
                            insurance NULLS FIRST, language NULLS FIRST, marital_status NULLS FIRST,
                            race NULLS FIRST, subject_id) AS rn
  FROM ev WHERE kind = 'HOSPITAL_ADMISSION' AND hadm_id IS NOT NULL)
WHERE rn = 1
