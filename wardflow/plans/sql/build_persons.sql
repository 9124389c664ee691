-- Patients with a gender event: gender, age at first admitted stay, deceased flag.
WITH ev AS (
  SELECT *, CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind FROM event_log
), adm AS (
  SELECT * FROM (
    SELECT hadm_id, subject_id, time AS admit_time, code, insurance, language, marital_status, race,
           row_number() OVER (PARTITION BY hadm_id ORDER BY time ASC NULLS LAST, code,
                              insurance NULLS FIRST, language NULLS FIRST, marital_status NULLS FIRST,
                              race NULLS FIRST, subject_id) AS rn
    FROM ev WHERE kind = 'HOSPITAL_ADMISSION' AND hadm_id IS NOT NULL) WHERE rn = 1
), dis AS (
  SELECT hadm_id, min(time) AS discharge_time FROM ev
  WHERE kind = 'HOSPITAL_DISCHARGE' AND hadm_id IS NOT NULL GROUP BY hadm_id
), stays AS (
  SELECT a.*, d.discharge_time,
         lead(a.admit_time) OVER (PARTITION BY a.subject_id ORDER BY a.admit_time, a.hadm_id) AS next_admit
  FROM adm a JOIN dis d USING (hadm_id)
), death AS (
  SELECT subject_id, min(time) AS death_time FROM ev WHERE kind = 'MEDS_DEATH' GROUP BY subject_id
), visits AS (
  SELECT s.*,
         CASE WHEN next_admit IS NOT NULL
               AND epoch_us(next_admit - discharge_time) / 86400e6 BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS readmit_30d
  FROM stays s LEFT JOIN death d USING (subject_id)
  WHERE NOT coalesce(d.death_time BETWEEN s.admit_time AND s.discharge_time, false)
), cond AS (
  SELECT subject_id, hadm_id,
         list_extract(string_split(code, '//'), 3) AS icd_version,
         CASE WHEN len(string_split(code, '//')) >= 4
              THEN array_to_string(list_slice(string_split(code, '//'), 4, 1000000), '//') END AS icd_code
  FROM ev WHERE kind = 'DIAGNOSIS' AND hadm_id IS NOT NULL
), labs AS (
  SELECT subject_id, hadm_id, list_extract(string_split(code, '//'), 2) AS lab_itemid,
         CASE WHEN isnan(numeric_value) THEN NULL ELSE numeric_value END AS numeric_value
  FROM ev WHERE kind = 'LAB'
)
, pp AS (
  SELECT subject_id,
         bool_or(kind = 'GENDER') AS has_gender,
         min(CASE WHEN kind = 'GENDER' AND starts_with(code, 'GENDER//') THEN substr(code, 9) END) AS gender,
         min(CASE WHEN kind = 'MEDS_BIRTH' THEN time END) AS birth,
         bool_or(kind = 'MEDS_DEATH') AS dead
  FROM ev WHERE kind IN ('GENDER', 'MEDS_BIRTH', 'MEDS_DEATH') GROUP BY subject_id
), fa AS (SELECT subject_id, min(admit_time) AS first_admit FROM stays GROUP BY subject_id)
SELECT subject_id, gender, epoch_us(first_admit - birth) / 86400e6 / 365.25 AS age_at_first_admit,
       CASE WHEN dead THEN 'yes' ELSE 'no' END AS is_deceased
FROM pp JOIN fa USING (subject_id)
WHERE has_gender AND epoch_us(first_admit - birth) / 86400e6 / 365.25 > 0
  AND epoch_us(first_admit - birth) / 86400e6 / 365.25 < 110
