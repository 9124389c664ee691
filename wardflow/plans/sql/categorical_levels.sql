-- Training levels per categorical, null as 'unknown', levels under 1% of
-- training rows pooled into 'other'; the smallest level is the reference.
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
), fa AS (SELECT subject_id, min(admit_time) AS first_admit FROM stays GROUP BY subject_id),
persons AS (
SELECT subject_id, gender, epoch_us(first_admit - birth) / 86400e6 / 365.25 AS age_at_first_admit,
       CASE WHEN dead THEN 'yes' ELSE 'no' END AS is_deceased
FROM pp JOIN fa USING (subject_id)
WHERE has_gender AND epoch_us(first_admit - birth) / 86400e6 / 365.25 > 0
  AND epoch_us(first_admit - birth) / 86400e6 / 365.25 < 110
), vv AS (
  SELECT hadm_id, subject_id, admit_time,
         CASE WHEN los IS NULL OR los <= 0 THEN 0.1 ELSE los END AS los_days,
         coalesce(CASE WHEN len(string_split(code, '//')) >= 2 THEN string_split(code, '//')[2] END, 'Unknown') AS admission_type,
         coalesce(insurance, 'Unknown') AS insurance, coalesce(language, 'Unknown') AS language,
         coalesce(marital_status, 'Unknown') AS marital_status, coalesce(race, 'Unknown') AS race,
         CASE WHEN ('0x' || substr(md5('42:split:' || subject_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 < 0.8
              THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, epoch_us(discharge_time - admit_time) / 86400e6 AS los FROM visits)
), dxp AS (
  SELECT hadm_id, count(*) AS n_dx,
         avg(CASE WHEN regexp_matches(coalesce(icd_code, ''), '^(I50|428|J44|491|492|496|N18|585|A41|038|I21|410)')
                  THEN 1.0 ELSE 0.0 END)::DOUBLE AS share
  FROM cond GROUP BY hadm_id
), labp AS (
  SELECT hadm_id, count(*) AS n_lab FROM labs WHERE hadm_id IS NOT NULL GROUP BY hadm_id
), train AS (
  SELECT a.*, p.gender, p.age_at_first_admit,
         (SELECT count(*) FROM vv b WHERE b.subject_id = a.subject_id AND b.admit_time < a.admit_time) AS n_prior_admissions,
         coalesce(dxp.n_dx, 0) AS n_diagnoses, coalesce(dxp.share, 0.0) AS pct_high_risk_dx,
         coalesce(labp.n_lab, 0) AS total_lab_count
  FROM vv a LEFT JOIN persons p USING (subject_id) LEFT JOIN dxp USING (hadm_id) LEFT JOIN labp USING (hadm_id)
  WHERE a.split = 'train'
), long AS (
  SELECT 'gender' AS predictor, coalesce(gender, 'unknown') AS level FROM train
  UNION ALL SELECT 'admission_type', coalesce(admission_type, 'unknown') FROM train
  UNION ALL SELECT 'insurance', coalesce(insurance, 'unknown') FROM train
  UNION ALL SELECT 'language', coalesce(language, 'unknown') FROM train
  UNION ALL SELECT 'marital_status', coalesce(marital_status, 'unknown') FROM train
  UNION ALL SELECT 'race', coalesce(race, 'unknown') FROM train
), counts AS (
  SELECT predictor, level, count(*) AS n FROM long GROUP BY 1, 2
), pooled AS (
  SELECT predictor, CASE WHEN n < 0.01 * (SELECT count(*) FROM train) THEN 'other' ELSE level END AS level, sum(n) AS n_train
  FROM counts GROUP BY 1, 2
)
SELECT predictor, level, n_train::BIGINT AS n_train, level = min(level) OVER (PARTITION BY predictor) AS is_reference,
       CASE WHEN level = min(level) OVER (PARTITION BY predictor) THEN NULL ELSE predictor || '_' || level END AS indicator
FROM pooled
