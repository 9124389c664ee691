-- Canonical visits: first admission per visit joined to first discharge,
-- 30-day label over all admitted stays, stays with an in-stay death removed.
WITH ev AS (
  SELECT *, CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind FROM event_log
), adm AS (
  SELECT * FROM (
    SELECT hadm_id, subject_id, time AS admit_time,
           string_split(code, '//') AS parts, insurance, language, marital_status, race,
           row_number() OVER (PARTITION BY hadm_id ORDER BY time ASC NULLS LAST, code,
                              insurance NULLS FIRST, language NULLS FIRST, marital_status NULLS FIRST,
                              race NULLS FIRST, subject_id) AS rn
    FROM ev WHERE kind = 'HOSPITAL_ADMISSION' AND hadm_id IS NOT NULL) WHERE rn = 1
), dis AS (
  SELECT hadm_id, min(time) AS discharge_time FROM ev
  WHERE kind = 'HOSPITAL_DISCHARGE' AND hadm_id IS NOT NULL GROUP BY hadm_id
), stays AS (
  SELECT a.*, d.discharge_time,
         epoch_us(d.discharge_time - a.admit_time) / 86400e6 AS los_raw,
         lead(a.admit_time) OVER (PARTITION BY a.subject_id ORDER BY a.admit_time, a.hadm_id) AS next_admit
  FROM adm a JOIN dis d USING (hadm_id)
), death AS (
  SELECT subject_id, min(time) AS death_time FROM ev WHERE kind = 'MEDS_DEATH' GROUP BY subject_id
)
SELECT s.subject_id, s.hadm_id, s.admit_time, s.discharge_time,
       CASE WHEN los_raw IS NULL OR los_raw <= 0 THEN 0.1 ELSE los_raw END AS los_days,
       coalesce(CASE WHEN len(parts) >= 2 THEN parts[2] END, 'Unknown') AS admission_type,
       coalesce(insurance, 'Unknown') AS insurance, coalesce(language, 'Unknown') AS language,
       coalesce(marital_status, 'Unknown') AS marital_status, coalesce(race, 'Unknown') AS race,
       CAST(CASE WHEN next_admit IS NOT NULL
                  AND epoch_us(next_admit - discharge_time) / 86400e6 BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS INTEGER)
         AS readmit_30d
FROM stays s LEFT JOIN death d USING (subject_id)
WHERE NOT coalesce(d.death_time BETWEEN s.admit_time AND s.discharge_time, false)
