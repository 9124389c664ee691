-- Tier and flag of every scored visit of the served model.
WITH ev AS (
  SELECT *, CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind FROM event_log
), adm AS (
  SELECT * FROM (
    SELECT hadm_id, subject_id, time AS admit_time,
           row_number() OVER (PARTITION BY hadm_id ORDER BY time ASC NULLS LAST, code,
                              insurance NULLS FIRST, language NULLS FIRST, marital_status NULLS FIRST,
                              race NULLS FIRST, subject_id) AS rn
    FROM ev WHERE kind = 'HOSPITAL_ADMISSION' AND hadm_id IS NOT NULL) WHERE rn = 1
), dis AS (
  SELECT hadm_id, min(time) AS discharge_time FROM ev
  WHERE kind = 'HOSPITAL_DISCHARGE' AND hadm_id IS NOT NULL GROUP BY hadm_id
), stays AS (
  SELECT a.*, d.discharge_time,
         lead(a.admit_time) OVER (PARTITION BY a.subject_id ORDER BY a.admit_time ASC NULLS LAST, a.hadm_id) AS next_admit
  FROM adm a JOIN dis d USING (hadm_id)
), death AS (
  SELECT subject_id, min(time) AS death_time FROM ev WHERE kind = 'MEDS_DEATH' GROUP BY subject_id
), visits AS (
  SELECT s.subject_id, s.hadm_id,
         CAST(CASE WHEN next_admit IS NOT NULL
                    AND epoch_us(next_admit - discharge_time) / 86400e6 BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS INTEGER)
           AS readmit_30d
  FROM stays s LEFT JOIN death d USING (subject_id)
  WHERE NOT coalesce(d.death_time BETWEEN s.admit_time AND s.discharge_time, false)
), latest AS (
  SELECT * FROM (
    SELECT model_version, hadm_id, subject_id, predicted_risk,
           row_number() OVER (PARTITION BY model_version, hadm_id
                              ORDER BY scored_at DESC, predicted_risk DESC NULLS LAST) AS rn
    FROM risk_scores WHERE model_version = 'gbt_v4') WHERE rn = 1 AND predicted_risk IS NOT NULL
), scored AS (
  SELECT l.model_version, l.hadm_id, l.subject_id, l.predicted_risk, v.readmit_30d
  FROM latest l JOIN visits v USING (hadm_id)
)
SELECT hadm_id, subject_id, predicted_risk,
       CASE WHEN predicted_risk >= 0.58 THEN 'high' WHEN predicted_risk >= 0.30 THEN 'medium' ELSE 'low' END AS risk_tier,
       predicted_risk >= 0.58 AS flagged
FROM scored
