-- Readmission rate per right-closed bin of the visit's high-risk diagnosis share.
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
         lead(a.admit_time) OVER (PARTITION BY a.subject_id ORDER BY a.admit_time, a.hadm_id) AS next_admit
  FROM adm a JOIN dis d USING (hadm_id)
), death AS (
  SELECT subject_id, min(time) AS death_time FROM ev WHERE kind = 'MEDS_DEATH' GROUP BY subject_id
), visits AS (
  SELECT s.hadm_id,
         CASE WHEN next_admit IS NOT NULL
               AND epoch_us(next_admit - discharge_time) / 86400e6 BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS readmit_30d
  FROM stays s LEFT JOIN death d USING (subject_id)
  WHERE NOT coalesce(d.death_time BETWEEN s.admit_time AND s.discharge_time, false)
), dx AS (
  SELECT hadm_id,
         avg(CASE WHEN len(string_split(code, '//')) >= 4
                   AND regexp_matches(array_to_string(list_slice(string_split(code, '//'), 4, 1000000), '//'),
                                      '^(I50|428|J44|491|492|496|N18|585|A41|038|I21|410)')
             THEN 1.0 ELSE 0.0 END)::DOUBLE AS share
  FROM ev WHERE kind = 'DIAGNOSIS' AND hadm_id IS NOT NULL GROUP BY hadm_id
), binned AS (
  SELECT v.readmit_30d, coalesce(dx.share, 0.0) AS share FROM visits v LEFT JOIN dx USING (hadm_id)
)
SELECT CASE WHEN share > -0.01 AND share <= 0.1 THEN '(-0.01,0.1]'
            WHEN share > 0.1 AND share <= 0.3 THEN '(0.1,0.3]'
            WHEN share > 0.3 AND share <= 0.6 THEN '(0.3,0.6]'
            WHEN share > 0.6 AND share <= 1.01 THEN '(0.6,1.01]' END AS share_bin,
       count(*) AS n_visits, sum(readmit_30d)::BIGINT AS n_readmitted,
       sum(readmit_30d)::DOUBLE / count(*) AS readmit_rate
FROM binned GROUP BY 1
