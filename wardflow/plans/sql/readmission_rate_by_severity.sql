-- Readmissions of visits with and without a high-risk diagnosis, and overall.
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
), dxflag AS (
  SELECT hadm_id,
         max(CASE WHEN coalesce(regexp_matches(CASE WHEN len(string_split(code, '//')) >= 4 THEN array_to_string(list_slice(string_split(code, '//'), 4, 1000000), '//') END, '^(I50|428|J44|491|492|496|N18|585|A41|038|I21|410)'), false) THEN 1 ELSE 0 END) AS flag
  FROM ev WHERE kind = 'DIAGNOSIS' AND hadm_id IS NOT NULL GROUP BY hadm_id
), v AS (
  SELECT visits.readmit_30d, coalesce(dxflag.flag, 0) AS severe FROM visits LEFT JOIN dxflag USING (hadm_id)
)
SELECT CASE WHEN severe = 1 THEN 'severe' ELSE 'not_severe' END AS "group", count(*)::BIGINT AS n_visits,
       sum(readmit_30d)::BIGINT AS n_readmitted, 100.0 * sum(readmit_30d) / count(*) AS readmit_pct
FROM v GROUP BY 1
UNION ALL
SELECT 'all', count(*)::BIGINT, sum(readmit_30d)::BIGINT, 100.0 * sum(readmit_30d) / count(*) FROM v HAVING count(*) > 0
