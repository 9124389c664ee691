-- Per model: scored visits, operating threshold at recall floor 0.85 with its
-- metrics, ROC and PR area over the whole scored set, and approval.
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
    FROM risk_scores ) WHERE rn = 1 AND predicted_risk IS NOT NULL
), scored AS (
  SELECT l.model_version, l.hadm_id, l.subject_id, l.predicted_risk, v.readmit_30d
  FROM latest l JOIN visits v USING (hadm_id)
), ks AS (
  SELECT range AS k FROM range(1, 100)
), models AS (
  SELECT model_version, count(*)::BIGINT AS n_scored FROM scored GROUP BY 1
), counts AS (
  SELECT m.model_version, k / 100.0 AS threshold,
         count(s.hadm_id) FILTER (WHERE s.predicted_risk >= k / 100.0 AND s.readmit_30d = 1) AS tp,
         count(s.hadm_id) FILTER (WHERE s.predicted_risk >= k / 100.0 AND s.readmit_30d = 0) AS fp,
         count(s.hadm_id) FILTER (WHERE s.predicted_risk < k / 100.0 AND s.readmit_30d = 1) AS fn
  FROM models m CROSS JOIN ks LEFT JOIN scored s ON s.model_version = m.model_version
  GROUP BY m.model_version, k
), sweep AS (
  SELECT *, CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
            CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision
  FROM counts
), chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version
                                 ORDER BY recall >= 0.85 DESC, CASE WHEN recall >= 0.85 THEN threshold END DESC NULLS LAST,
                                          CASE WHEN recall < 0.85 THEN recall END DESC NULLS LAST, threshold) AS rn
    FROM sweep WHERE recall IS NOT NULL) WHERE rn = 1
), sc AS (
  SELECT model_version, predicted_risk AS s, sum(readmit_30d) AS pos, sum(1 - readmit_30d) AS neg FROM scored GROUP BY 1, 2
), roc AS (
  SELECT model_version,
         CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
              ELSE sum(pos * neg_below + 0.5 * pos * neg)::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc_roc
  FROM (SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg
                    AS neg_below FROM sc)
  GROUP BY model_version
), pr AS (
  SELECT model_version,
         CASE WHEN max(p_all) = 0 THEN NULL
              ELSE sum((tp / p_all - (tp - pos) / p_all)
                       * (tp / (tp + fp) + CASE WHEN (tp - pos) + (fp - neg) = 0 THEN 1.0
                                                ELSE (tp - pos) / ((tp - pos) + (fp - neg)) END) / 2) END AS pr_auc
  FROM (SELECT model_version, pos::DOUBLE AS pos, neg::DOUBLE AS neg,
               sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_version) AS p_all
        FROM sc WINDOW w AS (PARTITION BY model_version ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  GROUP BY model_version
)
SELECT m.model_version, m.n_scored, c.threshold, c.recall, c.precision,
       CASE WHEN c.recall IS NULL OR c.precision IS NULL OR c.precision + c.recall = 0 THEN NULL
            ELSE 2 * c.precision * c.recall / (c.precision + c.recall) END AS f1,
       roc.auc_roc, pr.pr_auc, coalesce(c.recall >= 0.85, false) AS approved
FROM models m LEFT JOIN chosen c USING (model_version) LEFT JOIN roc USING (model_version) LEFT JOIN pr USING (model_version)
