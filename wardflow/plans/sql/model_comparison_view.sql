-- Latest registry row per model, metrics rounded half up to 3 places, best ROC AUC first.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY created_at DESC, training_hash DESC) AS rn
                 FROM model_registry) WHERE rn = 1
), r AS (
  SELECT model_version, model_type,
         CASE WHEN isnan(chosen_threshold) THEN NULL ELSE floor(chosen_threshold * 1000 + 0.5) / 1000 END AS chosen_threshold,
         CASE WHEN isnan(recall) THEN NULL ELSE floor(recall * 1000 + 0.5) / 1000 END AS recall,
         CASE WHEN isnan(precision) THEN NULL ELSE floor(precision * 1000 + 0.5) / 1000 END AS precision,
         CASE WHEN isnan(f1) THEN NULL ELSE floor(f1 * 1000 + 0.5) / 1000 END AS f1,
         CASE WHEN isnan(auc_roc) THEN NULL ELSE floor(auc_roc * 1000 + 0.5) / 1000 END AS auc_roc,
         CASE WHEN isnan(pr_auc) THEN NULL ELSE floor(pr_auc * 1000 + 0.5) / 1000 END AS pr_auc,
         approved, auc_roc AS raw_auc
  FROM l
)
SELECT CAST(row_number() OVER (ORDER BY raw_auc DESC NULLS LAST, model_version) AS INTEGER) AS position,
       model_version, model_type, chosen_threshold, recall, precision, f1, auc_roc, pr_auc, approved
FROM r
