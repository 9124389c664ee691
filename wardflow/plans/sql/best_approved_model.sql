-- The approved registered model with the highest ROC AUC.
SELECT model_version, model_type, chosen_threshold, recall, auc_roc
FROM model_registry WHERE approved
ORDER BY auc_roc DESC, created_at DESC, model_version LIMIT 1
