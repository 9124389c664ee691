-- One current row per (feature_name, version): latest created_at, then greatest note (nulls lowest).
SELECT feature_name, version, "window", computation_source, leakage_note, created_by, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY feature_name, version
                                   ORDER BY created_at DESC, leakage_note DESC NULLS LAST) AS rn
      FROM feature_registry)
WHERE rn = 1
