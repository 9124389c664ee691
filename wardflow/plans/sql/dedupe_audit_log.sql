-- One audit row per trace id with its number of copies.
SELECT *, (SELECT count(*) FROM predictions_audit b WHERE b.trace_id = a.trace_id) AS n_copies
FROM (SELECT DISTINCT * FROM predictions_audit) a
