-- Rows, patients, linkage and time range of all events and of lab events.
WITH ev AS (SELECT *, CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind FROM event_log),
s AS (SELECT 'all' AS scope, * FROM ev UNION ALL SELECT 'lab', * FROM ev WHERE kind = 'LAB')
SELECT scope, count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects, count(hadm_id) AS n_linked,
       count(hadm_id) / count(*) AS linked_share, min(time) AS first_time, max(time) AS last_time
FROM s GROUP BY scope
