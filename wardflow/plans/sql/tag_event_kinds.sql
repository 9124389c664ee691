-- Events, patients, linked events and time range per event kind.
SELECT CASE WHEN contains(code, '//') THEN split_part(code, '/', 1) ELSE code END AS kind,
       count(*) AS n_events,
       count(DISTINCT subject_id) AS n_subjects,
       count(hadm_id) AS n_linked,
       min(time) AS first_time,
       max(time) AS last_time
FROM event_log
GROUP BY 1
