WITH k AS (
    SELECT CASE WHEN inbox = 'change_requests' THEN 'cr_' ELSE 'er_' END
           || regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS run_key,
           path, modification_time
    FROM inbox_files WHERE inbox IN ('change_requests', 'entity_requests')
)
SELECT run_key, arg_min(path, {'t': modification_time, 'p': path}) AS path, min(modification_time) AS first_seen,
       count(*) AS times_listed
FROM k GROUP BY run_key
