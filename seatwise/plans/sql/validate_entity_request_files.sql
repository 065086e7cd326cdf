WITH listing AS (
    SELECT path, arg_max(inbox, modification_time) AS inbox, arg_max(length, modification_time) AS length,
           max(modification_time) AS modification_time, arg_max(header, modification_time) AS header
    FROM inbox_files GROUP BY path
),
er_verdicts_stats AS (
    SELECT source_file AS path, count(*) AS row_count,
           bool_or(entity_type IS NULL OR entity_type NOT IN ('POSITION', 'EMPLOYEE', 'DEPARTMENT')) AS bad_0,
           bool_or(operation IS NULL OR operation NOT IN ('CREATE', 'UPDATE', 'DEACTIVATE', 'REACTIVATE')) AS bad_1
    FROM entity_requests GROUP BY source_file
),
er_verdicts AS (
    SELECT l.path, coalesce(s.row_count, 0) AS row_count,
           CASE WHEN l.length = 0 THEN ['unreadable']
                WHEN len(list_sort(list_filter([CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_id') THEN 'missing_column:request_id' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_date') THEN 'missing_column:request_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'requested_by') THEN 'missing_column:requested_by' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'effective_date') THEN 'missing_column:effective_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'entity_type') THEN 'missing_column:entity_type' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'operation') THEN 'missing_column:operation' END], lambda x: x IS NOT NULL))) > 0 THEN list_sort(list_filter([CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_id') THEN 'missing_column:request_id' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_date') THEN 'missing_column:request_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'requested_by') THEN 'missing_column:requested_by' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'effective_date') THEN 'missing_column:effective_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'entity_type') THEN 'missing_column:entity_type' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'operation') THEN 'missing_column:operation' END], lambda x: x IS NOT NULL))
                ELSE list_sort(list_filter([CASE WHEN coalesce(s.bad_0, false) THEN 'invalid_entity_type' END, CASE WHEN coalesce(s.bad_1, false) THEN 'invalid_operation' END], lambda x: x IS NOT NULL)) END AS errors
    FROM (SELECT * FROM listing WHERE inbox = 'entity_requests') l LEFT JOIN er_verdicts_stats s ON s.path = l.path
)
SELECT path, row_count, CASE WHEN len(errors) = 0 THEN 'accepted' ELSE 'rejected' END AS status, errors FROM er_verdicts
