WITH listing AS (
    SELECT path, arg_max(inbox, modification_time) AS inbox, arg_max(length, modification_time) AS length,
           max(modification_time) AS modification_time, arg_max(header, modification_time) AS header
    FROM inbox_files GROUP BY path
),
cr_verdicts_stats AS (
    SELECT source_file AS path, count(*) AS row_count,
           bool_or(request_id IS NULL OR request_id = '') AS bad_0,
           bool_or(request_date IS NULL OR request_date = '') AS bad_1,
           bool_or(requested_by IS NULL OR requested_by = '') AS bad_2,
           bool_or(effective_date IS NULL OR effective_date = '') AS bad_3,
           bool_or(change_type IS NULL OR change_type = '') AS bad_4,
           bool_or(position_id IS NULL OR position_id = '') AS bad_5,
           bool_or(change_type IS NULL OR change_type NOT IN (SELECT change_type_sk FROM change_types)) AS bad_6,
           bool_or(_corrupt_record IS NOT NULL) AS bad_7
    FROM change_requests GROUP BY source_file
),
cr_verdicts AS (
    SELECT l.path, coalesce(s.row_count, 0) AS row_count,
           CASE WHEN l.length = 0 THEN ['unreadable']
                WHEN len(list_sort(list_filter([CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_id') THEN 'missing_column:request_id' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_date') THEN 'missing_column:request_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'requested_by') THEN 'missing_column:requested_by' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'effective_date') THEN 'missing_column:effective_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'change_type') THEN 'missing_column:change_type' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'position_id') THEN 'missing_column:position_id' END], lambda x: x IS NOT NULL))) > 0 THEN list_sort(list_filter([CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_id') THEN 'missing_column:request_id' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_date') THEN 'missing_column:request_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'requested_by') THEN 'missing_column:requested_by' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'effective_date') THEN 'missing_column:effective_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'change_type') THEN 'missing_column:change_type' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'position_id') THEN 'missing_column:position_id' END], lambda x: x IS NOT NULL))
                ELSE list_sort(list_filter([CASE WHEN coalesce(s.bad_0, false) THEN 'empty:request_id' END, CASE WHEN coalesce(s.bad_1, false) THEN 'empty:request_date' END, CASE WHEN coalesce(s.bad_2, false) THEN 'empty:requested_by' END, CASE WHEN coalesce(s.bad_3, false) THEN 'empty:effective_date' END, CASE WHEN coalesce(s.bad_4, false) THEN 'empty:change_type' END, CASE WHEN coalesce(s.bad_5, false) THEN 'empty:position_id' END, CASE WHEN coalesce(s.bad_6, false) THEN 'invalid_change_type' END, CASE WHEN coalesce(s.bad_7, false) THEN 'malformed' END], lambda x: x IS NOT NULL)) END AS errors
    FROM (SELECT * FROM listing WHERE inbox = 'change_requests') l LEFT JOIN cr_verdicts_stats s ON s.path = l.path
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
SELECT path,
       CASE WHEN errors = ['unreadable'] THEN 'failed' WHEN len(errors) > 0 THEN 'rejected' ELSE 'approved' END AS disposition,
       CASE WHEN len(errors) > 0 THEN row_count ELSE 0 END AS quarantined_rows, errors
FROM cr_verdicts
UNION ALL
SELECT path,
       CASE WHEN errors = ['unreadable'] THEN 'failed' WHEN len(errors) > 0 THEN 'rejected' ELSE 'archive' END AS disposition,
       CASE WHEN len(errors) > 0 THEN row_count ELSE 0 END AS quarantined_rows, errors
FROM er_verdicts
