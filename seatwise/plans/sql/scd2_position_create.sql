WITH roster_drop AS (
    SELECT * FROM erp_roster
    WHERE nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '') = (SELECT max(nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '')) FROM erp_roster)
),
stg_roster AS (
    SELECT employee_id, trim(CASE WHEN employee_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(employee_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END, ' ') AS employee_name, upper(trim(employee_type, ' ')) AS employee_type,
           upper(trim(position_id, ' ')) AS position_id, trim(position_title, ' ') AS position_title,
           upper(trim(department_id, ' ')) AS department_id, trim(department_name, ' ') AS department_name,
           trim(cost_center, ' ') AS cost_center, hire_date, termination_date, source_system, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS _loaded_at
    FROM roster_drop
),
dim_position AS (
    SELECT md5(coalesce(position_id, '') || '-' || '2025-01-01') AS position_sk, position_id, position_title,
           department_id, cost_center, NULL::VARCHAR AS budgeted_salary_band, false AS is_manager_position,
           NULL::VARCHAR AS manager_sk, DATE '2025-01-01' AS effective_start_date,
           DATE '9999-12-31' AS effective_end_date, true AS is_current, 'ERP' AS source_system,
           TIMESTAMPTZ '2026-12-31 00:00:00+00' AS inserted_at, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS _loaded_at
    FROM (SELECT DISTINCT position_id, position_title, department_id, cost_center FROM stg_roster)
),
dim_employee AS (
    SELECT md5(coalesce(employee_id, '') || '-' || coalesce(strftime(hire_date, '%Y-%m-%d'), '')) AS employee_sk,
           employee_id, employee_name, employee_type, hire_date, NULL::DATE AS termination_date, true AS is_current,
           hire_date AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 'ERP' AS source_system,
           TIMESTAMPTZ '2026-12-31 00:00:00+00' AS inserted_at, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS _loaded_at
    FROM (SELECT DISTINCT employee_id, employee_name, employee_type, hire_date FROM stg_roster)
),
listing AS (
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
),
rows AS (
    SELECT *, trim(request_id, ' ') AS rid FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS _rn FROM entity_requests) WHERE _rn = 1
),
head AS (
    SELECT rid, upper(trim(entity_type, ' ')) AS entity_type, upper(trim(operation, ' ')) AS operation,
           trim(entity_id, ' ') AS entity_id, CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(effective_date, '%Y-%m-%d')::DATE END AS effective_date,
           approved_by IS NOT NULL AND trim(approved_by, ' ') <> '' AS approved
    FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY source_file, line_no) AS _o FROM rows) WHERE _o = 1
),
per_field AS (
    SELECT rid, f, arg_max_null(new_value, {'s': source_file, 'l': line_no}) AS v
    FROM (SELECT *, trim(field_name, ' ') AS f FROM rows) WHERE f IS NOT NULL AND f <> '' GROUP BY rid, f
),
folded AS (
    SELECT h.rid AS request_id, h.entity_type, h.operation, h.entity_id, h.effective_date, h.approved,
           coalesce((SELECT map_from_entries(list({'k': p.f, 'v': p.v})) FROM per_field p WHERE p.rid IS NOT DISTINCT FROM h.rid), MAP {}::MAP(VARCHAR, VARCHAR)) AS fields
    FROM head h
),
app AS (
    SELECT f.* FROM folded f
    WHERE f.approved AND f.effective_date IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM entity_requests r
          WHERE trim(r.request_id, ' ') IS NOT DISTINCT FROM f.request_id
            AND r.source_file NOT IN (SELECT path FROM er_verdicts WHERE len(errors) = 0))
),
creates AS (
    SELECT *, trim(map_extract_value(fields, 'position_id'), ' ') AS pid,
           row_number() OVER (PARTITION BY trim(map_extract_value(fields, 'position_id'), ' ') ORDER BY effective_date, request_id) AS rn
    FROM app WHERE entity_type = 'POSITION' AND operation = 'CREATE'
)
SELECT position_sk, position_id, position_title, department_id, cost_center, budgeted_salary_band, is_manager_position, manager_sk, effective_start_date, effective_end_date, is_current, source_system FROM dim_position
UNION ALL
SELECT md5(pid || '-' || strftime(effective_date, '%Y-%m-%d')) AS position_sk, pid AS position_id,
       CASE WHEN map_contains(fields, 'position_title') THEN map_extract_value(fields, 'position_title') ELSE '' END AS position_title, CASE WHEN map_contains(fields, 'department_id') THEN map_extract_value(fields, 'department_id') ELSE '' END AS department_id,
       CASE WHEN map_contains(fields, 'cost_center') THEN map_extract_value(fields, 'cost_center') ELSE '' END AS cost_center, CASE WHEN map_contains(fields, 'budgeted_salary_band') THEN map_extract_value(fields, 'budgeted_salary_band') ELSE '' END AS budgeted_salary_band,
       coalesce(lower(map_extract_value(fields, 'is_manager_position')) = 'true', false) AS is_manager_position,
       NULL::VARCHAR AS manager_sk, effective_date AS effective_start_date, DATE '9999-12-31' AS effective_end_date,
       true AS is_current, 'ENTITY_MGMT' AS source_system
FROM creates
WHERE rn = 1 AND pid IS NOT NULL AND pid <> ''
  AND pid NOT IN (SELECT position_id FROM dim_position WHERE position_id IS NOT NULL)
