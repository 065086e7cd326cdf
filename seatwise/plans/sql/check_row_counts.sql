SELECT table_name, table_exists, row_count, table_exists AND row_count > 0 AS ok FROM (
SELECT 'erp_roster' AS table_name, true AS table_exists, (SELECT count(*) FROM (
WITH listing AS (
    SELECT path, arg_max(inbox, modification_time) AS inbox, arg_max(length, modification_time) AS length,
           max(modification_time) AS modification_time, arg_max(header, modification_time) AS header
    FROM inbox_files GROUP BY path
),
routed AS (
    SELECT path, inbox, name, CASE WHEN regexp_matches(name, '^erp_roster_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN 'erp_roster' WHEN regexp_matches(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN 'contractor_tracking' WHEN regexp_matches(name, '^excel_crossref_([0-9]{8}).*\.xlsx$') AND try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d') IS NOT NULL THEN 'excel_cross_reference' WHEN regexp_matches(name, '^CR-.*\.csv$') THEN 'change_requests' WHEN regexp_matches(name, '^ENT-.*\.csv$') THEN 'entity_requests' END AS target, CASE WHEN regexp_matches(name, '^erp_roster_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d')::DATE WHEN regexp_matches(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d')::DATE WHEN regexp_matches(name, '^excel_crossref_([0-9]{8}).*\.xlsx$') AND try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d')::DATE END AS drop_date, modification_time, length, header
    FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM listing)
),
stats AS (
    SELECT 'erp_roster' AS t, source_file AS path, count(*) AS row_count,
           count(upper(trim(employee_id, ' '))) <> count(DISTINCT upper(trim(employee_id, ' '))) AS dup
    FROM erp_roster GROUP BY source_file
    UNION ALL
    SELECT 'contractor_tracking', source_file, count(*),
           count(upper(trim(contractor_id, ' '))) <> count(DISTINCT upper(trim(contractor_id, ' ')))
    FROM contractor_tracking GROUP BY source_file
    UNION ALL
    SELECT 'excel_cross_reference', source_file, count(*), false FROM excel_cross_reference GROUP BY source_file
),
snap_verdicts AS (
    SELECT r.path, r.target, r.drop_date, coalesce(s.row_count, 0) AS row_count,
           CASE WHEN r.length = 0 THEN ['empty'] ELSE list_sort(list_filter([CASE WHEN coalesce(s.row_count, 0) = 0 THEN 'no_rows' END, CASE WHEN (r.target = 'erp_roster' AND (NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'employee_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'employee_name') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'employee_type') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'position_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'position_title') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'department_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'department_name') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'cost_center') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'hire_date') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'source_system') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'termination_date') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'employment_status'))) OR (r.target = 'contractor_tracking' AND (NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'position_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'start_date') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'contractor_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'contractor_name') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'end_date') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'rate_type'))) THEN 'missing_columns' END, CASE WHEN coalesce(s.dup, false) THEN 'duplicate_key' END], lambda x: x IS NOT NULL)) END AS errors
    FROM (SELECT * FROM routed WHERE inbox = 'snapshots' AND target IN ('erp_roster', 'contractor_tracking', 'excel_cross_reference')) r
    LEFT JOIN stats s ON s.path = r.path AND s.t = r.target
),
newest AS (SELECT target, max(drop_date) AS d FROM snap_verdicts WHERE len(errors) = 0 GROUP BY target),
ledger AS (
    SELECT r.path,
           CASE WHEN r.target IN ('erp_roster', 'contractor_tracking', 'excel_cross_reference') THEN r.target END AS target,
           CASE WHEN r.target IN ('erp_roster', 'contractor_tracking', 'excel_cross_reference') THEN r.drop_date END AS drop_date,
           CASE WHEN coalesce(r.target IN ('erp_roster', 'contractor_tracking', 'excel_cross_reference'), false) = false THEN 'ignored'
                WHEN len(v.errors) > 0 THEN 'rejected'
                WHEN r.drop_date = n.d THEN 'loaded' ELSE 'superseded' END AS status,
           CASE WHEN len(v.errors) > 0 THEN v.errors ELSE []::VARCHAR[] END AS errors
    FROM (SELECT * FROM routed WHERE inbox = 'snapshots') r
    LEFT JOIN snap_verdicts v ON v.path = r.path
    LEFT JOIN newest n ON n.target = r.target
)
SELECT t.source_file, l.drop_date, t.* EXCLUDE (source_file)
FROM erp_roster t JOIN ledger l ON l.path = t.source_file AND l.status = 'loaded' AND l.target = 'erp_roster'
)) AS row_count
UNION ALL
SELECT 'hr_allocations' AS table_name, true AS table_exists, (SELECT count(*) FROM (
SELECT * FROM hr_allocations
)) AS row_count
UNION ALL
SELECT 'contractor_tracking' AS table_name, true AS table_exists, (SELECT count(*) FROM (
WITH listing AS (
    SELECT path, arg_max(inbox, modification_time) AS inbox, arg_max(length, modification_time) AS length,
           max(modification_time) AS modification_time, arg_max(header, modification_time) AS header
    FROM inbox_files GROUP BY path
),
routed AS (
    SELECT path, inbox, name, CASE WHEN regexp_matches(name, '^erp_roster_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN 'erp_roster' WHEN regexp_matches(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN 'contractor_tracking' WHEN regexp_matches(name, '^excel_crossref_([0-9]{8}).*\.xlsx$') AND try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d') IS NOT NULL THEN 'excel_cross_reference' WHEN regexp_matches(name, '^CR-.*\.csv$') THEN 'change_requests' WHEN regexp_matches(name, '^ENT-.*\.csv$') THEN 'entity_requests' END AS target, CASE WHEN regexp_matches(name, '^erp_roster_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^erp_roster_([0-9]{8}).*\.csv$', 1), '%Y%m%d')::DATE WHEN regexp_matches(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$') AND try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^sharepoint_tracking_([0-9]{8}).*\.csv$', 1), '%Y%m%d')::DATE WHEN regexp_matches(name, '^excel_crossref_([0-9]{8}).*\.xlsx$') AND try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d') IS NOT NULL THEN try_strptime(regexp_extract(name, '^excel_crossref_([0-9]{8}).*\.xlsx$', 1), '%Y%m%d')::DATE END AS drop_date, modification_time, length, header
    FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM listing)
),
stats AS (
    SELECT 'erp_roster' AS t, source_file AS path, count(*) AS row_count,
           count(upper(trim(employee_id, ' '))) <> count(DISTINCT upper(trim(employee_id, ' '))) AS dup
    FROM erp_roster GROUP BY source_file
    UNION ALL
    SELECT 'contractor_tracking', source_file, count(*),
           count(upper(trim(contractor_id, ' '))) <> count(DISTINCT upper(trim(contractor_id, ' ')))
    FROM contractor_tracking GROUP BY source_file
    UNION ALL
    SELECT 'excel_cross_reference', source_file, count(*), false FROM excel_cross_reference GROUP BY source_file
),
snap_verdicts AS (
    SELECT r.path, r.target, r.drop_date, coalesce(s.row_count, 0) AS row_count,
           CASE WHEN r.length = 0 THEN ['empty'] ELSE list_sort(list_filter([CASE WHEN coalesce(s.row_count, 0) = 0 THEN 'no_rows' END, CASE WHEN (r.target = 'erp_roster' AND (NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'employee_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'employee_name') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'employee_type') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'position_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'position_title') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'department_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'department_name') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'cost_center') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'hire_date') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'source_system') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'termination_date') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'employment_status'))) OR (r.target = 'contractor_tracking' AND (NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'position_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'start_date') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'contractor_id') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'contractor_name') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'end_date') OR NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'rate_type'))) THEN 'missing_columns' END, CASE WHEN coalesce(s.dup, false) THEN 'duplicate_key' END], lambda x: x IS NOT NULL)) END AS errors
    FROM (SELECT * FROM routed WHERE inbox = 'snapshots' AND target IN ('erp_roster', 'contractor_tracking', 'excel_cross_reference')) r
    LEFT JOIN stats s ON s.path = r.path AND s.t = r.target
),
newest AS (SELECT target, max(drop_date) AS d FROM snap_verdicts WHERE len(errors) = 0 GROUP BY target),
ledger AS (
    SELECT r.path,
           CASE WHEN r.target IN ('erp_roster', 'contractor_tracking', 'excel_cross_reference') THEN r.target END AS target,
           CASE WHEN r.target IN ('erp_roster', 'contractor_tracking', 'excel_cross_reference') THEN r.drop_date END AS drop_date,
           CASE WHEN coalesce(r.target IN ('erp_roster', 'contractor_tracking', 'excel_cross_reference'), false) = false THEN 'ignored'
                WHEN len(v.errors) > 0 THEN 'rejected'
                WHEN r.drop_date = n.d THEN 'loaded' ELSE 'superseded' END AS status,
           CASE WHEN len(v.errors) > 0 THEN v.errors ELSE []::VARCHAR[] END AS errors
    FROM (SELECT * FROM routed WHERE inbox = 'snapshots') r
    LEFT JOIN snap_verdicts v ON v.path = r.path
    LEFT JOIN newest n ON n.target = r.target
)
SELECT t.source_file, l.drop_date, t.* EXCLUDE (source_file)
FROM contractor_tracking t JOIN ledger l ON l.path = t.source_file AND l.status = 'loaded' AND l.target = 'contractor_tracking'
)) AS row_count
UNION ALL
SELECT 'dim_position' AS table_name, true AS table_exists, (SELECT count(*) FROM (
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
)
SELECT * FROM dim_position
)) AS row_count
UNION ALL
SELECT 'dim_employee' AS table_name, true AS table_exists, (SELECT count(*) FROM (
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
)
SELECT * FROM dim_employee
)) AS row_count
UNION ALL
SELECT 'bridge_position_occupancy' AS table_name, true AS table_exists, (SELECT count(*) FROM (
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
stg_alloc AS (
    SELECT upper(trim(emp_id, ' ')) AS employee_id, trim(CASE WHEN empname IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(empname, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END, ' ') AS employee_name, upper(trim(pos_id, ' ')) AS position_id,
           trim(CASE WHEN postitle IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(postitle, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END, ' ') AS position_title, upper(trim(dept_code, ' ')) AS department_id,
           alloc_factor AS allocation_factor, start_dt AS assignment_start, end_dt AS assignment_end,
           TIMESTAMPTZ '2026-12-31 00:00:00+00' AS _loaded_at
    FROM hr_allocations
),
alloc AS (
    SELECT position_id, employee_id, assignment_start, CASE WHEN assignment_end IS NULL OR assignment_end = '' THEN DATE '9999-12-31' ELSE CASE WHEN regexp_full_match(assignment_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(assignment_end, '%Y-%m-%d')::DATE END END AS assignment_end, allocation_factor
    FROM stg_alloc
),
bridge AS (
    SELECT p.position_sk, e.employee_sk, a.assignment_start, a.assignment_end, a.allocation_factor,
           EXISTS (SELECT 1 FROM alloc b
                   WHERE b.position_id = a.position_id AND b.employee_id <> a.employee_id
                     AND b.assignment_start <= a.assignment_end AND b.assignment_end >= a.assignment_start) AS is_overlap
    FROM alloc a
    LEFT JOIN (SELECT position_id, position_sk FROM dim_position WHERE is_current) p ON p.position_id = a.position_id
    LEFT JOIN (SELECT employee_id, employee_sk FROM dim_employee WHERE is_current) e ON e.employee_id = a.employee_id
)
SELECT * FROM bridge
)) AS row_count
UNION ALL
SELECT 'fact_position_occupancy_event' AS table_name, true AS table_exists, (SELECT count(*) FROM (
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
hires AS (
    SELECT DISTINCT employee_id, position_id, hire_date,
           md5(employee_id || '-' || position_id || '-' || strftime(hire_date, '%Y-%m-%d')) AS event_id
    FROM stg_roster WHERE employee_type = 'FULL-TIME'
),
candidates AS (
    SELECT h.event_id, p.position_id, e.employee_sk, h.hire_date AS effective_date,
           to_json({'employee_id': h.employee_id, 'position_id': h.position_id})::VARCHAR AS new_value
    FROM hires h
    LEFT JOIN (SELECT DISTINCT position_id FROM dim_position WHERE is_current) p ON p.position_id = h.position_id
    LEFT JOIN (SELECT employee_id, employee_sk FROM dim_employee WHERE is_current) e ON e.employee_id = h.employee_id
),
fact AS (
    SELECT event_id, position_id AS position_id, employee_sk AS employee_sk, 'NEW_HIRE' AS change_type_sk,
           'system' AS requested_by, NULL::VARCHAR AS approved_by, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS event_timestamp,
           effective_date AS effective_date, effective_date AS requested_date,
           NULL::VARCHAR AS change_reason_sk, 'Initial load' AS change_notes, NULL::VARCHAR AS old_value,
           new_value AS new_value, 1 AS event_version, NULL::VARCHAR AS superseded_by,
           md5('2026-12-31 00:00:00') AS batch_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY employee_sk NULLS LAST, position_id NULLS LAST,
                                     effective_date NULLS FIRST, new_value) AS place FROM candidates
    ) WHERE place = 1
)
SELECT * FROM fact
)) AS row_count
)
