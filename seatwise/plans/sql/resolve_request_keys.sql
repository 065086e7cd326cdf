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
stg_cr AS (
SELECT request_id, upper(trim(change_type, ' ')) AS change_type, upper(trim(change_reason, ' ')) AS change_reason,
       upper(trim(position_id, ' ')) AS position_id, upper(trim(employee_id, ' ')) AS employee_id, trim(employee_name, ' ') AS employee_name,
       upper(trim(employee_type, ' ')) AS employee_type, CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(effective_date, '%Y-%m-%d')::DATE END AS effective_date,
       CASE WHEN regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(request_date, '%Y-%m-%d')::DATE END AS request_date, trim(requested_by, ' ') AS requested_by, trim(approved_by, ' ') AS approved_by,
       TRY_CAST(allocation_factor AS DECIMAL(3,2)) AS allocation_factor, trim(position_title, ' ') AS position_title,
       trim(department_id, ' ') AS department_id, trim(cost_center, ' ') AS cost_center, trim(notes, ' ') AS notes,
       inserted_at, source_file, line_no
FROM change_requests
)
SELECT c.request_id, c.source_file, c.line_no, c.position_id, c.employee_id, p.position_sk,
       p.department_id AS department_sk, e.employee_sk
FROM stg_cr c
LEFT JOIN (SELECT * FROM dim_position WHERE is_current) p ON p.position_id = c.position_id
LEFT JOIN (SELECT * FROM dim_employee WHERE is_current) e ON e.employee_id = c.employee_id
