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
),
details AS (
    SELECT p.position_id, p.position_title, p.cost_center, p.department_id, e.employee_id, e.employee_name,
           e.employee_type, b.allocation_factor, b.is_overlap, f.change_type_sk, f.effective_date
    FROM (SELECT * FROM dim_position WHERE is_current) p
    LEFT JOIN bridge b ON b.position_sk = p.position_sk
    LEFT JOIN dim_employee e ON e.employee_sk = b.employee_sk
    LEFT JOIN fact f ON f.position_id = p.position_id
)
SELECT department_id,
       count(DISTINCT employee_id) AS total_headcount,
       count(DISTINCT CASE WHEN is_overlap THEN position_id END) AS double_filled,
       count(DISTINCT CASE WHEN employee_id IS NULL THEN position_id END) AS vacant_seats,
       count(DISTINCT position_id) AS total_positions
FROM details GROUP BY department_id
