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
)
SELECT 'allocation_employee' AS relationship, employee_id AS value, count(*) AS child_rows FROM stg_alloc
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM dim_employee WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL SELECT 'allocation_position', position_id, count(*) FROM stg_alloc
WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM dim_position WHERE position_id IS NOT NULL) GROUP BY position_id
UNION ALL SELECT 'roster_position', position_id, count(*) FROM stg_roster
WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT upper(trim(position_id, ' ')) FROM positions WHERE position_id IS NOT NULL) GROUP BY position_id
UNION ALL SELECT 'position_department', upper(trim(department_id, ' ')), count(*) FROM positions
WHERE department_id IS NOT NULL AND upper(trim(department_id, ' ')) NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
GROUP BY upper(trim(department_id, ' '))
