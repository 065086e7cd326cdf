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
stg_alloc AS (
    SELECT upper(trim(emp_id, ' ')) AS employee_id, trim(CASE WHEN empname IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(empname, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END, ' ') AS employee_name, upper(trim(pos_id, ' ')) AS position_id,
           trim(CASE WHEN postitle IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(postitle, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END, ' ') AS position_title, upper(trim(dept_code, ' ')) AS department_id,
           alloc_factor AS allocation_factor, start_dt AS assignment_start, end_dt AS assignment_end,
           TIMESTAMPTZ '2026-12-31 00:00:00+00' AS _loaded_at
    FROM hr_allocations
)
SELECT employee_id, upper(trim(employee_id, ' ')) AS canonical, count(*) AS row_count,
       upper(trim(employee_id, ' ')) IN (SELECT employee_id FROM stg_alloc WHERE employee_id IS NOT NULL) AS matches_allocation
FROM stg_roster WHERE employee_id IS NOT NULL AND employee_id <> upper(trim(employee_id, ' '))
GROUP BY employee_id
