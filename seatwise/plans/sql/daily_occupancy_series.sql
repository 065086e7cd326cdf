WITH stg_alloc AS (
    SELECT upper(trim(emp_id, ' ')) AS employee_id, trim(CASE WHEN empname IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(empname, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END, ' ') AS employee_name, upper(trim(pos_id, ' ')) AS position_id,
           trim(CASE WHEN postitle IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(postitle, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda t: CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') END, ' ') AS position_title, upper(trim(dept_code, ' ')) AS department_id,
           alloc_factor AS allocation_factor, start_dt AS assignment_start, end_dt AS assignment_end,
           TIMESTAMPTZ '2026-12-31 00:00:00+00' AS _loaded_at
    FROM hr_allocations
),
usable AS (
    SELECT DISTINCT employee_id, employee_name, position_id, position_title, department_id, allocation_factor,
           assignment_start, assignment_end, CASE WHEN assignment_end IS NULL OR assignment_end = '' THEN DATE '9999-12-31' ELSE CASE WHEN regexp_full_match(assignment_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(assignment_end, '%Y-%m-%d')::DATE END END AS end_date
    FROM stg_alloc
    WHERE position_id IS NOT NULL AND employee_id IS NOT NULL AND assignment_start IS NOT NULL
),
usable_ok AS (SELECT * FROM usable WHERE end_date IS NOT NULL AND end_date >= assignment_start),
days AS (
    SELECT department_id, position_id, employee_id,
           unnest(generate_series(greatest(assignment_start, DATE '2026-01-01'), least(end_date, DATE '2026-12-31'), INTERVAL 1 DAY))::DATE AS on_day
    FROM usable_ok WHERE assignment_start <= DATE '2026-12-31' AND end_date >= DATE '2026-01-01'
)
SELECT on_day, department_id, count(DISTINCT position_id) AS occupied_positions, count(DISTINCT employee_id) AS occupants
FROM days GROUP BY on_day, department_id
