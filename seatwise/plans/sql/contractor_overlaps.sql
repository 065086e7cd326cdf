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
contractor_drop AS (
    SELECT * FROM contractor_tracking
    WHERE nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '') = (SELECT max(nullif(regexp_extract(source_file, '_([0-9]{8})[^/]*$', 1), '')) FROM contractor_tracking)
),
c AS (
    SELECT upper(trim(contractor_id, ' ')) AS employee_id, upper(trim(position_id, ' ')) AS position_id, start_date AS assignment_start,
           CASE WHEN end_date IS NULL OR end_date = '' THEN DATE '9999-12-31' ELSE CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE END END AS assignment_end, row_number() OVER () AS rid
    FROM contractor_drop
)
SELECT c.employee_id, c.position_id, c.assignment_start, c.assignment_end,
       count(u.position_id) AS overlapping_allocations
FROM c LEFT JOIN usable_ok u
  ON u.position_id = c.position_id AND u.assignment_start <= c.assignment_end AND u.end_date >= c.assignment_start
  AND c.assignment_end >= c.assignment_start  -- a reversed engagement has no day to share
WHERE c.position_id IS NOT NULL AND c.assignment_start IS NOT NULL
GROUP BY c.rid, c.employee_id, c.position_id, c.assignment_start, c.assignment_end
