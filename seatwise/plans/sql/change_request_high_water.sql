WITH stg_cr AS (
SELECT request_id, upper(trim(change_type, ' ')) AS change_type, upper(trim(change_reason, ' ')) AS change_reason,
       upper(trim(position_id, ' ')) AS position_id, upper(trim(employee_id, ' ')) AS employee_id, trim(employee_name, ' ') AS employee_name,
       upper(trim(employee_type, ' ')) AS employee_type, CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(effective_date, '%Y-%m-%d')::DATE END AS effective_date,
       CASE WHEN regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(request_date, '%Y-%m-%d')::DATE END AS request_date, trim(requested_by, ' ') AS requested_by, trim(approved_by, ' ') AS approved_by,
       TRY_CAST(allocation_factor AS DECIMAL(3,2)) AS allocation_factor, trim(position_title, ' ') AS position_title,
       trim(department_id, ' ') AS department_id, trim(cost_center, ' ') AS cost_center, trim(notes, ' ') AS notes,
       inserted_at, source_file, line_no
FROM change_requests
),
r1 AS (SELECT * FROM stg_cr WHERE inserted_at < TIMESTAMPTZ '2026-12-15 00:00:00+00'),
r1n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY inserted_at DESC, source_file DESC, line_no DESC) AS rn FROM r1) WHERE rn = 1),
mark AS (SELECT max(inserted_at) AS m FROM r1n),
r2 AS (SELECT * FROM stg_cr WHERE (SELECT m FROM mark) IS NULL OR inserted_at > (SELECT m FROM mark)),
r2n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY inserted_at DESC, source_file DESC, line_no DESC) AS rn FROM r2) WHERE rn = 1)
SELECT request_id, change_type, change_reason, position_id, employee_id, employee_name, employee_type, effective_date, request_date, requested_by, approved_by, allocation_factor, notes, inserted_at, 2 AS run FROM r2n
UNION ALL
SELECT request_id, change_type, change_reason, position_id, employee_id, employee_name, employee_type, effective_date, request_date, requested_by, approved_by, allocation_factor, notes, inserted_at, 1 AS run FROM r1n
WHERE NOT EXISTS (SELECT 1 FROM r2n WHERE r2n.request_id IS NOT DISTINCT FROM r1n.request_id)
