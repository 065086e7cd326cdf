SELECT request_id, upper(trim(change_type, ' ')) AS change_type, upper(trim(change_reason, ' ')) AS change_reason,
       upper(trim(position_id, ' ')) AS position_id, upper(trim(employee_id, ' ')) AS employee_id, trim(employee_name, ' ') AS employee_name,
       upper(trim(employee_type, ' ')) AS employee_type, CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(effective_date, '%Y-%m-%d')::DATE END AS effective_date,
       CASE WHEN regexp_full_match(request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(request_date, '%Y-%m-%d')::DATE END AS request_date, trim(requested_by, ' ') AS requested_by, trim(approved_by, ' ') AS approved_by,
       TRY_CAST(allocation_factor AS DECIMAL(3,2)) AS allocation_factor, trim(position_title, ' ') AS position_title,
       trim(department_id, ' ') AS department_id, trim(cost_center, ' ') AS cost_center, trim(notes, ' ') AS notes,
       inserted_at, source_file, line_no
FROM change_requests
