SELECT kind, request_id, min(source_file) AS first_file,
       max(CASE WHEN rn = 1 THEN effective_date END) AS effective_date, count(*) AS pending_rows
FROM (SELECT 'change' AS kind, trim(request_id, ' ') AS request_id, source_file, effective_date,
             row_number() OVER (PARTITION BY trim(request_id, ' ') ORDER BY source_file, line_no) AS rn
      FROM change_requests WHERE approved_by IS NULL OR trim(approved_by, ' ') = '')
GROUP BY kind, request_id
UNION ALL
SELECT kind, request_id, min(source_file) AS first_file,
       max(CASE WHEN rn = 1 THEN effective_date END) AS effective_date, count(*) AS pending_rows
FROM (SELECT 'entity' AS kind, trim(request_id, ' ') AS request_id, source_file, effective_date,
             row_number() OVER (PARTITION BY trim(request_id, ' ') ORDER BY source_file, line_no) AS rn
      FROM entity_requests WHERE approved_by IS NULL OR trim(approved_by, ' ') = '')
GROUP BY kind, request_id
