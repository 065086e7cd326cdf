WITH listing AS (
    SELECT path, arg_max(inbox, modification_time) AS inbox, arg_max(length, modification_time) AS length,
           max(modification_time) AS modification_time, arg_max(header, modification_time) AS header
    FROM inbox_files GROUP BY path
),
er_verdicts_stats AS (
    SELECT source_file AS path, count(*) AS row_count,
           bool_or(entity_type IS NULL OR entity_type NOT IN ('POSITION', 'EMPLOYEE', 'DEPARTMENT')) AS bad_0,
           bool_or(operation IS NULL OR operation NOT IN ('CREATE', 'UPDATE', 'DEACTIVATE', 'REACTIVATE')) AS bad_1
    FROM entity_requests GROUP BY source_file
),
er_verdicts AS (
    SELECT l.path, coalesce(s.row_count, 0) AS row_count,
           CASE WHEN l.length = 0 THEN ['unreadable']
                WHEN len(list_sort(list_filter([CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_id') THEN 'missing_column:request_id' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_date') THEN 'missing_column:request_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'requested_by') THEN 'missing_column:requested_by' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'effective_date') THEN 'missing_column:effective_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'entity_type') THEN 'missing_column:entity_type' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'operation') THEN 'missing_column:operation' END], lambda x: x IS NOT NULL))) > 0 THEN list_sort(list_filter([CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_id') THEN 'missing_column:request_id' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'request_date') THEN 'missing_column:request_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'requested_by') THEN 'missing_column:requested_by' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'effective_date') THEN 'missing_column:effective_date' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'entity_type') THEN 'missing_column:entity_type' END, CASE WHEN NOT list_contains(list_transform(string_split(coalesce(header, ''), ','), lambda c: trim(c, ' ')), 'operation') THEN 'missing_column:operation' END], lambda x: x IS NOT NULL))
                ELSE list_sort(list_filter([CASE WHEN coalesce(s.bad_0, false) THEN 'invalid_entity_type' END, CASE WHEN coalesce(s.bad_1, false) THEN 'invalid_operation' END], lambda x: x IS NOT NULL)) END AS errors
    FROM (SELECT * FROM listing WHERE inbox = 'entity_requests') l LEFT JOIN er_verdicts_stats s ON s.path = l.path
),
rows AS (
    SELECT *, trim(request_id, ' ') AS rid FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS _rn FROM entity_requests) WHERE _rn = 1
),
head AS (
    SELECT rid, upper(trim(entity_type, ' ')) AS entity_type, upper(trim(operation, ' ')) AS operation,
           trim(entity_id, ' ') AS entity_id, CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(effective_date, '%Y-%m-%d')::DATE END AS effective_date,
           approved_by IS NOT NULL AND trim(approved_by, ' ') <> '' AS approved
    FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY source_file, line_no) AS _o FROM rows) WHERE _o = 1
),
per_field AS (
    SELECT rid, f, arg_max_null(new_value, {'s': source_file, 'l': line_no}) AS v
    FROM (SELECT *, trim(field_name, ' ') AS f FROM rows) WHERE f IS NOT NULL AND f <> '' GROUP BY rid, f
),
folded AS (
    SELECT h.rid AS request_id, h.entity_type, h.operation, h.entity_id, h.effective_date, h.approved,
           coalesce((SELECT map_from_entries(list({'k': p.f, 'v': p.v})) FROM per_field p WHERE p.rid IS NOT DISTINCT FROM h.rid), MAP {}::MAP(VARCHAR, VARCHAR)) AS fields
    FROM head h
),
app AS (
    SELECT f.* FROM folded f
    WHERE f.approved AND f.effective_date IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM entity_requests r
          WHERE trim(r.request_id, ' ') IS NOT DISTINCT FROM f.request_id
            AND r.source_file NOT IN (SELECT path FROM er_verdicts WHERE len(errors) = 0))
),
reqs AS (
    SELECT CASE WHEN operation = 'CREATE' THEN trim(map_extract_value(fields, 'department_id'), ' ') ELSE entity_id END AS department_id,
           request_id, operation, effective_date, fields
    FROM app WHERE entity_type = 'DEPARTMENT'
),
creations AS (
    SELECT department_id, arg_min(request_id, {'e': effective_date, 'r': request_id}) AS c_rid,
           min(effective_date) AS c_eff, arg_min(fields, {'e': effective_date, 'r': request_id}) AS c_fields
    FROM reqs
    WHERE operation = 'CREATE' AND department_id IS NOT NULL AND department_id <> ''
      AND department_id NOT IN (SELECT department_id FROM departments)
    GROUP BY department_id
),
valid AS (
    SELECT r.* FROM reqs r LEFT JOIN creations c ON c.department_id = r.department_id
    WHERE (r.operation = 'CREATE' AND r.request_id = c.c_rid)
       OR (r.operation <> 'CREATE' AND r.department_id IN (SELECT department_id FROM departments))
       OR (r.operation <> 'CREATE' AND c.c_rid IS NOT NULL
           AND (r.effective_date > c.c_eff OR (r.effective_date = c.c_eff AND r.request_id > c.c_rid)))
),
changes AS (
    SELECT department_id,
           count(*) FILTER (WHERE operation = 'UPDATE' AND map_contains(fields, 'department_name')) > 0 AS has_department_name,
           arg_max_null(map_extract_value(fields, 'department_name'), {'e': effective_date, 'r': request_id}) FILTER (WHERE operation = 'UPDATE' AND map_contains(fields, 'department_name')) AS u_department_name,
           count(*) FILTER (WHERE operation = 'UPDATE' AND map_contains(fields, 'division')) > 0 AS has_division,
           arg_max_null(map_extract_value(fields, 'division'), {'e': effective_date, 'r': request_id}) FILTER (WHERE operation = 'UPDATE' AND map_contains(fields, 'division')) AS u_division,
           count(*) FILTER (WHERE operation = 'UPDATE' AND map_contains(fields, 'cost_center_lead')) > 0 AS has_cost_center_lead,
           arg_max_null(map_extract_value(fields, 'cost_center_lead'), {'e': effective_date, 'r': request_id}) FILTER (WHERE operation = 'UPDATE' AND map_contains(fields, 'cost_center_lead')) AS u_cost_center_lead,
           arg_max(operation = 'REACTIVATE', {'e': effective_date, 'r': request_id}) FILTER (WHERE operation IN ('DEACTIVATE', 'REACTIVATE')) AS u_active
    FROM valid GROUP BY department_id
),
base AS (
    SELECT department_id AS department_sk, department_id, department_name, division, cost_center_lead, is_active FROM departments
    UNION ALL
    SELECT department_id, department_id, coalesce(map_extract_value(c_fields, 'department_name'), ''),
           coalesce(map_extract_value(c_fields, 'division'), ''), coalesce(map_extract_value(c_fields, 'cost_center_lead'), ''), true
    FROM creations
)
SELECT b.department_sk, b.department_id,
       CASE WHEN coalesce(c.has_department_name, false) THEN c.u_department_name ELSE b.department_name END AS department_name, CASE WHEN coalesce(c.has_division, false) THEN c.u_division ELSE b.division END AS division, CASE WHEN coalesce(c.has_cost_center_lead, false) THEN c.u_cost_center_lead ELSE b.cost_center_lead END AS cost_center_lead,
       coalesce(c.u_active, b.is_active) AS is_active
FROM base b LEFT JOIN changes c ON c.department_id = b.department_id
