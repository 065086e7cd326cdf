SELECT * EXCLUDE (rn) FROM (
    SELECT m.*, row_number() OVER (PARTITION BY position_id ORDER BY effective_end_date DESC, effective_start_date DESC, position_sk,
        position_title NULLS FIRST, department_id NULLS FIRST, cost_center NULLS FIRST) AS rn
    FROM (
WITH RECURSIVE roster_drop AS (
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
listing AS (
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
    SELECT CASE WHEN operation = 'CREATE' THEN trim(map_extract_value(fields, 'position_id'), ' ') ELSE entity_id END AS id,
           request_id, operation, effective_date AS day, fields
    FROM app WHERE entity_type = 'POSITION'
),
keyed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY day, request_id) AS i
    FROM reqs WHERE id IS NOT NULL AND id <> ''
),
carried AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY position_title NULLS FIRST,
                                     department_id NULLS FIRST, cost_center NULLS FIRST) AS rn
        FROM dim_position) WHERE rn = 1
),
steps AS (
    SELECT k.id, 0 AS i, c.position_id IS NOT NULL AS known, c.position_id IS NOT NULL AS active,
           CASE WHEN c.position_id IS NOT NULL THEN DATE '2025-01-01' END AS first_start, NULL::DATE AS lce,
           c.position_title AS t, c.department_id AS d, c.cost_center AS c, c.budgeted_salary_band AS b,
           c.is_manager_position AS m, c.manager_sk AS ms,
           NULL::DATE AS day, false AS opened, false AS deact,
           c.position_title AS nt, c.department_id AS nd, c.cost_center AS nc, c.budgeted_salary_band AS nb,
           c.is_manager_position AS nm, c.manager_sk AS nms, NULL::VARCHAR AS rid, NULL::BOOLEAN AS applied
    FROM (SELECT DISTINCT id FROM keyed) k LEFT JOIN carried c ON c.position_id = k.id
    UNION ALL
    SELECT s.id, k.i,
           s.known OR (k.operation = 'CREATE'),
           CASE WHEN k.operation = 'DEACTIVATE' AND s.known AND s.active AND (s.first_start IS NULL OR k.day >= s.first_start) THEN false WHEN (k.operation = 'CREATE' AND NOT s.known) OR (k.operation = 'UPDATE' AND s.known AND (s.first_start IS NULL OR k.day > s.first_start)) OR (k.operation = 'REACTIVATE' AND s.known AND NOT s.active AND s.lce IS NOT NULL AND k.day > s.lce) THEN true ELSE s.active END,
           CASE WHEN k.operation = 'CREATE' AND NOT s.known THEN k.day ELSE s.first_start END,
           CASE WHEN k.operation = 'DEACTIVATE' AND s.known AND s.active AND (s.first_start IS NULL OR k.day >= s.first_start) THEN k.day ELSE s.lce END,
           CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.t WHEN s.opened THEN s.nt ELSE s.t END, CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.d WHEN s.opened THEN s.nd ELSE s.d END, CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.c WHEN s.opened THEN s.nc ELSE s.c END, CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.b WHEN s.opened THEN s.nb ELSE s.b END, CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.m WHEN s.opened THEN s.nm ELSE s.m END, CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.ms WHEN s.opened THEN s.nms ELSE s.ms END,
           k.day,
           (CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.opened ELSE false END) OR ((k.operation = 'CREATE' AND NOT s.known) OR (k.operation = 'UPDATE' AND s.known AND (s.first_start IS NULL OR k.day > s.first_start)) OR (k.operation = 'REACTIVATE' AND s.known AND NOT s.active AND s.lce IS NOT NULL AND k.day > s.lce)),
           (CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.deact ELSE false END) OR (k.operation = 'DEACTIVATE' AND s.known AND s.active AND (s.first_start IS NULL OR k.day >= s.first_start)),
           CASE WHEN k.operation = 'CREATE' AND NOT s.known THEN (CASE WHEN map_contains(k.fields, 'position_title') THEN map_extract_value(k.fields, 'position_title') ELSE '' END) WHEN k.operation = 'UPDATE' AND s.known AND (s.first_start IS NULL OR k.day > s.first_start) AND map_contains(k.fields, 'position_title') THEN map_extract_value(k.fields, 'position_title') ELSE CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.nt ELSE (CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.t WHEN s.opened THEN s.nt ELSE s.t END) END END, CASE WHEN k.operation = 'CREATE' AND NOT s.known THEN (CASE WHEN map_contains(k.fields, 'department_id') THEN map_extract_value(k.fields, 'department_id') ELSE '' END) WHEN k.operation = 'UPDATE' AND s.known AND (s.first_start IS NULL OR k.day > s.first_start) AND map_contains(k.fields, 'department_id') THEN map_extract_value(k.fields, 'department_id') ELSE CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.nd ELSE (CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.d WHEN s.opened THEN s.nd ELSE s.d END) END END, CASE WHEN k.operation = 'CREATE' AND NOT s.known THEN (CASE WHEN map_contains(k.fields, 'cost_center') THEN map_extract_value(k.fields, 'cost_center') ELSE '' END) WHEN k.operation = 'UPDATE' AND s.known AND (s.first_start IS NULL OR k.day > s.first_start) AND map_contains(k.fields, 'cost_center') THEN map_extract_value(k.fields, 'cost_center') ELSE CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.nc ELSE (CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.c WHEN s.opened THEN s.nc ELSE s.c END) END END, CASE WHEN k.operation = 'CREATE' AND NOT s.known THEN (CASE WHEN map_contains(k.fields, 'budgeted_salary_band') THEN map_extract_value(k.fields, 'budgeted_salary_band') ELSE '' END) WHEN k.operation = 'UPDATE' AND s.known AND (s.first_start IS NULL OR k.day > s.first_start) AND map_contains(k.fields, 'budgeted_salary_band') THEN map_extract_value(k.fields, 'budgeted_salary_band') ELSE CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.nb ELSE (CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.b WHEN s.opened THEN s.nb ELSE s.b END) END END, CASE WHEN k.operation = 'CREATE' AND NOT s.known THEN coalesce(lower(map_extract_value(k.fields, 'is_manager_position')) = 'true', false) WHEN k.operation = 'UPDATE' AND s.known AND (s.first_start IS NULL OR k.day > s.first_start) AND map_contains(k.fields, 'is_manager_position') THEN coalesce(lower(map_extract_value(k.fields, 'is_manager_position')) = 'true', false) ELSE CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.nm ELSE (CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.m WHEN s.opened THEN s.nm ELSE s.m END) END END, CASE WHEN k.operation = 'CREATE' AND NOT s.known THEN NULL ELSE CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.nms ELSE (CASE WHEN (s.day IS NOT NULL AND k.day = s.day) THEN s.ms WHEN s.opened THEN s.nms ELSE s.ms END) END END,
           k.request_id, CASE k.operation WHEN 'CREATE' THEN NOT s.known WHEN 'UPDATE' THEN s.known AND (s.first_start IS NULL OR k.day > s.first_start) WHEN 'DEACTIVATE' THEN s.known AND s.active AND (s.first_start IS NULL OR k.day >= s.first_start) WHEN 'REACTIVATE' THEN s.known AND NOT s.active AND s.lce IS NOT NULL AND k.day > s.lce ELSE false END
    FROM steps s JOIN keyed k ON k.id = s.id AND k.i = s.i + 1
),
day_end AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id, day ORDER BY i DESC) AS last FROM steps WHERE i > 0
    ) WHERE last = 1 AND (opened OR deact)
),
events AS (
    SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS next_day,
           lead(opened) OVER (PARTITION BY id ORDER BY day) AS next_opened,
           row_number() OVER (PARTITION BY id ORDER BY day) AS n
    FROM day_end
),
made AS (
    SELECT md5(id || '-' || strftime(day, '%Y-%m-%d')) AS position_sk, id AS position_id, nt AS position_title,
           nd AS department_id, nc AS cost_center, nb AS budgeted_salary_band, nm AS is_manager_position, nms AS manager_sk,
           day AS effective_start_date,
           CASE WHEN NOT active THEN day
                WHEN next_day IS NULL THEN DATE '9999-12-31'
                WHEN next_opened THEN (next_day - INTERVAL 1 DAY)::DATE
                ELSE next_day END AS effective_end_date,
           active AND next_day IS NULL AS is_current, 'ENTITY_MGMT' AS source_system
    FROM events WHERE opened
),
first_event AS (SELECT id, day, opened FROM events WHERE n = 1)
SELECT p.position_sk, p.position_id, p.position_title, p.department_id, p.cost_center, p.budgeted_salary_band,
       p.is_manager_position, p.manager_sk, p.effective_start_date,
       CASE WHEN f.id IS NULL THEN p.effective_end_date WHEN f.opened THEN (f.day - INTERVAL 1 DAY)::DATE ELSE f.day END AS effective_end_date,
       CASE WHEN f.id IS NULL THEN p.is_current ELSE false END AS is_current, p.source_system
FROM dim_position p LEFT JOIN first_event f ON f.id = p.position_id
UNION ALL
SELECT * FROM made
    ) m WHERE NOT is_current
) WHERE rn = 1
