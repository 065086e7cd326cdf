WITH rows AS (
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
)
SELECT * FROM folded
